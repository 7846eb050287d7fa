-- Current bookings updated strictly before they were created.
WITH cur AS (
    SELECT bookingid, raw_json, uploaded_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY bookingid ORDER BY uploaded_at DESC, raw_json DESC NULLS LAST) AS rn
        FROM booking_exports
    )
    WHERE rn = 1
),
docs AS (
    SELECT bookingid AS booking_id,
           uploaded_at,
           CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END AS doc
    FROM cur
),
heads AS (
    SELECT booking_id, CASE WHEN regexp_full_match(CASE WHEN json_type(doc, '$.createdAt') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(doc, '$.createdAt') END, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(CASE WHEN json_type(doc, '$.createdAt') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(doc, '$.createdAt') END, '%Y-%m-%dT%H:%M:%S') END AS created_at_timestamp, CASE WHEN regexp_full_match(CASE WHEN json_type(doc, '$.updatedAt') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(doc, '$.updatedAt') END, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(CASE WHEN json_type(doc, '$.updatedAt') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(doc, '$.updatedAt') END, '%Y-%m-%dT%H:%M:%S') END AS updated_at_timestamp
    FROM docs
)
SELECT booking_id, created_at_timestamp, updated_at_timestamp
FROM heads
WHERE updated_at_timestamp < created_at_timestamp
