-- One row per element of each current document's booking-level passengers list.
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
elements AS (
    SELECT booking_id, uploaded_at, json_extract(doc, '$.passengers[' || i || ']') AS p
    FROM (SELECT booking_id, uploaded_at, doc, unnest(range(CASE WHEN json_type(doc, '$.passengers') = 'ARRAY' THEN CAST(json_array_length(doc, '$.passengers') AS BIGINT) ELSE 0 END)) AS i FROM docs)
)
SELECT booking_id,
       CASE WHEN json_type(p, '$.passengerId') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(p, '$.passengerId') END AS passenger_id,
       CASE WHEN json_type(p, '$.type') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(p, '$.type') END AS passenger_type,
       uploaded_at AS uploaded_at_timestamp
FROM elements
