-- Current bookings whose document names other booking ids inside, in code-point order.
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
ticket_elements AS (
    SELECT booking_id, uploaded_at, doc, i AS ticket_position, json_extract(doc, '$.tickets[' || i || ']') AS t
    FROM (SELECT booking_id, uploaded_at, doc, unnest(range(CASE WHEN json_type(doc, '$.tickets') = 'ARRAY' THEN CAST(json_array_length(doc, '$.tickets') AS BIGINT) ELSE 0 END)) AS i FROM docs)
),
inner_ids AS (
    SELECT booking_id, CASE WHEN json_type(e, '$.bookingid') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(e, '$.bookingid') END AS inner_id FROM (SELECT booking_id, json_extract(doc, '$.segments[' || i || ']') AS e
    FROM (SELECT booking_id, doc, unnest(range(CASE WHEN json_type(doc, '$.segments') = 'ARRAY' THEN CAST(json_array_length(doc, '$.segments') AS BIGINT) ELSE 0 END)) AS i FROM docs))
    UNION ALL
    SELECT booking_id, CASE WHEN json_type(e, '$.bookingid') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(e, '$.bookingid') END AS inner_id FROM (SELECT booking_id, json_extract(doc, '$.passengers[' || i || ']') AS e
    FROM (SELECT booking_id, doc, unnest(range(CASE WHEN json_type(doc, '$.passengers') = 'ARRAY' THEN CAST(json_array_length(doc, '$.passengers') AS BIGINT) ELSE 0 END)) AS i FROM docs))
    UNION ALL
    SELECT booking_id, CASE WHEN json_type(e, '$.bookingid') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(e, '$.bookingid') END AS inner_id FROM (SELECT booking_id, json_extract(doc, '$.tickets[' || i || ']') AS e
    FROM (SELECT booking_id, doc, unnest(range(CASE WHEN json_type(doc, '$.tickets') = 'ARRAY' THEN CAST(json_array_length(doc, '$.tickets') AS BIGINT) ELSE 0 END)) AS i FROM docs))
    UNION ALL
    SELECT booking_id, CASE WHEN json_type(e, '$.bookingid') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(e, '$.bookingid') END AS inner_id
    FROM (SELECT booking_id, json_extract(t, '$.segments[' || j || ']') AS e
          FROM (SELECT booking_id, t, unnest(range(CASE WHEN json_type(t, '$.segments') = 'ARRAY' THEN CAST(json_array_length(t, '$.segments') AS BIGINT) ELSE 0 END)) AS j FROM ticket_elements))
    UNION ALL
    SELECT booking_id, CASE WHEN json_type(e, '$.bookingid') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(e, '$.bookingid') END AS inner_id
    FROM (SELECT booking_id, json_extract(t, '$.passengers[' || j || ']') AS e
          FROM (SELECT booking_id, t, unnest(range(CASE WHEN json_type(t, '$.passengers') = 'ARRAY' THEN CAST(json_array_length(t, '$.passengers') AS BIGINT) ELSE 0 END)) AS j FROM ticket_elements))
    UNION ALL
    SELECT booking_id, CASE WHEN json_type(doc, '$.bookingid') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(doc, '$.bookingid') END AS inner_id FROM docs
)
SELECT booking_id AS bookingid, list_sort(list_distinct(list(inner_id))) AS inner_ids
FROM inner_ids WHERE inner_id IS NOT NULL AND inner_id <> booking_id
GROUP BY booking_id
