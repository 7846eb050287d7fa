-- Ticket-segment links from each ticket's own segments list.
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
links AS (
    SELECT booking_id, uploaded_at, t, json_extract(t, '$.segments[' || j || ']') AS s
    FROM (SELECT booking_id, uploaded_at, t, unnest(range(CASE WHEN json_type(t, '$.segments') = 'ARRAY' THEN CAST(json_array_length(t, '$.segments') AS BIGINT) ELSE 0 END)) AS j FROM ticket_elements)
)
SELECT booking_id,
       CASE WHEN json_type(t, '$.ticketid') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(t, '$.ticketid') END AS ticket_id,
       CASE WHEN json_type(s, '$.segmentid') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(s, '$.segmentid') END AS segment_id,
       uploaded_at AS uploaded_at_timestamp
FROM links
