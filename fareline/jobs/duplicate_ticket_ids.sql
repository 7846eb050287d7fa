-- Non-null ticket ids carried by more than one ticket of the current bookings.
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
ids AS (SELECT CASE WHEN json_type(t, '$.ticketid') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(t, '$.ticketid') END AS ticket_id FROM ticket_elements)
SELECT ticket_id, COUNT(*) AS rows FROM ids WHERE ticket_id IS NOT NULL GROUP BY ticket_id HAVING COUNT(*) > 1
