-- Ticket-passenger links whose passenger is listed by no current booking.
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
linked AS (SELECT booking_id, ticket_id, CASE WHEN json_type(p, '$.passengerId') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(p, '$.passengerId') END AS passenger_id FROM (SELECT booking_id, CASE WHEN json_type(t, '$.ticketid') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(t, '$.ticketid') END AS ticket_id, json_extract(t, '$.passengers[' || j || ']') AS p
    FROM (SELECT booking_id, t, unnest(range(CASE WHEN json_type(t, '$.passengers') = 'ARRAY' THEN CAST(json_array_length(t, '$.passengers') AS BIGINT) ELSE 0 END)) AS j FROM ticket_elements))),
known AS (SELECT DISTINCT CASE WHEN json_type(p, '$.passengerId') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(p, '$.passengerId') END AS passenger_id FROM (SELECT booking_id, json_extract(doc, '$.passengers[' || i || ']') AS p
    FROM (SELECT booking_id, doc, unnest(range(CASE WHEN json_type(doc, '$.passengers') = 'ARRAY' THEN CAST(json_array_length(doc, '$.passengers') AS BIGINT) ELSE 0 END)) AS i FROM docs)))
SELECT booking_id, ticket_id, passenger_id FROM linked
WHERE passenger_id IS NOT NULL AND passenger_id NOT IN (SELECT passenger_id FROM known WHERE passenger_id IS NOT NULL)
