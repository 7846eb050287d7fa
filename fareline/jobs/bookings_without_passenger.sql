-- Current bookings none of whose ticket ids carries a non-null linked passenger.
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
bridge_passenger AS (
    SELECT CASE WHEN json_type(t, '$.ticketid') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(t, '$.ticketid') END AS ticket_id, CASE WHEN json_type(p, '$.passengerId') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(p, '$.passengerId') END AS passenger_id
    FROM (SELECT t, json_extract(t, '$.passengers[' || j || ']') AS p
          FROM (SELECT t, unnest(range(CASE WHEN json_type(t, '$.passengers') = 'ARRAY' THEN CAST(json_array_length(t, '$.passengers') AS BIGINT) ELSE 0 END)) AS j FROM ticket_elements))
),
tickets AS (SELECT booking_id, CASE WHEN json_type(t, '$.ticketid') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(t, '$.ticketid') END AS ticket_id FROM ticket_elements),
linked AS (
    SELECT DISTINCT ticket_id FROM bridge_passenger WHERE ticket_id IS NOT NULL AND passenger_id IS NOT NULL
),
covered AS (SELECT DISTINCT t.booking_id FROM tickets t JOIN linked l ON t.ticket_id = l.ticket_id)
SELECT booking_id FROM docs WHERE booking_id NOT IN (SELECT booking_id FROM covered)
