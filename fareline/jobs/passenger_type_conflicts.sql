-- Passenger ids whose booking-level entries carry two or more distinct types.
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
passenger_entries AS (
    SELECT booking_id, CASE WHEN json_type(p, '$.passengerId') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(p, '$.passengerId') END AS passenger_id, CASE WHEN json_type(p, '$.type') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(p, '$.type') END AS passenger_type
    FROM (SELECT booking_id, json_extract(doc, '$.passengers[' || i || ']') AS p
    FROM (SELECT booking_id, doc, unnest(range(CASE WHEN json_type(doc, '$.passengers') = 'ARRAY' THEN CAST(json_array_length(doc, '$.passengers') AS BIGINT) ELSE 0 END)) AS i FROM docs))
),
grouped AS (
    SELECT passenger_id,
           list_sort(list_distinct(list(passenger_type) FILTER (WHERE passenger_type IS NOT NULL))) AS types,
           COUNT(DISTINCT booking_id) AS bookings,
           MAX(passenger_type) AS master_type
    FROM passenger_entries WHERE passenger_id IS NOT NULL GROUP BY passenger_id
)
SELECT passenger_id, types, bookings, master_type FROM grouped WHERE len(types) >= 2
