-- Segment ids whose booking-level entries disagree on carrier or travel mode.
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
segment_entries AS (
    SELECT booking_id, CASE WHEN json_type(s, '$.segmentid') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(s, '$.segmentid') END AS segment_id, CASE WHEN json_type(s, '$.carriername') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(s, '$.carriername') END AS carrier_name,
           CASE WHEN json_type(s, '$.travelmode') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(s, '$.travelmode') END AS travel_mode
    FROM (SELECT booking_id, json_extract(doc, '$.segments[' || i || ']') AS s
    FROM (SELECT booking_id, doc, unnest(range(CASE WHEN json_type(doc, '$.segments') = 'ARRAY' THEN CAST(json_array_length(doc, '$.segments') AS BIGINT) ELSE 0 END)) AS i FROM docs))
),
grouped AS (
    SELECT segment_id,
           list_sort(list_distinct(list(carrier_name) FILTER (WHERE carrier_name IS NOT NULL))) AS carriers,
           list_sort(list_distinct(list(travel_mode) FILTER (WHERE travel_mode IS NOT NULL))) AS modes,
           COUNT(DISTINCT booking_id) AS bookings
    FROM segment_entries WHERE segment_id IS NOT NULL GROUP BY segment_id
)
SELECT segment_id, carriers, modes, bookings FROM grouped WHERE len(carriers) >= 2 OR len(modes) >= 2
