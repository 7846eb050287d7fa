-- One row per booking-level segment of each current booking.
-- Times that are not valid text fail the Spark job; this statement covers inputs where every time is valid or NULL.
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
segment_rows AS (
    SELECT booking_id, uploaded_at,
           CASE WHEN json_type(s, '$.segmentid') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(s, '$.segmentid') END AS segment_id,
           CASE WHEN json_type(s, '$.carriername') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(s, '$.carriername') END AS carrier_name,
           CASE WHEN regexp_full_match(CASE WHEN json_type(s, '$.departuredatetime') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(s, '$.departuredatetime') END, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(CASE WHEN json_type(s, '$.departuredatetime') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(s, '$.departuredatetime') END, '%Y-%m-%dT%H:%M:%S') END AS departure_time_timestamp,
           CASE WHEN regexp_full_match(CASE WHEN json_type(s, '$.arrivaldatetime') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(s, '$.arrivaldatetime') END, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(CASE WHEN json_type(s, '$.arrivaldatetime') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(s, '$.arrivaldatetime') END, '%Y-%m-%dT%H:%M:%S') END AS arrival_time_timestamp,
           CASE WHEN json_type(s, '$.travelmode') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(s, '$.travelmode') END AS travel_mode
    FROM (SELECT booking_id, uploaded_at, json_extract(doc, '$.segments[' || i || ']') AS s
          FROM (SELECT booking_id, uploaded_at, doc, unnest(range(CASE WHEN json_type(doc, '$.segments') = 'ARRAY' THEN CAST(json_array_length(doc, '$.segments') AS BIGINT) ELSE 0 END)) AS i FROM docs))
)
SELECT booking_id, segment_id, carrier_name, departure_time_timestamp, arrival_time_timestamp, travel_mode,
       uploaded_at AS uploaded_at_timestamp
FROM segment_rows
