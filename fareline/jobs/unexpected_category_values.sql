-- Passenger types and travel modes of current bookings outside their accepted sets.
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
passenger_types AS (
    SELECT CASE WHEN json_type(p, '$.type') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(p, '$.type') END AS value
    FROM (SELECT json_extract(doc, '$.passengers[' || i || ']') AS p
          FROM (SELECT doc, unnest(range(CASE WHEN json_type(doc, '$.passengers') = 'ARRAY' THEN CAST(json_array_length(doc, '$.passengers') AS BIGINT) ELSE 0 END)) AS i FROM docs))
),
travel_modes AS (
    SELECT CASE WHEN json_type(s, '$.travelmode') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(s, '$.travelmode') END AS value
    FROM (SELECT json_extract(doc, '$.segments[' || i || ']') AS s
          FROM (SELECT doc, unnest(range(CASE WHEN json_type(doc, '$.segments') = 'ARRAY' THEN CAST(json_array_length(doc, '$.segments') AS BIGINT) ELSE 0 END)) AS i FROM docs))
)
SELECT 'passenger_type' AS field, value, COUNT(*) AS rows FROM passenger_types
WHERE value IS NOT NULL AND value NOT IN ('adult', 'child', 'infant') GROUP BY 1, 2
UNION ALL
SELECT 'travel_mode' AS field, value, COUNT(*) AS rows FROM travel_modes
WHERE value IS NOT NULL AND value NOT IN ('flight', 'bus', 'ferry', 'train') GROUP BY 1, 2
