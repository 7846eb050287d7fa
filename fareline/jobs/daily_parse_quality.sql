-- Per UTC upload day: rows, bookings, missing and unreadable documents, bad creation times and unusable prices.
WITH rows AS (
    SELECT bookingid, raw_json, CAST(timezone('UTC', uploaded_at) AS DATE) AS upload_date,
           CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END AS doc
    FROM booking_exports
),
tickets AS (
    SELECT upload_date, json_extract(doc, '$.tickets[' || i || ']') AS t
    FROM (SELECT upload_date, doc, unnest(range(CASE WHEN json_type(doc, '$.tickets') = 'ARRAY' THEN CAST(json_array_length(doc, '$.tickets') AS BIGINT) ELSE 0 END)) AS i FROM rows)
),
ticket_counts AS (
    SELECT upload_date, COUNT(*) AS tickets, COUNT(*) FILTER (WHERE NOT COALESCE((json_type(t, '$.bookingPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                AND TRY_CAST(json_extract_string(t, '$.bookingPrice') AS DECIMAL(21, 9)) IS NOT NULL)
            OR (json_type(t, '$.bookingPrice') = 'VARCHAR'
                AND regexp_full_match(json_extract_string(t, '$.bookingPrice'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                AND TRY_CAST(json_extract_string(t, '$.bookingPrice') AS DECIMAL(21, 9)) IS NOT NULL), false)) AS bad_prices
    FROM tickets GROUP BY 1
),
row_counts AS (
    SELECT upload_date,
           COUNT(*) AS rows,
           COUNT(DISTINCT bookingid) AS bookings,
           COUNT(*) FILTER (WHERE raw_json IS NULL) AS null_documents,
           COUNT(*) FILTER (WHERE raw_json IS NOT NULL AND doc IS NULL) AS malformed,
           COUNT(*) FILTER (WHERE doc IS NOT NULL AND NOT COALESCE(regexp_full_match(CASE WHEN json_type(doc, '$.createdAt') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(doc, '$.createdAt') END, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(CASE WHEN json_type(doc, '$.createdAt') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(doc, '$.createdAt') END, '%Y-%m-%dT%H:%M:%S') IS NOT NULL, false)) AS bad_created_at
    FROM rows GROUP BY 1
)
SELECT r.upload_date, r.rows, r.bookings, r.null_documents, r.malformed, r.bad_created_at,
       COALESCE(t.tickets, 0) AS tickets, COALESCE(t.bad_prices, 0) AS bad_prices
FROM row_counts r LEFT JOIN ticket_counts t USING (upload_date)
