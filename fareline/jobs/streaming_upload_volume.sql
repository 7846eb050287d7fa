-- Per UTC upload day: rows, distinct bookings and top-level ticket elements of every export row.
SELECT CAST(timezone('UTC', uploaded_at) AS DATE) AS upload_date,
       COUNT(*) AS rows,
       COUNT(DISTINCT bookingid) AS bookings,
       CAST(SUM(CASE WHEN json_valid(raw_json) AND json_type(raw_json, '$.tickets') = 'ARRAY'
                     THEN json_array_length(raw_json, '$.tickets') ELSE 0 END) AS BIGINT) AS tickets
FROM booking_exports
GROUP BY 1
