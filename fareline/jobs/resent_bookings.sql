-- Booking ids uploaded at two or more distinct times, and whether the text changed.
SELECT bookingid,
       COUNT(DISTINCT uploaded_at) AS uploads,
       MIN(uploaded_at) AS first_uploaded_at,
       MAX(uploaded_at) AS last_uploaded_at,
       COUNT(DISTINCT raw_json) AS versions,
       COUNT(DISTINCT raw_json) > 1 AS changed
FROM booking_exports
GROUP BY bookingid
HAVING COUNT(DISTINCT uploaded_at) >= 2
