-- Each cancellation notice with the first upload of its booking within 60 days.
WITH notices AS (
    SELECT DISTINCT booking_id, cancelled_at FROM cancellations WHERE cancelled_at IS NOT NULL
)
SELECT booking_id,
       cancelled_at,
       MIN(uploaded_at) AS first_uploaded_at,
       CASE WHEN MIN(uploaded_at) IS NULL THEN 'unmatched' WHEN MIN(uploaded_at) <= cancelled_at THEN 'matched' ELSE 'early' END AS status
FROM notices
LEFT JOIN booking_exports
    ON bookingid = booking_id AND ABS(EPOCH_US(uploaded_at) - EPOCH_US(cancelled_at)) <= 60 * 86400000000
GROUP BY booking_id, cancelled_at
