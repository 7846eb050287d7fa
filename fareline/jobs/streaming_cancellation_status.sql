-- Per cancelled booking id: notices, first cancellation time, reasons and whether the exports know it.
SELECT booking_id,
       COUNT(*) AS notices,
       MIN(cancelled_at) AS first_cancelled_at,
       COALESCE(list_sort(list_distinct(list(reason) FILTER (WHERE reason IS NOT NULL))), []) AS reasons,
       booking_id IN (SELECT bookingid FROM booking_exports) AS known_booking
FROM cancellations
GROUP BY booking_id
