-- Booking ids on more than one export row.
SELECT bookingid, COUNT(*) AS rows FROM booking_exports GROUP BY bookingid HAVING COUNT(*) > 1
