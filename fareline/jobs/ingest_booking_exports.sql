-- Every export row, exactly once.
SELECT bookingid, raw_json, uploaded_at FROM booking_exports
