-- Latest upload per booking id after the feed drains (same as the batch choice).
SELECT bookingid, raw_json, uploaded_at
FROM (
    SELECT *,
           row_number() OVER (
               PARTITION BY bookingid
               ORDER BY uploaded_at DESC, raw_json DESC NULLS LAST
           ) AS rn
    FROM booking_exports
)
WHERE rn = 1
