-- Latest upload per booking id; ties on upload time go to the greatest text, a missing text lowest.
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
