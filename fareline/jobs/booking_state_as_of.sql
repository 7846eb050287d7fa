-- History versions valid at 2024-06-30 23:59:59 UTC.
SELECT booking_id, version_id, partner_id, user_selected_currency, valid_from, valid_to
FROM booking_history
WHERE valid_from <= TIMESTAMPTZ '2024-06-30 23:59:59+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2024-06-30 23:59:59+00' < valid_to)
