-- The stored history after merging current headers at 2026-09-01 00:00 UTC.
WITH cur AS (
    SELECT bookingid, raw_json, uploaded_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY bookingid ORDER BY uploaded_at DESC, raw_json DESC NULLS LAST) AS rn
        FROM booking_exports
    )
    WHERE rn = 1
),
docs AS (
    SELECT bookingid AS booking_id,
           uploaded_at,
           CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END AS doc
    FROM cur
),
heads AS (
    SELECT booking_id,
           CASE WHEN regexp_full_match(CASE WHEN json_type(doc, '$.createdAt') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(doc, '$.createdAt') END, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(CASE WHEN json_type(doc, '$.createdAt') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(doc, '$.createdAt') END, '%Y-%m-%dT%H:%M:%S') END AS created_at_timestamp,
           CASE WHEN regexp_full_match(CASE WHEN json_type(doc, '$.updatedAt') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(doc, '$.updatedAt') END, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(CASE WHEN json_type(doc, '$.updatedAt') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(doc, '$.updatedAt') END, '%Y-%m-%dT%H:%M:%S') END AS updated_at_timestamp,
           CASE WHEN json_type(doc, '$.userSelectedCurrency') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(doc, '$.userSelectedCurrency') END AS user_selected_currency,
           CASE WHEN json_type(doc, '$.partnerIdOffer') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(doc, '$.partnerIdOffer') END AS partner_id
    FROM docs
),
hist AS (
    SELECT booking_id, timezone('UTC', created_at_timestamp) AS created_at_timestamp,
           timezone('UTC', updated_at_timestamp) AS updated_at_timestamp, user_selected_currency, partner_id,
           version_id, timezone('UTC', valid_from) AS valid_from, timezone('UTC', valid_to) AS valid_to
    FROM booking_history
),
changed AS (
    SELECT h.booking_id FROM hist h JOIN heads c ON h.booking_id = c.booking_id
    WHERE h.valid_to IS NULL
      AND (h.partner_id IS DISTINCT FROM c.partner_id OR h.user_selected_currency IS DISTINCT FROM c.user_selected_currency)
),
opened AS (
    SELECT c.*, md5(c.booking_id || '|' || '2026-09-01T00:00:00.000000') AS version_id,
           TIMESTAMP '2026-09-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
    FROM heads c
    WHERE c.booking_id IN (SELECT booking_id FROM changed)
       OR c.booking_id NOT IN (SELECT booking_id FROM hist WHERE valid_to IS NULL)
)
SELECT booking_id, created_at_timestamp, updated_at_timestamp, user_selected_currency, partner_id, version_id, valid_from,
       CASE WHEN valid_to IS NULL AND booking_id IN (SELECT booking_id FROM changed) THEN TIMESTAMP '2026-09-01 00:00:00'
            ELSE valid_to END AS valid_to
FROM hist
UNION ALL
SELECT booking_id, created_at_timestamp, updated_at_timestamp, user_selected_currency, partner_id, version_id, valid_from, valid_to
FROM opened
