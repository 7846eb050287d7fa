-- The header history a run per upload day would build from nothing.
WITH daily AS (
    SELECT bookingid, raw_json, upload_day
    FROM (
        SELECT bookingid, raw_json, CAST(timezone('UTC', uploaded_at) AS DATE) AS upload_day,
               row_number() OVER (PARTITION BY bookingid, CAST(timezone('UTC', uploaded_at) AS DATE)
                                  ORDER BY uploaded_at DESC, raw_json DESC NULLS LAST) AS rn
        FROM booking_exports
    )
    WHERE rn = 1
),
docs AS (
    SELECT bookingid AS booking_id, CAST(upload_day + INTERVAL 1 DAY AS TIMESTAMP) AS run_time,
           CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END AS doc
    FROM daily
),
heads AS (
    SELECT booking_id, run_time,
           CASE WHEN regexp_full_match(CASE WHEN json_type(doc, '$.createdAt') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(doc, '$.createdAt') END, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(CASE WHEN json_type(doc, '$.createdAt') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(doc, '$.createdAt') END, '%Y-%m-%dT%H:%M:%S') END AS created_at_timestamp,
           CASE WHEN regexp_full_match(CASE WHEN json_type(doc, '$.updatedAt') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(doc, '$.updatedAt') END, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(CASE WHEN json_type(doc, '$.updatedAt') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(doc, '$.updatedAt') END, '%Y-%m-%dT%H:%M:%S') END AS updated_at_timestamp,
           CASE WHEN json_type(doc, '$.userSelectedCurrency') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(doc, '$.userSelectedCurrency') END AS user_selected_currency,
           CASE WHEN json_type(doc, '$.partnerIdOffer') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(doc, '$.partnerIdOffer') END AS partner_id
    FROM docs
),
marked AS (
    SELECT *,
           row_number() OVER w = 1
           OR partner_id IS DISTINCT FROM lag(partner_id) OVER w
           OR user_selected_currency IS DISTINCT FROM lag(user_selected_currency) OVER w AS opens
    FROM heads
    WINDOW w AS (PARTITION BY booking_id ORDER BY run_time)
),
starts AS (SELECT * FROM marked WHERE opens)
SELECT booking_id, created_at_timestamp, updated_at_timestamp, user_selected_currency, partner_id,
       md5(booking_id || '|' || strftime(run_time, '%Y-%m-%dT%H:%M:%S.%f')) AS version_id,
       run_time AS valid_from,
       lead(run_time) OVER (PARTITION BY booking_id ORDER BY run_time) AS valid_to
FROM starts
