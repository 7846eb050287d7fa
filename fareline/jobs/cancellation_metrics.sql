-- Monthly share of cancelled bookings and EUR revenue net of them.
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
ticket_elements AS (
    SELECT booking_id, uploaded_at, doc, i AS ticket_position, json_extract(doc, '$.tickets[' || i || ']') AS t
    FROM (SELECT booking_id, uploaded_at, doc, unnest(range(CASE WHEN json_type(doc, '$.tickets') = 'ARRAY' THEN CAST(json_array_length(doc, '$.tickets') AS BIGINT) ELSE 0 END)) AS i FROM docs)
),
typed AS (
    SELECT booking_id,
           uploaded_at,
           CASE WHEN json_type(t, '$.ticketid') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(t, '$.ticketid') END AS ticket_id,
           CASE
        WHEN json_type(t, '$.bookingPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(json_extract_string(t, '$.bookingPrice') AS DECIMAL(21, 9))
        WHEN json_type(t, '$.bookingPrice') = 'VARCHAR'
             AND regexp_full_match(json_extract_string(t, '$.bookingPrice'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(json_extract_string(t, '$.bookingPrice') AS DECIMAL(21, 9))
    END AS ticket_price,
           CASE WHEN json_type(t, '$.bookingCurrency') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(t, '$.bookingCurrency') END AS ticket_currency,
           CAST(CASE WHEN regexp_full_match(CASE WHEN json_type(doc, '$.createdAt') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(doc, '$.createdAt') END, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(CASE WHEN json_type(doc, '$.createdAt') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(doc, '$.createdAt') END, '%Y-%m-%dT%H:%M:%S') END AS DATE) AS created_date
    FROM ticket_elements
),
priced AS (
    SELECT t.ticket_id,
       t.booking_id,
       CAST(strftime(t.created_date, '%Y%m%d') AS BIGINT) AS ticket_issue_date_id,
       t.uploaded_at AS uploaded_at_timestamp,
       CAST(timezone('UTC', t.uploaded_at) AS DATE) AS uploaded_at_date,
       t.ticket_price,
       t.ticket_currency,
       COALESCE(r.rate, CAST(1 AS DECIMAL(16, 9))) AS eur_rate,
       CAST(round(t.ticket_price * COALESCE(r.rate, CAST(1 AS DECIMAL(16, 9))), 2) AS DECIMAL(21, 2)) AS ticket_price_eur
FROM typed t
LEFT JOIN fx_rates r ON upper(t.ticket_currency) = upper(r.from_currency) AND t.created_date = r."date"
),
fact AS (
    SELECT booking_id, ticket_id, ticket_price_eur, CAST(ticket_issue_date_id // 100 AS BIGINT) AS year_month_id
    FROM priced
    WHERE ticket_issue_date_id BETWEEN 20230101 AND 20280622
),
per_booking AS (
    SELECT year_month_id, booking_id, SUM(ticket_price_eur) AS revenue,
           booking_id IN (SELECT booking_id FROM cancellations) AS cancelled
    FROM fact GROUP BY 1, 2
)
SELECT year_month_id,
       COUNT(*) AS total_bookings,
       COUNT(*) FILTER (WHERE cancelled) AS cancelled_bookings,
       CAST(COUNT(*) FILTER (WHERE cancelled) AS DOUBLE) / COUNT(*) AS cancellation_rate,
       COALESCE(CAST(SUM(revenue) AS DECIMAL(38, 2)), CAST(0 AS DECIMAL(38, 2))) AS total_revenue_eur,
       COALESCE(CAST(SUM(revenue) FILTER (WHERE NOT cancelled) AS DECIMAL(38, 2)), CAST(0 AS DECIMAL(38, 2))) AS net_revenue_eur
FROM per_booking GROUP BY 1
