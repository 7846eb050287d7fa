-- EUR revenue per creation month and master carrier through each ticket's even segment shares.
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
ticket_rows AS (
    SELECT booking_id, ticket_position, CASE WHEN json_type(t, '$.ticketid') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(t, '$.ticketid') END AS ticket_id, CASE
        WHEN json_type(t, '$.bookingPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(json_extract_string(t, '$.bookingPrice') AS DECIMAL(21, 9))
        WHEN json_type(t, '$.bookingPrice') = 'VARCHAR'
             AND regexp_full_match(json_extract_string(t, '$.bookingPrice'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(json_extract_string(t, '$.bookingPrice') AS DECIMAL(21, 9))
    END AS ticket_price,
           CASE WHEN json_type(t, '$.bookingCurrency') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(t, '$.bookingCurrency') END AS ticket_currency, CAST(CASE WHEN regexp_full_match(CASE WHEN json_type(doc, '$.createdAt') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(doc, '$.createdAt') END, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(CASE WHEN json_type(doc, '$.createdAt') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(doc, '$.createdAt') END, '%Y-%m-%dT%H:%M:%S') END AS DATE) AS created_date
    FROM ticket_elements
),
rated AS (
    SELECT tr.*, CAST(round(tr.ticket_price * COALESCE(r.rate, CAST(1 AS DECIMAL(16, 9))), 2) AS DECIMAL(21, 2)) AS eur
    FROM ticket_rows tr
    LEFT JOIN fx_rates r ON upper(tr.ticket_currency) = upper(r.from_currency) AND tr.created_date = r."date"
),
member_ids AS (
    SELECT DISTINCT booking_id, ticket_position, CASE WHEN json_type(m, '$.segmentid') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(m, '$.segmentid') END AS member
    FROM (SELECT booking_id, ticket_position, json_extract(t, '$.segments[' || j || ']') AS m
          FROM (SELECT booking_id, ticket_position, t, unnest(range(CASE WHEN json_type(t, '$.segments') = 'ARRAY' THEN CAST(json_array_length(t, '$.segments') AS BIGINT) ELSE 0 END)) AS j FROM ticket_elements))
),
ranked AS (
    SELECT booking_id, ticket_position, member,
           row_number() OVER (PARTITION BY booking_id, ticket_position ORDER BY member) AS idx,
           COUNT(*) OVER (PARTITION BY booking_id, ticket_position) AS n
    FROM member_ids WHERE member IS NOT NULL
),
cents AS (
    SELECT r.booking_id, r.ticket_position, r.created_date, r.ticket_id, m.member, m.idx, m.n, CAST(r.eur * 100 AS BIGINT) AS c
    FROM rated r JOIN ranked m ON r.booking_id = m.booking_id AND r.ticket_position = m.ticket_position
    WHERE r.eur IS NOT NULL AND r.created_date BETWEEN DATE '2023-01-01' AND DATE '2028-06-22'
),
carriers AS (
    SELECT segment_id, MAX(carrier_name) AS carrier_name
    FROM (SELECT CASE WHEN json_type(s, '$.segmentid') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(s, '$.segmentid') END AS segment_id, CASE WHEN json_type(s, '$.carriername') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(s, '$.carriername') END AS carrier_name
          FROM (SELECT json_extract(doc, '$.segments[' || i || ']') AS s
                FROM (SELECT doc, unnest(range(CASE WHEN json_type(doc, '$.segments') = 'ARRAY' THEN CAST(json_array_length(doc, '$.segments') AS BIGINT) ELSE 0 END)) AS i FROM docs)))
    WHERE segment_id IS NOT NULL GROUP BY segment_id
),
shares AS (
    SELECT booking_id, ticket_position, CAST(strftime(created_date, '%Y%m') AS BIGINT) AS year_month_id, member AS segment_id,
           CAST(CAST((c - ((c % n) + n) % n) // n + CASE WHEN idx <= ((c % n) + n) % n THEN 1 ELSE 0 END AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(21, 2)) AS share_eur
    FROM cents
)
SELECT s.year_month_id, c.carrier_name, COUNT(DISTINCT (s.booking_id, s.ticket_position)) AS tickets,
       CAST(SUM(s.share_eur) AS DECIMAL(38, 2)) AS revenue_eur
FROM shares s LEFT JOIN carriers c ON s.segment_id = c.segment_id
GROUP BY 1, 2
