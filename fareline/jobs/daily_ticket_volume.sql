-- Per upload date with tickets: ticket ids, the mean of the eight dates before, latest and drop flags.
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
daily AS (
    SELECT CAST(timezone('UTC', uploaded_at) AS DATE) AS ticket_date, COUNT(CASE WHEN json_type(t, '$.ticketid') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(t, '$.ticketid') END) AS daily_count
    FROM ticket_elements GROUP BY 1
),
compared AS (
    SELECT ticket_date, daily_count,
           AVG(daily_count) OVER (ORDER BY ticket_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS avg_7_day_volume,
           ticket_date = MAX(ticket_date) OVER () AS is_latest
    FROM daily
)
SELECT ticket_date, daily_count, avg_7_day_volume, is_latest,
       COALESCE(is_latest AND daily_count < avg_7_day_volume * 0.5, false) AS is_drop
FROM compared
