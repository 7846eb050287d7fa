-- The staging ticket rows as the partitioned table holds them.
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
)
SELECT booking_id,
       CASE WHEN json_type(t, '$.ticketid') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(t, '$.ticketid') END AS ticket_id,
       CASE
        WHEN json_type(t, '$.bookingPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(json_extract_string(t, '$.bookingPrice') AS DECIMAL(21, 9))
        WHEN json_type(t, '$.bookingPrice') = 'VARCHAR'
             AND regexp_full_match(json_extract_string(t, '$.bookingPrice'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(json_extract_string(t, '$.bookingPrice') AS DECIMAL(21, 9))
    END AS ticket_price,
       CASE WHEN json_type(t, '$.bookingCurrency') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(t, '$.bookingCurrency') END AS ticket_currency,
       CASE WHEN json_type(t, '$.vendorCode') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(t, '$.vendorCode') END AS vendor_code,
       uploaded_at AS uploaded_at_timestamp,
       CAST(timezone('UTC', uploaded_at) AS DATE) AS uploaded_at_date
FROM ticket_elements
