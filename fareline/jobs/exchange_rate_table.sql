-- The delivered rates, typed, with nothing added or removed.
SELECT CAST("date" AS DATE) AS "date",
       from_currency,
       to_currency,
       CAST(rate AS DECIMAL(16, 9)) AS rate
FROM fx_rates
