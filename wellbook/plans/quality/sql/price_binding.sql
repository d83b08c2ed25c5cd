-- The mart's price against the loaded quote, for each accepted month.
WITH months AS (
  SELECT unnest(['oil', 'gas']) AS fluid, first_day::DATE AS period
  FROM generate_series(DATE '2023-01-01', DATE '2026-08-01', INTERVAL 1 MONTH) t (first_day)
), quoted AS (
  SELECT fluid, m.period, count(product) AS quote_rows,
    if(quote_rows = 1, max(price), NULL) AS quote_price,
    count(*) FILTER (price_valid) = 0 AS price_missing
  FROM months m LEFT JOIN {{price_validity}} q ON product = fluid AND q.period = m.period
  GROUP BY fluid, m.period
)
SELECT fluid, period, quote_rows, quote_price, price_usd AS mart_price, price_missing,
  price_missing AND period = DATE '2026-08-01' AS blocks_release,
  CASE WHEN quote_rows > 1 THEN 'ambiguous'
    WHEN mart_price IS NOT DISTINCT FROM quote_price THEN 'bound' ELSE 'mismatch' END AS status
FROM quoted LEFT JOIN {{shown_prices}} USING (fluid, period)
