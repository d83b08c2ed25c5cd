-- The accepted months whose quote changed or disappeared from one page to the next.
WITH quotes AS (SELECT * FROM {{price_page_quotes}}),
editions AS (
  SELECT *, lag(page_id) OVER (PARTITION BY product ORDER BY retrieved_at, page_id) AS previous_id
  FROM (SELECT DISTINCT page_id, product, retrieved_at FROM quotes)
)
SELECT e.page_id, b.period, e.product, previous_id AS previous_page_id, e.retrieved_at,
  if(a.price IS NULL, 'accepted_price_missing', 'accepted_price_revised') AS kind,
  b.price AS price_before, a.price AS price_after
FROM editions e
JOIN quotes b ON b.page_id = previous_id
LEFT JOIN quotes a ON a.page_id = e.page_id AND a.period = b.period
WHERE b.period BETWEEN DATE '2023-01-01' AND DATE '2026-08-01' AND a.price IS DISTINCT FROM b.price
