-- Each product's usable quotes in order, with its source metadata.
SELECT product, row_number() OVER (PARTITION BY product ORDER BY period) AS position, period, price,
  if(product = 'oil', 'USD/bbl', 'USD/MMBtu') AS unit, count(*) OVER series AS quote_count,
  min(retrieved_at) OVER series AS retrieved_at,
  max(source_updated_at) OVER series AS source_updated_at,
  if(product = 'gas', 1036 / 0.028316846592 / 1e6, NULL) AS mmbtu_per_m3
FROM {{flagged_prices}}
WHERE price_valid AND NOT is_ambiguous
WINDOW series AS (PARTITION BY product)
