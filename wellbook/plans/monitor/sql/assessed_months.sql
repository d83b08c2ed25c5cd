-- The readiness rules. The including statement defines ``month_states``, each with its
-- ``judged_at``, and ``first_looks``.
WITH usual AS (
  SELECT feed_id, median(row_count) AS row_count, median(scope_rows) AS scope_rows,
    median(oil_wells) AS oil_wells, median(gas_wells) AS gas_wells,
    median(oil_m3) AS oil_m3, median(gas_km3) AS gas_km3
  FROM (
    SELECT * FROM first_looks WHERE period <= DATE '2026-08-01'
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY period DESC) <= 3)
  GROUP BY feed_id HAVING count(*) = 3
), pages AS (
  SELECT product, retrieved_at, list(period) AS months FROM {{price_page_quotes}}
  GROUP BY product, retrieved_at, page_id
  QUALIFY row_number() OVER (PARTITION BY product, retrieved_at ORDER BY page_id DESC) = 1
), measured AS (
  SELECT s.*, u.feed_id IS NOT NULL AS has_usual,
    s.row_count / nullif(u.row_count, 0) AS row_count_ratio,
    s.scope_rows / nullif(u.scope_rows, 0) AS scope_rows_ratio,
    s.oil_wells / nullif(u.oil_wells, 0) AS oil_wells_ratio,
    s.gas_wells / nullif(u.gas_wells, 0) AS gas_wells_ratio,
    s.oil_m3 / nullif(u.oil_m3, 0) AS oil_m3_ratio,
    s.gas_km3 / nullif(u.gas_km3, 0) AS gas_km3_ratio,
    list_contains(oil.months, s.period) AND list_contains(gas.months, s.period) AS is_priced
  FROM month_states s
  LEFT JOIN usual u ON u.feed_id = s.feed_id
  ASOF LEFT JOIN (SELECT * FROM pages WHERE product = 'oil') oil ON judged_at >= oil.retrieved_at
  ASOF LEFT JOIN (SELECT * FROM pages WHERE product = 'gas') gas ON judged_at >= gas.retrieved_at
)
SELECT *, concat_ws(',',
  if(NOT has_usual OR gas_wells_ratio >= 0.98, NULL, 'coverage_gas_wells'),
  if(NOT has_usual OR oil_wells_ratio >= 0.98, NULL, 'coverage_oil_wells'),
  if(NOT has_usual OR row_count_ratio >= 0.98, NULL, 'coverage_row_count'),
  if(NOT has_usual OR scope_rows_ratio >= 0.98, NULL, 'coverage_scope_rows'),
  if(duplicate_rows > 0, 'duplicate_well_month', NULL),
  if(has_usual, NULL, 'insufficient_accepted_reference'),
  if(is_priced, NULL, 'missing_monthly_reference_price'),
  if(timezone('America/Argentina/Buenos_Aires', judged_at) < period + INTERVAL 1 MONTH,
    'month_not_elapsed', NULL),
  if(observed_at > judged_at OR observed_at < judged_at - INTERVAL 36 HOUR,
    'observation_not_fresh', NULL),
  if(observations < 2 OR observed_at < stable_since + INTERVAL 48 HOUR,
    'stability_not_established', NULL),
  if(NOT has_usual OR gas_km3_ratio BETWEEN 0.5 AND 2, NULL, 'volume_outlier_gas_km3'),
  if(NOT has_usual OR oil_m3_ratio BETWEEN 0.5 AND 2, NULL, 'volume_outlier_oil_m3')) AS reasons
FROM measured
