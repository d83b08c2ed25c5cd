-- The two sections of a release.
WITH mart AS (
  SELECT * REPLACE (if(value_usd IS NULL, 'unavailable', valuation_method) AS valuation_method)
  FROM {{dashboard_month}}
)
SELECT 'entities' AS section,
  row_number() OVER (ORDER BY dimension, fluid, entity_id, period) AS position,
  fluid, period, dimension, entity_id, entity_name, volume_rank,
  if(dimension = 'area', NULL, rule_version) AS rule_version,
  if(dimension = 'area', '', legal_companies) AS legal_companies,
  volume, rate, producing_wells, value_usd, daily_value_usd, ytd_value_usd, price_usd,
  valuation_method
FROM mart WHERE dimension <> 'basin'
UNION ALL BY NAME
SELECT 'production' AS section, row_number() OVER (ORDER BY fluid, period) AS position,
  fluid, period, volume, rate, producing_wells, value_usd, daily_value_usd, ytd_value_usd,
  price_usd, valuation_method
FROM mart WHERE dimension = 'basin'
