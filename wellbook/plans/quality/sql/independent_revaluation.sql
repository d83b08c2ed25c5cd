-- Each month's USD from its total volume, against the well and entity marts.
WITH volumes AS (
  SELECT fluid, period, count(*) AS fact_rows,
    count(*) FILTER (amount IS NULL OR amount < 0) AS invalid_rows,
    coalesce(sum(amount), 0) AS native_volume
  FROM (
    SELECT period, unnest(['oil', 'gas']) AS fluid, unnest([oil_m3, gas_km3]) AS amount
    FROM {{well_month_fact}})
  GROUP BY ALL
), valued AS (
  SELECT 'well' AS level, period, oil_usd, gas_usd FROM {{well_valuation}}
  UNION ALL SELECT entity_type, period, oil_usd, gas_usd FROM {{valuation_entity_month}}
), levels AS (
  SELECT fluid, period, level, if(count(usd) = count(*), sum(usd), NULL) AS usd
  FROM (SELECT *, unnest(['oil', 'gas']) AS fluid, unnest([oil_usd, gas_usd]) AS usd FROM valued)
  GROUP BY ALL
), sums AS (
  SELECT fluid, period, max(usd) FILTER (level = 'well') AS well_usd,
    max(usd) FILTER (level = 'company') AS company_usd, max(usd) FILTER (level = 'area') AS area_usd
  FROM levels GROUP BY ALL
)
SELECT volumes.*, price_usd AS price,
  if(invalid_rows = 0,
    native_volume * if(fluid = 'oil', 6.28981077, 1000 * 1036 / 0.028316846592 / 1e6) * price,
    NULL) AS expected_usd,
  well_usd, company_usd, area_usd,
  CASE WHEN coalesce(expected_usd, well_usd, company_usd, area_usd) IS NULL THEN 'unavailable'
    WHEN abs(well_usd - expected_usd) <= greatest(1e-7, 1e-10 * expected_usd)
      AND abs(company_usd - expected_usd) <= greatest(1e-7, 1e-10 * expected_usd)
      AND abs(area_usd - expected_usd) <= greatest(1e-7, 1e-10 * expected_usd) THEN 'match'
    ELSE 'differs' END AS status
FROM volumes JOIN sums USING (fluid, period) JOIN {{shown_prices}} USING (fluid, period)
