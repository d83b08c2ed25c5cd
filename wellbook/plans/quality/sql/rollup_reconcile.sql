-- Monthly oil of the fresh and the retained rollups against the current fact.
WITH retained_companies AS (
  WITH declarations AS (SELECT * FROM prior_declarations) SELECT * FROM {{company_month}}
), retained_areas AS (
  WITH declarations AS (SELECT * FROM prior_declarations) SELECT * FROM {{area_month}}
), rolled AS (
  SELECT snapshot, dimension, period, coalesce(sum(oil_m3), 0) AS rollup_oil_m3
  FROM (
    SELECT 'current' AS snapshot, 'company' AS dimension, period, oil_m3 FROM {{company_month}}
    UNION ALL SELECT 'current', 'area', period, oil_m3 FROM {{area_month}}
    UNION ALL SELECT 'prior', 'company', period, oil_m3 FROM retained_companies
    UNION ALL SELECT 'prior', 'area', period, oil_m3 FROM retained_areas)
  GROUP BY ALL
), detailed AS (
  SELECT unnest(['current', 'current', 'prior', 'prior']) AS snapshot,
    unnest(['company', 'area', 'company', 'area']) AS dimension,
    period, coalesce(sum(oil_m3), 0) AS fact_oil_m3
  FROM {{well_month_fact}} GROUP BY period
)
SELECT *,
  CASE WHEN rollup_oil_m3 IS NULL THEN 'missing_in_rollup'
    WHEN fact_oil_m3 IS NULL THEN 'missing_in_fact'
    WHEN abs(rollup_oil_m3 - fact_oil_m3) > 0.0001 THEN 'differs' ELSE 'match' END AS status
FROM rolled FULL JOIN detailed USING (snapshot, dimension, period)
