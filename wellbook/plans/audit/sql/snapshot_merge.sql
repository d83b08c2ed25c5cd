-- The changes that turn the retained fact into the current one.
WITH stored AS (
  SELECT well_id, year, month, period, oil_m3, gas_km3, water_m3, effective_days,
    company_id, area_id
  FROM {{prior_fact}}
), target AS (
  SELECT well_id, year, month, period, oil_m3, gas_km3, water_m3, effective_days,
    company_id, area_id
  FROM {{well_month_fact}}
), changes AS (
  SELECT 'insert' AS action, * FROM target ANTI JOIN stored USING (well_id, year, month)
  UNION ALL
  SELECT 'delete', * FROM stored ANTI JOIN target USING (well_id, year, month)
  UNION ALL
  SELECT 'update', * FROM (SELECT * FROM target EXCEPT SELECT * FROM stored)
  SEMI JOIN stored USING (well_id, year, month)
)
SELECT well_id, year, month, * EXCLUDE (well_id, year, month) FROM changes
