-- All legal company months and area months, newest and largest in oil first.
WITH months AS (
  SELECT 'company' AS dimension, period, company_id AS entity_id, oil_m3, well_count,
    wells_with_oil, effective_days
  FROM {{company_month}}
  UNION ALL
  SELECT 'area', period, area_id, oil_m3, well_count, wells_with_oil, effective_days
  FROM {{area_month}}
)
SELECT dimension,
  row_number() OVER (
    PARTITION BY dimension
    ORDER BY period DESC, round(oil_m3, 6) DESC NULLS LAST, entity_id NULLS LAST) AS position,
  * EXCLUDE (dimension)
FROM months
