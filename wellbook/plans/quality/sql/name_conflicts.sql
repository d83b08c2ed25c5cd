-- The companies and areas that have several names within a month.
WITH named AS (
  SELECT period, unnest(['company', 'area']) AS dimension,
    unnest([company_id, area_id]) AS entity_id, unnest([company_name, area_name]) AS spelling
  FROM {{well_month_fact}}
)
SELECT dimension, entity_id, period, count(DISTINCT spelling) AS name_count, count(*) AS row_count,
  min(spelling) AS smallest_name, max(spelling) AS largest_name
FROM named
GROUP BY dimension, entity_id, period
HAVING name_count > 1
