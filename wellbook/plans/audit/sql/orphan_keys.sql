-- The ids that one snapshot's facts use and the other snapshot lacks.
WITH used AS (
  SELECT fact_snapshot, unnest(['company', 'area']) AS dimension,
    unnest([company_id, area_id]) AS entity_id, well_id, period
  FROM (
    SELECT 'current' AS fact_snapshot, * FROM {{well_month_fact}}
    UNION ALL SELECT 'prior', * FROM {{prior_fact}})
), known AS (
  SELECT DISTINCT if(fact_snapshot = 'prior', 'current', 'prior') AS fact_snapshot,
    dimension, entity_id
  FROM used
)
SELECT fact_snapshot, dimension, entity_id, count(*) AS fact_rows,
  count(DISTINCT well_id) AS well_count, min(period) AS first_period, max(period) AS last_period
FROM used ANTI JOIN known USING (fact_snapshot, dimension, entity_id)
WHERE entity_id IS NOT NULL
GROUP BY ALL
