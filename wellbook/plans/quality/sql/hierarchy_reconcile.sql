-- The fresh and the retained companies and areas against the current basin.
WITH panel AS (SELECT * FROM {{entity_panel}}),
levels AS (
  SELECT snapshot, fluid, dimension, period, sum(volume) AS entity_volume,
    if(count(value_usd) = count(*), sum(value_usd), NULL) AS entity_usd
  FROM (SELECT 'current' AS snapshot, * FROM panel UNION ALL SELECT 'prior', * FROM {{prior_panel}})
  WHERE dimension <> 'basin' GROUP BY ALL
)
SELECT snapshot, fluid, l.dimension, period, t.volume AS total_volume, entity_volume,
  t.value_usd AS total_usd, entity_usd,
  CASE WHEN abs(entity_volume - total_volume) > greatest(1e-8, 1e-10 * abs(total_volume))
      THEN 'volume_differs'
    WHEN (entity_usd IS NULL) <> (total_usd IS NULL) THEN 'availability_differs'
    WHEN abs(entity_usd - total_usd) > greatest(1e-6, 1e-10 * abs(total_usd)) THEN 'value_differs'
    ELSE 'match' END AS status
FROM levels l JOIN panel t USING (fluid, period)
WHERE t.dimension = 'basin'
