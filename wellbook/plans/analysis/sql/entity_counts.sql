-- How many companies and areas produced, only reported, or were absent.
SELECT fluid, dimension, period, count(*) AS entity_count,
  count(*) FILTER (reported_rows > 0) AS reported_count,
  count(*) FILTER (volume > 0) AS producing_count,
  reported_count - producing_count AS idle_count, entity_count - reported_count AS absent_count
FROM {{entity_panel}}
WHERE dimension <> 'basin'
GROUP BY fluid, dimension, period
