-- Each entity's last three observed years side by side.
WITH seen AS (
  SELECT *, unnest(range(1, 13))::INT AS month,
    dense_rank() OVER (PARTITION BY fluid, dimension, entity_id, mode ORDER BY year(period) DESC)
      AS place
  FROM {{entity_observations}}
)
SELECT fluid, dimension, entity_id, mode, month,
  max(year(period)::INT) FILTER (place = 1) AS year_1,
  max(year(period)::INT) FILTER (place = 2) AS year_2,
  max(year(period)::INT) FILTER (place = 3) AS year_3,
  max(shown) FILTER (place = 1 AND month(period) = month) AS value_1,
  max(shown) FILTER (place = 2 AND month(period) = month) AS value_2,
  max(shown) FILTER (place = 3 AND month(period) = month) AS value_3
FROM seen
GROUP BY fluid, dimension, entity_id, mode, month
