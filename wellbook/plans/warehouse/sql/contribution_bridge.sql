-- Each yearly change in daily rate as five contributors and a remainder.
WITH marked AS (SELECT * FROM {{marked_contributors}} WHERE dimension <> 'basin'),
steps AS (
  SELECT fluid, dimension, period, entity_id, entity_name, false AS is_rest,
    yoy_rate_delta AS rate_delta
  FROM marked JOIN {{entity_directory}} USING (dimension, entity_id)
  WHERE contribution_selected
  UNION ALL
  SELECT fluid, dimension, period, 'rest', 'Resto', true,
    if(count(yoy_rate_delta) > 0,
      coalesce(sum(yoy_rate_delta) FILTER (NOT contribution_selected), 0), NULL)
  FROM marked GROUP BY fluid, dimension, period
)
SELECT fluid, dimension, period,
  (row_number() OVER (
    PARTITION BY fluid, dimension, period ORDER BY is_rest, rate_delta DESC, entity_id
  ))::INT AS position,
  entity_id, entity_name, is_rest, rate_delta
FROM steps
