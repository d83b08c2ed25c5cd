-- A proportional circle for every mapped area, month and mode.
WITH valued AS (
  SELECT fluid, area_id, period, unnest(['volume', 'value']) AS mode, anchor_lon, anchor_lat,
    unnest(if(is_absent, [NULL, NULL], [volume, value_usd])) AS map_value
  FROM {{entity_panel}} JOIN {{area_map_compile}} ON dimension = 'area' AND entity_id = area_id
  WHERE status = 'mapped'
)
SELECT *, greatest(max(map_value) OVER (PARTITION BY fluid, period, mode), 0) AS scale_max,
  CASE WHEN map_value > 0 THEN 28 * sqrt(map_value / scale_max) ELSE 0 END AS radius
FROM valued
