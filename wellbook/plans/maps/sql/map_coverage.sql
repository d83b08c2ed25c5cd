-- The share of each month's production that lies in mapped areas.
SELECT fluid, period, count(*) AS area_count, count(*) FILTER (status = 'mapped') AS located_areas,
  count(*) FILTER (NOT is_absent) AS reported_areas,
  count(*) FILTER (status = 'mapped' AND NOT is_absent) AS located_reported_areas,
  sum(volume) AS total_volume, sum(if(status = 'mapped', volume, 0)) AS located_volume,
  if(total_volume > 0, 100 * located_volume / total_volume, NULL) AS located_share_pct
FROM {{entity_panel}} JOIN {{area_map_compile}} ON dimension = 'area' AND entity_id = area_id
GROUP BY fluid, period
