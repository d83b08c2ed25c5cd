-- The ordered lists of growing, declining, baseless, producing and inactive entities.
WITH ranking AS (
  SELECT *, round(if(dimension = 'company', delta, pct), 6) AS growth
  FROM {{entity_ranking}} WHERE mode = 'volume' AND comparison = 'yoy'
), lists AS (
  SELECT *, 'growing' AS list_name, growth AS by_number, '' AS by_text FROM ranking WHERE delta > 0
  UNION ALL SELECT *, 'declining', growth, '' FROM ranking WHERE delta < 0
  UNION ALL SELECT *, 'no_base', 0, '' FROM ranking WHERE base IS NULL
  UNION ALL SELECT *, 'producing', producing_wells, '' FROM ranking WHERE volume > 0
  UNION ALL SELECT *, 'inactive', 0, lower(strip_accents(entity_name)) FROM ranking WHERE volume = 0
)
SELECT list_name, fluid, dimension, period, entity_id,
  row_number() OVER (
    PARTITION BY list_name, fluid, dimension, period
    ORDER BY by_number DESC NULLS LAST, by_text, volume_rank) AS position,
  entity_name, volume_rank, producing_wells, volume, delta, pct, share_pct
FROM lists
