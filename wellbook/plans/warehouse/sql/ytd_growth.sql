-- Complete year-to-date volume and USD against the same span a year before.
WITH sums AS (
  SELECT fluid, dimension, entity_id, period, sum(volume) OVER y AS volume,
    if(bool_and(value_usd IS NOT NULL) OVER y, sum(value_usd) OVER y, NULL) AS usd
  FROM {{entity_panel}}
  WINDOW y AS (PARTITION BY fluid, dimension, entity_id, year(period) ORDER BY period)
)
SELECT c.fluid, c.dimension, c.entity_id, c.period,
  c.volume AS ytd_volume, p.volume AS prior_ytd_volume,
  if(p.volume > 0, 100 * (c.volume - p.volume) / p.volume, NULL) AS ytd_volume_pct,
  c.usd AS ytd_value_usd, p.usd AS prior_ytd_value_usd,
  if(p.usd > 0, 100 * (c.usd - p.usd) / p.usd, NULL) AS ytd_value_pct
FROM sums c
LEFT JOIN sums p ON p.fluid = c.fluid AND p.dimension = c.dimension
  AND p.entity_id = c.entity_id AND p.period = c.period - INTERVAL 12 MONTH
