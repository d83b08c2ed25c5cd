-- Volume and daily rate against the previous month and the same month a year before.
WITH panel AS (SELECT * FROM {{entity_panel}})
SELECT c.fluid, c.dimension, c.entity_id, c.period, c.volume, c.rate,
  m.volume AS mom_volume,
  if(abs(c.volume - m.volume) < 1e-9, 0, c.volume - m.volume) AS mom_volume_delta,
  if(m.volume > 0, 100 * mom_volume_delta / m.volume, NULL) AS mom_volume_pct,
  y.volume AS yoy_volume,
  if(abs(c.volume - y.volume) < 1e-9, 0, c.volume - y.volume) AS yoy_volume_delta,
  if(y.volume > 0, 100 * yoy_volume_delta / y.volume, NULL) AS yoy_volume_pct,
  m.rate AS mom_rate, if(abs(c.rate - m.rate) < 1e-9, 0, c.rate - m.rate) AS mom_rate_delta,
  if(m.rate > 0, 100 * mom_rate_delta / m.rate, NULL) AS mom_rate_pct,
  y.rate AS yoy_rate, if(abs(c.rate - y.rate) < 1e-9, 0, c.rate - y.rate) AS yoy_rate_delta,
  if(y.rate > 0, 100 * yoy_rate_delta / y.rate, NULL) AS yoy_rate_pct,
  m.value_usd AS mom_value_usd, y.value_usd AS yoy_value_usd,
  CASE WHEN yoy_rate_delta > 0 THEN 'positive' WHEN yoy_rate_delta < 0 THEN 'negative'
    ELSE 'neutral' END AS yoy_trend
FROM panel c
LEFT JOIN panel m ON m.fluid = c.fluid AND m.dimension = c.dimension
  AND m.entity_id = c.entity_id AND m.period = c.period - INTERVAL 1 MONTH
LEFT JOIN panel y ON y.fluid = c.fluid AND y.dimension = c.dimension
  AND y.entity_id = c.entity_id AND y.period = c.period - INTERVAL 12 MONTH
