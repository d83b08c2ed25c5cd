-- Each entity's last 36 months, with holes kept as nulls.
WITH seen AS (SELECT * FROM {{entity_observations}})
SELECT fluid, dimension, entity_id, period, mode, c.volume, c.rate, c.value_usd, c.shown,
  if(abs(c.shown - m.shown) < 1e-9, 0, c.shown - m.shown) AS mom_delta,
  if(m.shown > 0, 100 * mom_delta / m.shown, NULL) AS mom_pct,
  if(abs(c.shown - y.shown) < 1e-9, 0, c.shown - y.shown) AS yoy_delta,
  if(y.shown > 0, 100 * yoy_delta / y.shown, NULL) AS yoy_pct
FROM {{shown_months}}
LEFT JOIN seen c USING (fluid, dimension, entity_id, mode, period)
LEFT JOIN (SELECT * REPLACE ((period + INTERVAL 1 MONTH)::DATE AS period) FROM seen) m
  USING (fluid, dimension, entity_id, mode, period)
LEFT JOIN (SELECT * REPLACE ((period + INTERVAL 12 MONTH)::DATE AS period) FROM seen) y
  USING (fluid, dimension, entity_id, mode, period)
