-- Producing wells and output per well and calendar day, with their changes.
WITH seen AS (
  SELECT fluid, dimension, entity_id, period, producing_wells AS n,
    volume * if(fluid = 'gas', 1e6, 1) / days_in_month / nullif(producing_wells, 0) AS output
  FROM {{entity_panel}} WHERE NOT is_absent
)
SELECT fluid, dimension, entity_id, period, c.n AS wells, c.output AS per_well_day,
  c.n - m.n AS mom_net_wells, c.n - y.n AS yoy_net_wells,
  if(m.n > 0, 100 * (c.n - m.n) / m.n, NULL) AS mom_wells_pct,
  if(y.n > 0, 100 * (c.n - y.n) / y.n, NULL) AS yoy_wells_pct,
  if(m.output > 0, 100 * (c.output - m.output) / m.output, NULL) AS mom_per_well_pct,
  if(y.output > 0, 100 * (c.output - y.output) / y.output, NULL) AS yoy_per_well_pct
FROM {{shown_months}}
LEFT JOIN seen c USING (fluid, dimension, entity_id, period)
LEFT JOIN (SELECT * REPLACE ((period + INTERVAL 1 MONTH)::DATE AS period) FROM seen) m
  USING (fluid, dimension, entity_id, period)
LEFT JOIN (SELECT * REPLACE ((period + INTERVAL 12 MONTH)::DATE AS period) FROM seen) y
  USING (fluid, dimension, entity_id, period)
WHERE mode = 'volume'
