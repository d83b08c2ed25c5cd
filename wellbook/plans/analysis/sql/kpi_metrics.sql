-- The basin's five summary cards per month and mode.
WITH quotes AS (
  SELECT product AS fluid, period, price, unnest(['volume', 'value']) AS mode
  FROM {{price_validity}} WHERE price_valid AND NOT is_ambiguous
), cards AS (
  SELECT fluid, period, mode, unnest(['rate', 'volume', 'wells', 'estimate', 'price']) AS kind,
    unnest([if(mode = 'volume', rate, daily_value_usd), shown, producing_wells, value_usd, price])
      AS metric_value
  FROM {{entity_observations}} LEFT JOIN quotes USING (fluid, period, mode)
  WHERE dimension = 'basin'
), bases AS (
  SELECT * FROM cards WHERE kind <> 'price'
  UNION ALL SELECT fluid, period, mode, 'price', price FROM quotes
)
SELECT c.*,
  if(m.metric_value > 0, 100 * (c.metric_value - m.metric_value) / m.metric_value, NULL) AS mom_pct,
  if(y.metric_value > 0, 100 * (c.metric_value - y.metric_value) / y.metric_value, NULL) AS yoy_pct
FROM cards c
LEFT JOIN bases m ON m.fluid = c.fluid AND m.mode = c.mode AND m.kind = c.kind
  AND m.period = c.period - INTERVAL 1 MONTH
LEFT JOIN bases y ON y.fluid = c.fluid AND y.mode = c.mode AND y.kind = c.kind
  AND y.period = c.period - INTERVAL 12 MONTH
