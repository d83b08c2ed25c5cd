-- The company and area rankings in both modes, against both bases.
WITH panel AS (SELECT * FROM {{entity_panel}}),
modes AS (
  SELECT *, unnest(['volume', 'value']) AS mode, unnest([volume, value_usd]) AS shown FROM panel
), selections AS (
  SELECT *, unnest(['mom', 'yoy']) AS comparison,
    (period - to_months(unnest([1, 12])))::DATE AS base_period
  FROM modes WHERE dimension <> 'basin'
)
SELECT c.fluid, c.dimension, c.entity_id, c.period, c.mode, c.comparison, d.entity_name,
  c.volume_rank, c.volume, c.producing_wells, c.shown, c.base_period, b.shown AS base,
  if(abs(c.shown - base) < 1e-9, 0, c.shown - base) AS delta,
  if(base > 0, 100 * delta / base, NULL) AS pct,
  if(t.volume > 0, 100 * c.volume / t.volume, NULL) AS share_pct
FROM selections c
JOIN {{entity_directory}} d USING (dimension, entity_id)
JOIN panel t ON t.dimension = 'basin' AND t.fluid = c.fluid AND t.period = c.period
LEFT JOIN modes b ON b.fluid = c.fluid AND b.dimension = c.dimension
  AND b.entity_id = c.entity_id AND b.mode = c.mode AND b.period = c.base_period
