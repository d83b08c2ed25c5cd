-- Every company's and area's history in the units of its CSV downloads.
WITH history AS (
  SELECT *, if(fluid = 'gas', 1e6, 1) AS scale, if(mode = 'volume', scale, 1) AS shown_scale
  FROM {{entity_ranking}}
  WHERE comparison = 'yoy' AND period >= DATE '2023-09-01'
    AND period >= (SELECT min(period) FROM {{well_month_fact}})
)
SELECT fluid, dimension, entity_id, period, mode, entity_name,
  if(mode = 'value', 'usd', if(fluid = 'oil', 'bbl', 'm3')) AS shown_unit,
  volume * scale AS volume, shown * shown_scale AS shown, share_pct, producing_wells AS wells,
  base_period, base * shown_scale AS base, delta * shown_scale AS delta, pct
FROM history
