-- The basin's series in the units of its CSV downloads.
WITH series AS (
  SELECT *, if(fluid = 'gas', 1e6, 1) AS scale, if(mode = 'volume', scale, 1) AS shown_scale,
    fluid = 'gas' AND value_usd IS NOT NULL AS is_scenario
  FROM {{production_series}} WHERE dimension = 'basin'
)
SELECT fluid, mode, period, volume * scale AS volume, rate * scale AS daily_rate, price, value_usd,
  if(mode = 'value', 'USD_estimated', if(fluid = 'oil', 'bbl', 'm3')) AS metric_unit,
  (period - INTERVAL 1 MONTH)::DATE AS mom_base_period,
  mom_delta * shown_scale AS mom_delta, mom_pct,
  (period - INTERVAL 12 MONTH)::DATE AS yoy_base_period,
  yoy_delta * shown_scale AS yoy_delta, yoy_pct,
  if(is_scenario, 'GAS_HUB_MONTHLY', NULL) AS benchmark,
  if(is_scenario, 'AVERAGE_1036_BTU_V1', NULL) AS energy_basis,
  if(is_scenario, 1036 / 0.028316846592 / 1e6, NULL) AS mmbtu_per_m3
FROM series
LEFT JOIN (
  SELECT fluid, mode, period, metric_value AS price FROM {{kpi_metrics}} WHERE kind = 'price'
) USING (fluid, mode, period)
