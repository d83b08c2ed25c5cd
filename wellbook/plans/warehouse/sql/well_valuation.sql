-- Each fact's oil and gas at the same month's benchmark price.
WITH quotes AS (SELECT * FROM {{price_validity}} WHERE NOT is_ambiguous),
priced AS (
  SELECT f.*, f.oil_m3 * 6.28981077 AS oil_bbl, f.gas_km3 * 1000 AS gas_m3,
    if(f.gas_km3 >= 0, gas_m3 * 1036 / 0.028316846592 / 1e6, NULL) AS gas_mmbtu,
    if(o.price_valid, o.price, NULL) AS oil_price, if(g.price_valid, g.price, NULL) AS gas_price,
    CASE WHEN o.period IS NULL THEN 'missing_price'
      WHEN NOT o.price_valid THEN 'invalid_price'
      WHEN f.oil_m3 >= 0 THEN 'available' ELSE 'invalid_volume' END AS oil_status,
    CASE WHEN g.period IS NULL THEN 'missing_price'
      WHEN g.energy_basis IS DISTINCT FROM 'AVERAGE_1036_BTU_V1' THEN 'invalid_energy_basis'
      WHEN NOT g.price_valid THEN 'invalid_price'
      WHEN f.gas_km3 >= 0 THEN 'reference_scenario' ELSE 'invalid_volume' END AS gas_status
  FROM {{well_month_fact}} f
  LEFT JOIN quotes o
    ON o.period = f.period AND o.product = 'oil' AND o.benchmark = 'OIL_SPOT_MONTHLY'
  LEFT JOIN quotes g
    ON g.period = f.period AND g.product = 'gas' AND g.benchmark = 'GAS_HUB_MONTHLY'
)
SELECT well_id, year, month, period, company_id, area_id,
  oil_bbl, oil_price, if(oil_status = 'available', oil_bbl * oil_price, NULL) AS oil_usd,
  oil_status, gas_m3, gas_mmbtu, gas_price,
  if(gas_status = 'reference_scenario', gas_mmbtu * gas_price, NULL) AS gas_usd, gas_status
FROM priced
