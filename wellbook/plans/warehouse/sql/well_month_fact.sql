-- One in-scope declaration per well and accepted month.
SELECT concat_ws(':', idpozo, anio, mes) AS well_month_id,
  idpozo AS well_id, anio AS year, mes AS month, period,
  day(last_day(period))::INT AS days_in_month,
  if(isfinite(prod_pet), prod_pet, NULL) AS oil_m3,
  if(isfinite(prod_gas), prod_gas, NULL) AS gas_km3,
  if(isfinite(prod_agua), prod_agua, NULL) AS water_m3,
  if(isfinite(tef), tef, NULL) AS effective_days,
  idempresa AS company_id, empresa AS company_name,
  idareapermisoconcesion AS area_id, areapermisoconcesion AS area_name,
  fecha_data AS data_date, _sdc_batched_at AS batched_at, row_id
FROM {{winning_declarations}}
