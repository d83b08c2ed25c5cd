-- The stored winners once all declarations have arrived.
SELECT idpozo AS well_id, anio AS year, mes AS month, period, row_id, is_amended,
  if(isfinite(prod_pet), prod_pet, NULL) AS oil_m3,
  if(isfinite(prod_gas), prod_gas, NULL) AS gas_km3,
  idempresa AS company_id, idareapermisoconcesion AS area_id, _sdc_batched_at AS batched_at
FROM {{winning_declarations}}
