-- The company totals once all declarations have arrived.
SELECT coalesce(company_id, '__missing__') AS company_id, period, count(*) AS row_count,
  count(*) FILTER (f.oil_m3 > 0) AS oil_rows,
  if(abs(sum(f.oil_m3)) >= 1e-6, sum(f.oil_m3), 0) AS oil_m3,
  if(abs(sum(f.gas_km3)) >= 1e-6, sum(f.gas_km3), 0) AS gas_km3
FROM {{well_month_fact}} f
GROUP BY ALL
