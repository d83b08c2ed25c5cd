-- The well-months whose company or area was restated.
SELECT a.period,
  coalesce(b.company_id, '__missing__') AS old_company_id,
  coalesce(a.company_id, '__missing__') AS new_company_id,
  coalesce(b.area_id, '__missing__') AS old_area_id,
  coalesce(a.area_id, '__missing__') AS new_area_id,
  count(*) AS well_months,
  coalesce(sum(a.oil_m3 * 6.28981077), 0) AS oil_volume,
  coalesce(sum(a.gas_km3 / 1000), 0) AS gas_volume,
  count(*) FILTER (a.oil_m3 > 0) AS oil_positive_wells,
  count(*) FILTER (a.gas_km3 > 0) AS gas_positive_wells,
  count(*) FILTER (a.oil_m3 <> b.oil_m3 OR a.gas_km3 <> b.gas_km3) AS changed_volumes
FROM {{prior_fact}} b JOIN {{well_month_fact}} a USING (well_id, year, month)
WHERE old_company_id <> new_company_id OR old_area_id <> new_area_id
GROUP BY ALL
