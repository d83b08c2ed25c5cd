-- Production, wells and companies per area and month.
SELECT concat_ws(':', period, area_id) AS area_month_id, area_id, period,
  max(area_name) AS area_name, max(days_in_month) AS days_in_month, count(*) AS row_count,
  count(DISTINCT well_id) AS well_count, count(DISTINCT company_id) AS company_count,
  count(DISTINCT well_id) FILTER (oil_m3 > 0) AS wells_with_oil,
  sum(oil_m3) AS oil_m3, sum(gas_km3) AS gas_km3, sum(water_m3) AS water_m3,
  sum(effective_days) AS effective_days,
  max(batched_at) AS last_batched_at, max(data_date) AS last_data_date
FROM {{well_month_fact}}
GROUP BY area_id, period
