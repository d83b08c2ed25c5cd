-- Production and wells per legal company and month.
SELECT concat_ws(':', period, company_id) AS company_month_id, company_id, period,
  max(company_name) AS company_name, max(days_in_month) AS days_in_month, count(*) AS row_count,
  count(DISTINCT well_id) AS well_count,
  count(DISTINCT well_id) FILTER (oil_m3 > 0) AS wells_with_oil,
  sum(oil_m3) AS oil_m3, sum(gas_km3) AS gas_km3, sum(water_m3) AS water_m3,
  sum(effective_days) AS effective_days,
  max(batched_at) AS last_batched_at, max(data_date) AS last_data_date
FROM {{well_month_fact}}
GROUP BY company_id, period
