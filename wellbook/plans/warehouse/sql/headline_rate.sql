-- The latest accepted month's oil per calendar day and per effective day.
SELECT period, days_in_month, count(*) AS row_count,
  sum(f.oil_m3) AS oil_m3, sum(f.effective_days) AS effective_days,
  sum(f.oil_m3) / days_in_month AS rate_m3_per_day,
  rate_m3_per_day * 6.28981077 AS rate_bbl_per_day,
  sum(f.oil_m3) / nullif(sum(f.effective_days), 0) AS productivity_m3_per_day,
  productivity_m3_per_day * 6.28981077 AS productivity_bbl_per_day,
  max(batched_at) AS last_batched_at, max(data_date) AS last_data_date
FROM {{well_month_fact}} f
GROUP BY period, days_in_month
ORDER BY period DESC
LIMIT 1
