-- Each area's current name, wells, companies and active span.
SELECT area_id,
  first(area_name ORDER BY period DESC, area_name) FILTER (area_name IS NOT NULL) AS area_name,
  count(DISTINCT well_id) AS well_count, count(DISTINCT company_id) AS company_count,
  min(period) AS first_period, max(period) AS last_period
FROM {{well_month_fact}}
GROUP BY area_id
