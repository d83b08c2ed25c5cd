-- Each legal company's current name, wells and active span.
SELECT company_id,
  first(company_name ORDER BY period DESC, company_name)
    FILTER (company_name IS NOT NULL) AS company_name,
  count(DISTINCT well_id) AS well_count, min(period) AS first_period, max(period) AS last_period
FROM {{well_month_fact}}
GROUP BY company_id
