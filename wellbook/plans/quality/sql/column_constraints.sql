-- The failures of each column rule.
WITH fact AS (SELECT * FROM {{well_month_fact}}),
companies AS (SELECT * FROM {{dim_company}}),
areas AS (SELECT * FROM {{dim_area}}),
results (rule, checked_rows, failures) AS (
  SELECT 'raw_key_not_null', count(*),
    count(*) FILTER (idpozo IS NULL OR anio IS NULL OR mes IS NULL)
  FROM declarations
  UNION ALL
  SELECT 'raw_amended_accepted', count(*), count(*) FILTER (rectificado NOT IN ('t', 'f'))
  FROM declarations
  UNION ALL
  SELECT 'fact_effective_days_range', count(*),
    count(*) FILTER (effective_days NOT BETWEEN 0 AND 31.5)
  FROM fact
  UNION ALL
  SELECT 'fact_period_matches_key', count(*),
    count(*) FILTER (year(period) <> year OR month(period) <> month)
  FROM fact
  UNION ALL SELECT 'company_id_not_null', count(*), count(*) - count(company_id) FROM companies
  UNION ALL SELECT 'company_name_not_null', count(*), count(*) - count(company_name) FROM companies
  UNION ALL SELECT 'area_id_not_null', count(*), count(*) - count(area_id) FROM areas
  UNION ALL SELECT 'area_name_not_null', count(*), count(*) - count(area_name) FROM areas
  UNION ALL
  SELECT 'headline_at_cutoff', count(*), 1 - count(*) FILTER (period = DATE '2026-08-01')
  FROM {{headline_rate}}
)
SELECT rule, if(rule = 'fact_effective_days_range', 'warn', 'error') AS severity,
  checked_rows, failures,
  CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM results
