-- The row count and control total of every model.
SELECT 'company_groups' AS model, count(*) AS row_count, NULL::DOUBLE AS control_total
FROM company_groups
UNION ALL SELECT 'well_month_fact', count(*), sum(oil_m3) FROM {{well_month_fact}}
UNION ALL SELECT 'company_month', count(*), sum(oil_m3) FROM {{company_month}}
UNION ALL SELECT 'area_month', count(*), sum(oil_m3) FROM {{area_month}}
UNION ALL SELECT 'dim_company', count(*), sum(well_count) FROM {{dim_company}}
UNION ALL SELECT 'dim_area', count(*), sum(well_count) FROM {{dim_area}}
UNION ALL SELECT 'headline_rate', count(*), sum(oil_m3) FROM {{headline_rate}}
UNION ALL SELECT 'price_validity', count(*), sum(price) FROM {{price_validity}}
UNION ALL SELECT 'well_valuation', count(*), sum(oil_usd) FROM {{well_valuation}}
UNION ALL SELECT 'valuation_entity_month', count(*), sum(oil_usd) FROM {{valuation_entity_month}}
UNION ALL SELECT 'dashboard_month', count(*), sum(value_usd) FROM {{entity_panel}}
