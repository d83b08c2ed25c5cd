-- Each fact three times: under the basin, its company or group, and its area.
WITH grouped AS (
  SELECT f.*, g.operator_group_id, g.operator_group_name, g.rule_version,
    coalesce(company_id, '__missing__') AS legal_id,
    coalesce(company_name, 'Sin operador declarado') AS legal_name,
    unnest(['basin', 'company', 'area']) AS dimension
  FROM {{well_month_fact}} f
  LEFT JOIN company_groups g ON g.legal_operator_id = f.company_id
    AND regexp_full_match(valid_from, '\d{4}-\d\d-\d\d') AND try_cast(valid_from AS DATE) <= period
    AND (coalesce(valid_to, '') = ''
      OR (regexp_full_match(valid_to, '\d{4}-\d\d-\d\d') AND period <= try_cast(valid_to AS DATE)))
)
SELECT *,
  CASE dimension WHEN 'basin' THEN 'total'
    WHEN 'company' THEN coalesce(operator_group_id, legal_id)
    ELSE coalesce(area_id, '__missing__') END AS entity_id,
  CASE dimension WHEN 'basin' THEN 'Total'
    WHEN 'company' THEN coalesce(operator_group_name, legal_name)
    ELSE coalesce(area_name, 'Sin área declarada') END AS entity_name
FROM grouped
