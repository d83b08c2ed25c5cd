-- Why each correction can't be applied to the baseline, if it can't.
WITH baseline AS (SELECT * FROM {{accepted_baseline}}),
entries AS (
  SELECT c.*, coalesce(operator_group_id, company_id, '__missing__') AS company,
    correction_id < max(correction_id) OVER (PARTITION BY well_id, periodo) AS is_superseded
  FROM (SELECT DISTINCT * FROM reviewed_corrections) c
  LEFT JOIN company_groups ON legal_operator_id = company_id
    AND regexp_full_match(valid_from, '\d{4}-\d\d-\d\d') AND try_cast(valid_from AS DATE) <= periodo
    AND (coalesce(valid_to, '') = ''
      OR (regexp_full_match(valid_to, '\d{4}-\d\d-\d\d') AND periodo <= try_cast(valid_to AS DATE)))
)
SELECT correction_id, well_id, periodo AS period, company_id, area_id,
  CASE WHEN is_superseded THEN 'superseded'
    WHEN well_id IS NULL THEN 'no_well'
    WHEN (isfinite(gas_delta_million_m3) AND gas_delta_million_m3 > 0) IS NOT TRUE
      THEN 'invalid_delta'
    WHEN NOT EXISTS (SELECT 1 FROM baseline b
      WHERE dimension = 'company' AND entity_id = company AND b.period = periodo)
      THEN 'unknown_company_month'
    WHEN NOT EXISTS (SELECT 1 FROM baseline b
      WHERE dimension = 'area' AND entity_id = coalesce(area_id, '__missing__')
        AND b.period = periodo)
      THEN 'unknown_area_month'
    ELSE 'applicable' END AS verdict
FROM entries
