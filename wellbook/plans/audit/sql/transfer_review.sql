-- Why each restatement can't be transferred within the baseline, if it can't.
SELECT period, old_company_id, new_company_id, old_area_id, new_area_id, well_months,
  CASE WHEN old_company_id <> new_company_id THEN 'company_changed'
    WHEN changed_volumes > 0 THEN 'volumes_changed'
    WHEN oil_volume < 0 OR gas_volume < 0 THEN 'negative_volume'
    WHEN fluid IS NULL THEN 'unknown_origin'
    ELSE 'applicable' END AS verdict
FROM {{dimension_transitions}}
LEFT JOIN (
  SELECT fluid, entity_id AS old_area_id, period FROM {{accepted_baseline}}
  WHERE dimension = 'area' AND fluid = 'oil'
) USING (old_area_id, period)
