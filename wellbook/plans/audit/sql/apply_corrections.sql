-- The baseline with every correction whose three targets exist.
WITH baseline AS (SELECT * FROM {{accepted_baseline}}),
latest AS (
  SELECT * FROM reviewed_corrections
  QUALIFY row_number() OVER (PARTITION BY well_id, periodo ORDER BY correction_id DESC) = 1
), targets AS (
  SELECT correction_id, gas_delta_million_m3 AS delta, 'gas' AS fluid, periodo AS period,
    unnest(['basin', 'company', 'area']) AS dimension,
    unnest(['total', coalesce(operator_group_id, company_id, '__missing__'),
      coalesce(area_id, '__missing__')]) AS entity_id
  FROM latest
  LEFT JOIN company_groups ON legal_operator_id = company_id
    AND regexp_full_match(valid_from, '\d{4}-\d\d-\d\d') AND try_cast(valid_from AS DATE) <= periodo
    AND (coalesce(valid_to, '') = ''
      OR (regexp_full_match(valid_to, '\d{4}-\d\d-\d\d') AND periodo <= try_cast(valid_to AS DATE)))
  WHERE well_id IS NOT NULL AND isfinite(gas_delta_million_m3) AND gas_delta_million_m3 > 0
), applied AS (
  SELECT * FROM targets SEMI JOIN baseline USING (fluid, dimension, entity_id, period)
  QUALIFY count(*) OVER (PARTITION BY correction_id) = 3
), summed AS (
  SELECT fluid, dimension, entity_id, period, volume AS anchor, producing_wells AS wells,
    days_in_month, count(delta) AS corrections, coalesce(sum(delta), 0) AS volume_added
  FROM baseline LEFT JOIN applied USING (fluid, dimension, entity_id, period)
  GROUP BY ALL
)
SELECT fluid, dimension, entity_id, period, anchor + volume_added AS volume,
  volume / days_in_month AS rate, wells + corrections AS producing_wells, corrections, volume_added
FROM summed
