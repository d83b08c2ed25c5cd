-- The corrected areas after restated production has moved between them.
WITH areas AS (
  SELECT fluid, entity_id AS area_id, period, volume AS opening, producing_wells AS wells
  FROM {{apply_corrections}} WHERE dimension = 'area'
), transfers AS (
  SELECT period, old_area_id, new_area_id, unnest(['oil', 'gas']) AS fluid,
    unnest([oil_volume, gas_volume]) AS amount,
    unnest([oil_positive_wells, gas_positive_wells]) AS wells
  FROM {{dimension_transitions}} t
  WHERE old_company_id = new_company_id AND changed_volumes = 0
    AND oil_volume >= 0 AND gas_volume >= 0
    AND EXISTS (SELECT 1 FROM areas a WHERE a.area_id = t.old_area_id AND a.period = t.period)
), entries AS (
  SELECT *, 0 AS arriving, 0 AS leaving FROM areas
  UNION ALL SELECT fluid, new_area_id, period, NULL, wells, amount, 0 FROM transfers
  UNION ALL SELECT fluid, old_area_id, period, NULL, -wells, 0, amount FROM transfers
), summed AS (
  SELECT fluid, area_id, period, sum(wells)::BIGINT AS producing_wells,
    sum(arriving) AS volume_in, sum(leaving) AS volume_out, count(opening) = 0 AS is_created,
    coalesce(sum(opening), 0) + volume_in - volume_out AS closing
  FROM entries GROUP BY fluid, area_id, period
)
SELECT fluid, area_id, period, if(abs(closing) < 1e-6, 0, closing) AS volume,
  volume / day(last_day(period)) AS rate, producing_wells, volume_in, volume_out, is_created
FROM summed
