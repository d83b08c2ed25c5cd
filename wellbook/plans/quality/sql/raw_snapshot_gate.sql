-- Each annual load's profile and verdict.
WITH rows AS (
  SELECT *,
    formacion IS NOT NULL AND tipo_de_recurso IS NOT NULL
      AND NOT (formacion = 'piedra umbria' AND tipo_de_recurso = 'NO CONVENCIONAL') AS outside,
    outside AND prod_pet < 0 AND prod_pet >= -1e-12 AS oil_roundoff,
    outside AND prod_gas < 0 AND prod_gas >= -1e-12 AS gas_roundoff,
    row_number() OVER (PARTITION BY load_id, idpozo, anio, mes) AS copy_no
  FROM declarations
), loads AS (
  SELECT m.load_id, count(row_id) AS row_count,
    count(row_id) FILTER (r.anio IS DISTINCT FROM m.anio) AS outside_year_rows,
    count(row_id) FILTER (idpozo IS NULL OR r.anio IS NULL OR mes IS NULL) AS null_keys,
    count(row_id) FILTER (r.anio IS NULL OR mes IS NULL OR mes NOT BETWEEN 1 AND 12
      OR r.anio > 2026 OR (r.anio = 2026 AND mes > 10)) AS invalid_periods,
    count(row_id) FILTER (_sdc_batched_at IS NULL) AS null_load_times,
    count(row_id) FILTER (copy_no > 1) AS duplicate_rows,
    count(row_id) FILTER (oil_roundoff OR gas_roundoff) AS roundoff_rows,
    count(row_id) FILTER (prod_pet IS NULL OR prod_gas IS NULL
      OR NOT isfinite(prod_pet) OR NOT isfinite(prod_gas)
      OR (prod_pet < 0 AND NOT oil_roundoff) OR (prod_gas < 0 AND NOT gas_roundoff))
      AS invalid_volumes,
    min(_sdc_batched_at) AS oldest_load, max(_sdc_batched_at) AS newest_load
  FROM load_manifests m LEFT JOIN rows r USING (load_id)
  GROUP BY m.load_id
)
SELECT l.*,
  if(row_count > 0 AND row_count = year_rows
    AND outside_year_rows + null_keys + invalid_periods + null_load_times + duplicate_rows
      + invalid_volumes = 0
    AND coverage_status = 'reviewed_complete_snapshot' AND hash_scope = 'official_csv_bytes'
    AND extracted_at >= TIMESTAMPTZ '2026-10-08 12:00:00+00' AND extracted_at <= oldest_load
    AND newest_load <= TIMESTAMPTZ '2026-10-15 12:00:00+00', 'pass', 'fail') AS status
FROM loads l JOIN load_manifests USING (load_id)
