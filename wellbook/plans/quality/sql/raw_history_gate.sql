-- Each loaded or claimed month's counters and verdict.
WITH rows AS (
  SELECT d.*,
    coalesce(formacion = 'piedra umbria' AND tipo_de_recurso = 'NO CONVENCIONAL', false) AS scoped,
    d.anio = m.anio AND _source_sha256 = source_sha256 AS hash_ok,
    idpozo > 0 AND d.anio BETWEEN 2023 AND 2026
      AND periodo = try(make_date(d.anio, mes, 1)) AS key_ok,
    isfinite(prod_pet) AND isfinite(prod_gas)
      AND NOT (scoped AND (prod_pet < 0 OR prod_gas < 0)) AS volume_ok,
    _sdc_extracted_at >= TIMESTAMPTZ '2026-10-08 12:00:00+00'
      AND _sdc_extracted_at <= _sdc_batched_at
      AND _sdc_batched_at <= TIMESTAMPTZ '2026-10-15 12:00:00+00' AS time_ok
  FROM declarations d LEFT JOIN load_manifests m USING (load_id)
), claims AS (
  SELECT load_id, year(claim.periodo) AS anio, month(claim.periodo) AS mes,
    sum(claim.row_count)::BIGINT AS claimed
  FROM (SELECT load_id, unnest(month_rows) AS claim FROM load_manifests)
  WHERE claim.periodo IS NOT NULL GROUP BY ALL
), months AS (
  SELECT load_id, anio, mes, max(claimed) AS expected_rows, count(row_id) AS row_count,
    count(row_id) FILTER (hash_ok IS NOT TRUE) AS hash_mismatches,
    count(row_id) FILTER (key_ok IS NOT TRUE) AS invalid_keys,
    count(row_id) FILTER (volume_ok IS NOT TRUE) AS invalid_volumes,
    count(row_id) FILTER (time_ok IS NOT TRUE) AS invalid_times,
    count(*) FILTER (NOT scoped AND prod_pet < 0) + count(*) FILTER (NOT scoped AND prod_gas < 0)
      AS outside_negatives,
    count(*) FILTER (scoped) AS scope_rows,
    coalesce(sum(prod_pet) FILTER (scoped AND isfinite(prod_pet)), 0) AS oil_m3,
    coalesce(sum(prod_gas) FILTER (scoped AND isfinite(prod_gas)), 0) AS gas_km3
  FROM (SELECT * FROM rows UNION ALL BY NAME SELECT * FROM claims)
  GROUP BY load_id, anio, mes
), repeats AS (
  SELECT load_id, count(*) - count(DISTINCT (idpozo, anio, mes)) AS excess
  FROM declarations GROUP BY load_id
)
SELECT months.*, coalesce(excess, 0) AS load_duplicates,
  if(row_count = expected_rows
    AND hash_mismatches + load_duplicates + invalid_keys + invalid_volumes + invalid_times = 0,
    'pass', 'fail') AS status
FROM months LEFT JOIN repeats USING (load_id)
