-- Each feed's way through the three gates and the build.
WITH facts AS (
  SELECT feed_id, idempresa, empresa, idareapermisoconcesion, areapermisoconcesion,
    coalesce(date_trunc('month', periodo)::DATE, try(make_date(d.anio, mes, 1))) AS period
  FROM declarations d JOIN load_manifests USING (load_id)
  WHERE formacion = 'piedra umbria' AND tipo_de_recurso = 'NO CONVENCIONAL'
    AND idpozo IS NOT NULL AND d.anio IS NOT NULL AND mes IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY feed_id, idpozo, d.anio, mes
    ORDER BY coalesce(rectificado IN ('t', 'T'), false) DESC,
      coalesce(epoch_us(_sdc_batched_at), 0) DESC, coalesce(epoch_us(_sdc_extracted_at), 0) DESC,
      row_id DESC) = 1
    AND period BETWEEN DATE '2023-01-01' AND DATE '2026-08-01'
), faults AS (
  SELECT feed_id, 1 AS stage_no
  FROM load_manifests JOIN {{raw_history_gate}} USING (load_id) WHERE status = 'fail'
  UNION ALL
  SELECT feed_id, 2 FROM {{loaded_lineage_check}} WHERE status = 'fail'
  UNION ALL
  SELECT feed_id, 3 FROM load_manifests WHERE load_id::VARCHAR NOT IN (
    SELECT source_key FROM {{source_freshness}}
    WHERE source_name = 'declarations' AND newest_status = 'pass')
  UNION ALL
  SELECT feed_id, 4 FROM facts
  GROUP BY feed_id, period, idempresa HAVING count(DISTINCT empresa) > 1
  UNION ALL
  SELECT feed_id, 4 FROM facts
  GROUP BY feed_id, period, idareapermisoconcesion HAVING count(DISTINCT areapermisoconcesion) > 1
), stops AS (
  SELECT feed_id, stage_no AS stop_no, count(*) AS n FROM faults GROUP BY feed_id, stage_no
  QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY stage_no) = 1
), stages AS (
  SELECT feed_id, unnest([1, 2, 3, 4]) AS stage_no,
    unnest(['raw_gate', 'lineage', 'freshness', 'build']) AS stage
  FROM (SELECT DISTINCT feed_id FROM load_manifests)
)
SELECT stages.*,
  CASE WHEN stage_no > stop_no THEN 'skipped' WHEN stage_no = stop_no THEN 'failed'
    ELSE 'passed' END AS status,
  CASE status WHEN 'passed' THEN 0 WHEN 'failed' THEN n END AS failures,
  if(stage = 'build' AND status = 'passed', coalesce(written, 0), NULL) AS fact_rows
FROM stages
LEFT JOIN stops USING (feed_id)
LEFT JOIN (SELECT feed_id, count(*) AS written FROM facts GROUP BY feed_id) USING (feed_id)
