-- Each usable download's months, vanished ones included, with their records as sorted lists.
WITH usable AS (
  SELECT * FROM source_files WHERE file_id IN (
    SELECT file_id FROM {{source_file_review}} WHERE status IN ('accepted', 'duplicates'))
), records AS (
  SELECT *, row(*COLUMNS(* EXCLUDE (file_id, line_no, fecha_data, idusuario, id))) AS meaning
  FROM {{typed_records}} SEMI JOIN usable USING (file_id)
), due AS (
  SELECT DISTINCT f.file_id, f.anio, mes, f.feed_id, f.downloaded_at
  FROM usable f
  JOIN usable e ON e.feed_id = f.feed_id AND e.anio = f.anio
    AND (e.downloaded_at, e.file_id) <= (f.downloaded_at, f.file_id)
  JOIN (SELECT DISTINCT file_id, mes FROM records) held ON held.file_id = e.file_id
)
SELECT file_id, make_date(due.anio, mes, 1) AS period, feed_id, downloaded_at,
  count(idpozo) AS row_count, count(idpozo) - count(DISTINCT idpozo) AS duplicate_rows,
  count(*) FILTER (scoped) AS scope_rows,
  sum(if(scoped, prod_pet, 0)) AS oil_m3, sum(if(scoped, prod_gas, 0)) AS gas_km3,
  count(DISTINCT idpozo) FILTER (scoped AND prod_pet > 0) AS oil_wells,
  count(DISTINCT idpozo) FILTER (scoped AND prod_gas > 0) AS gas_wells,
  count(*) FILTER (NOT scoped AND prod_pet < 0) + count(*) FILTER (NOT scoped AND prod_gas < 0)
    AS outside_negatives,
  coalesce(list_sort(list(meaning) FILTER (idpozo IS NOT NULL)), []) AS content,
  coalesce(list_sort(list(meaning) FILTER (scoped)), []) AS scope_content
FROM due LEFT JOIN records USING (file_id, mes)
GROUP BY file_id, due.anio, mes, feed_id, downloaded_at
