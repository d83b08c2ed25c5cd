-- The well-months that were declared more than once.
SELECT idpozo AS well_id, anio, mes, count(*) AS row_count, count(*) - 1 AS excess_rows,
  count(DISTINCT row_id) AS version_count,
  count(DISTINCT row_id) FILTER (rectificado IN ('t', 'T')) AS amended_versions,
  count(DISTINCT load_id) AS load_count, max(_sdc_batched_at) AS last_batched_at
FROM declarations
GROUP BY idpozo, anio, mes
HAVING count(*) > 1
