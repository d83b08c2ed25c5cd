-- What the strict route loads for the cutoff year, per feed and month.
WITH loaded AS (
  SELECT *, formacion = 'piedra umbria' AND tipo_de_recurso = 'NO CONVENCIONAL' AS scoped
  FROM {{history_landing}}
  WHERE anio = 2026
  QUALIFY min(least(prod_pet, prod_gas)) OVER (PARTITION BY file_id) >= -1e-12
)
SELECT feed_id, periodo AS period, file_id, count(*) AS row_count,
  count(*) FILTER (scoped) AS scope_rows,
  sum(if(scoped, prod_pet, 0)) AS oil_m3, sum(if(scoped, prod_gas, 0)) AS gas_km3,
  count(*) FILTER (observaciones = '') AS empty_note_rows,
  count(*) FILTER (vida_util IS NULL) AS null_life_rows, max(idpozo) AS max_well_id
FROM loaded
GROUP BY ALL
