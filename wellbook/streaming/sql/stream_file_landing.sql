-- What the raw table holds per feed and month once all downloads have arrived.
WITH landed AS (
  SELECT *, formacion = 'piedra umbria' AND tipo_de_recurso = 'NO CONVENCIONAL' AS scoped
  FROM {{history_landing}}
)
SELECT feed_id, periodo AS period, file_id, count(*) AS row_count,
  sum(if(scoped, prod_pet, 0)) AS oil_m3, sum(if(scoped, prod_gas, 0)) AS gas_km3
FROM landed
GROUP BY ALL
