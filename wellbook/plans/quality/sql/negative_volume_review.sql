-- Every unusable or negative volume, and what each load policy does about it.
WITH volumes AS (
  SELECT *, unnest(['prod_pet', 'prod_gas']) AS field, unnest([prod_pet, prod_gas]) AS amount
  FROM (SELECT DISTINCT ON (row_id) * FROM declarations)
)
SELECT row_id, field, idpozo AS well_id, anio, mes,
  CASE WHEN amount IS NULL THEN 'missing' WHEN isfinite(amount) THEN 'negative'
    ELSE 'not_finite' END AS problem,
  if(problem = 'negative', amount, NULL) AS raw_value,
  coalesce(formacion = 'piedra umbria' AND tipo_de_recurso = 'NO CONVENCIONAL', false) AS in_scope,
  if(problem = 'negative' AND NOT in_scope, 'preserve', 'block') AS history_action,
  if(history_action = 'preserve' AND amount >= -1e-12, 'preserve', 'block') AS strict_action
FROM volumes
WHERE amount IS NULL OR NOT isfinite(amount) OR amount < 0
