-- The causes of each change to the baseline, and its status once the reviewed revisions apply.
WITH anchors AS {{anchor_reconcile}},
new_facts AS {{entity_facts}},
old_facts AS (WITH declarations AS (FROM prior_declarations) FROM {{entity_facts}}),
facts AS (SELECT 1 AS sign, * FROM new_facts UNION ALL BY NAME SELECT -1 AS sign, * FROM old_facts),
only_outside AS (
  SELECT sign, idpozo, anio, mes
  FROM (SELECT 1 AS sign, * FROM declarations UNION ALL BY NAME SELECT -1 AS sign, * FROM prior_declarations)
  GROUP BY ALL
  HAVING count(*) FILTER (formacion = 'piedra umbria' AND tipo_de_recurso = 'NO CONVENCIONAL') = 0
), changes AS (
  SELECT own.dimension, own.entity_id, own.period, unnest(['oil', 'gas']) AS fluid,
    own.sign * unnest([own.oil_m3 * 6.28981077, own.gas_km3 / 1000]) AS amount,
    CASE WHEN other.entity_id = own.entity_id AND other.period = own.period THEN 'revised'
      WHEN other.sign IS NOT NULL THEN 'moved'
      WHEN outside.sign IS NOT NULL THEN 'rescoped' ELSE 'filed_or_lost' END AS cause
  FROM facts own
  LEFT JOIN facts other ON other.sign = -own.sign AND other.dimension = own.dimension
    AND other.well_id = own.well_id AND other.year = own.year AND other.month = own.month
  LEFT JOIN only_outside outside ON outside.sign = -own.sign
    AND idpozo = own.well_id AND anio = own.year AND mes = own.month
), causes AS (
  PIVOT (
    SELECT fluid, dimension, entity_id, period, cause, sum(amount) AS amount FROM changes
    GROUP BY ALL HAVING abs(sum(amount)) >= 1e-6
  ) ON cause IN ('revised', 'moved', 'rescoped', 'filed_or_lost') USING sum(amount)
), reviewed (fluid, dimension, entity_id, period, reviewed_volume, reviewed_wells) AS (
  SELECT fluid, dimension, entity_id, period, volume, producing_wells FROM {{apply_corrections}}
  WHERE dimension != 'area'
  UNION ALL SELECT fluid, 'area', area_id, period, volume, producing_wells FROM {{apply_transfers}}
), judged AS (
  SELECT fluid, dimension, entity_id, period, anchor_volume, volume, producing_wells,
    coalesce(revised, 0) AS revised, coalesce(moved, 0) AS moved, coalesce(rescoped, 0) AS rescoped,
    coalesce(filed_or_lost, 0) AS filed_or_lost, reviewed_volume, reviewed_wells,
    CASE WHEN volume IS NULL THEN 'missing' WHEN reviewed_volume IS NULL THEN 'unanchored'
      WHEN abs(volume - reviewed_volume)
        > greatest(1e-8, 1e-10 * abs(volume), 1e-10 * abs(reviewed_volume)) THEN 'volume_differs'
      WHEN reviewed_wells != producing_wells THEN 'wells_differ'
      WHEN anchors.status = 'match' THEN 'match' ELSE 'explained' END AS status
  FROM anchors
  LEFT JOIN causes USING (fluid, dimension, entity_id, period)
  LEFT JOIN reviewed USING (fluid, dimension, entity_id, period)
  WHERE period IN (SELECT period FROM old_facts)
)
SELECT *, status NOT IN ('match', 'explained', 'unanchored') AS blocks_export FROM judged
