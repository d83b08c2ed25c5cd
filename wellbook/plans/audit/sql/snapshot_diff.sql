-- Well-months by how their volumes changed between the snapshots.
WITH keys AS (
  SELECT well_id, year, month,
    CASE WHEN b.period IS NULL THEN 'added' WHEN a.period IS NULL THEN 'removed'
      WHEN a.oil_m3 IS NOT DISTINCT FROM b.oil_m3 AND a.gas_km3 IS NOT DISTINCT FROM b.gas_km3
        THEN 'identical'
      ELSE 'modified' END AS classification
  FROM {{prior_fact}} b FULL JOIN {{well_month_fact}} a USING (well_id, year, month)
)
SELECT year, month, classification, count(*) AS row_count,
  count(*) FILTER (EXISTS (
    SELECT 1 FROM reviewed_corrections c
    WHERE c.well_id = k.well_id AND year(c.periodo) = k.year AND month(c.periodo) = k.month
  )) AS explained_rows
FROM keys k
GROUP BY year, month, classification
