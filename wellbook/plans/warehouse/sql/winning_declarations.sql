-- The prevailing in-scope declaration of each well-month whose period is accepted.
WITH winners AS (
  SELECT *,
    coalesce(date_trunc('month', periodo)::DATE, try(make_date(anio, mes, 1))) AS period,
    coalesce(rectificado IN ('t', 'T'), false) AS is_amended
  FROM declarations
  WHERE formacion = 'piedra umbria' AND tipo_de_recurso = 'NO CONVENCIONAL'
    AND idpozo IS NOT NULL AND anio IS NOT NULL AND mes IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY idpozo, anio, mes
    ORDER BY is_amended DESC, coalesce(epoch_us(_sdc_batched_at), 0) DESC,
      coalesce(epoch_us(_sdc_extracted_at), 0) DESC, row_id DESC) = 1
)
SELECT * FROM winners WHERE period BETWEEN DATE '2023-01-01' AND DATE '2026-08-01'
