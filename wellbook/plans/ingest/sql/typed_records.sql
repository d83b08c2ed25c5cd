-- The records under good headers, typed cell by cell, each with its fault if it has one.
WITH records AS (
  SELECT * FROM {{split_lines}} JOIN {{good_headers}} USING (file_id) WHERE line_no <> 0
), cells AS (
  SELECT file_id, line_no, unnest(names) AS field, unnest(cells) AS cell
  FROM records WHERE len(cells) = len(names)
), typed AS (
  SELECT *, field IN ('idpozo', 'anio', 'mes', 'idusuario', 'id') AS is_whole,
    field IN ('prod_pet', 'prod_gas', 'prod_agua', 'iny_agua', 'iny_gas', 'iny_co2', 'iny_otro',
      'tef', 'vida_util', 'profundidad') AS is_measure,
    field IN ('fechaingreso', 'fecha_data') AS is_time,
    if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
      AND isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE), NULL) AS measure,
    if(is_whole AND measure IS NOT NULL AND try_cast(cell AS DECIMAL(38, 18)) % 1 = 0,
      try_cast(try_cast(cell AS DECIMAL(38, 18)) AS BIGINT), NULL) AS whole,
    if(is_time AND regexp_full_match(cell,
        '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?'),
      if(regexp_matches(cell, ':.*[Z+-]'), try_cast(cell AS TIMESTAMPTZ),
        timezone('UTC', try_cast(cell AS TIMESTAMP))), NULL) AS instant
  FROM cells
), packed AS (
  SELECT file_id, line_no,
    map(list(field), list(cell)) AS t, map(list(field), list(whole)) AS w,
    map(list(field), list(measure)) AS m, map(list(field), list(instant)) AS i,
    bool_or(cell <> '' AND ((is_whole AND whole IS NULL) OR (is_measure AND measure IS NULL)))
      AS bad_number,
    bool_or(cell <> '' AND is_time AND instant IS NULL) AS bad_timestamp
  FROM typed GROUP BY file_id, line_no
)
SELECT file_id, line_no, t['idempresa'] AS idempresa, w['anio'] AS anio, w['mes'] AS mes,
  w['idpozo'] AS idpozo, m['prod_pet'] AS prod_pet, m['prod_gas'] AS prod_gas,
  m['prod_agua'] AS prod_agua, m['iny_agua'] AS iny_agua, m['iny_gas'] AS iny_gas,
  m['iny_co2'] AS iny_co2, m['iny_otro'] AS iny_otro, m['tef'] AS tef, m['vida_util'] AS vida_util,
  t['tipoextraccion'] AS tipoextraccion, t['tipoestado'] AS tipoestado, t['tipopozo'] AS tipopozo,
  t['observaciones'] AS observaciones, i['fechaingreso'] AS fechaingreso,
  t['rectificado'] AS rectificado, t['habilitado'] AS habilitado, w['idusuario'] AS idusuario,
  t['empresa'] AS empresa, t['sigla'] AS sigla, t['formprod'] AS formprod,
  m['profundidad'] AS profundidad, t['formacion'] AS formacion,
  t['idareapermisoconcesion'] AS idareapermisoconcesion,
  t['areapermisoconcesion'] AS areapermisoconcesion, t['idareayacimiento'] AS idareayacimiento,
  t['areayacimiento'] AS areayacimiento, t['cuenca'] AS cuenca, t['provincia'] AS provincia,
  t['tipo_de_recurso'] AS tipo_de_recurso, t['proyecto'] AS proyecto,
  t['clasificacion'] AS clasificacion, t['subclasificacion'] AS subclasificacion,
  t['sub_tipo_recurso'] AS sub_tipo_recurso, i['fecha_data'] AS fecha_data, w['id'] AS id,
  formacion = 'piedra umbria' AND tipo_de_recurso = 'NO CONVENCIONAL' AS scoped,
  CASE WHEN t IS NULL THEN 'malformed'
    WHEN bad_number THEN 'bad_number'
    WHEN bad_timestamp THEN 'bad_timestamp'
    WHEN (anio = file_year AND mes BETWEEN 1 AND 12 AND idpozo > 0) IS NOT TRUE THEN 'bad_grain'
    WHEN prod_pet IS NULL OR prod_gas IS NULL OR (scoped AND (prod_pet < 0 OR prod_gas < 0))
      THEN 'bad_volume' END AS fault
FROM records LEFT JOIN packed USING (file_id, line_no)
