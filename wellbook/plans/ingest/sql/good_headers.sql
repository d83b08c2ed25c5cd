-- The files whose header names exactly the contract's fields.
SELECT file_id, anio AS file_year, cells AS names
FROM source_files JOIN {{split_lines}} USING (file_id)
WHERE line_no = 0 AND len(cells) = len(list_distinct(cells))
  AND list_sort([cell FOR cell IN cells IF cell <> 'id' OR anio <> 2024]) = list_sort([
    'idempresa', 'anio', 'mes', 'idpozo', 'prod_pet', 'prod_gas', 'prod_agua', 'iny_agua',
    'iny_gas', 'iny_co2', 'iny_otro', 'tef', 'vida_util', 'tipoextraccion', 'tipoestado',
    'tipopozo', 'observaciones', 'fechaingreso', 'rectificado', 'habilitado', 'idusuario',
    'empresa', 'sigla', 'formprod', 'profundidad', 'formacion', 'idareapermisoconcesion',
    'areapermisoconcesion', 'idareayacimiento', 'areayacimiento', 'cuenca', 'provincia',
    'tipo_de_recurso', 'proyecto', 'clasificacion', 'subclasificacion', 'sub_tipo_recurso',
    'fecha_data'])
