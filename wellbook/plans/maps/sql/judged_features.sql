-- Every feature with its parts as nested lists and its status.
WITH documents AS (
  SELECT layer_id, json_extract(try_cast(geojson AS JSON), '$.features[*]') AS features
  FROM map_layers
), features AS (
  SELECT layer_id, (generate_subscripts(features, 1) - 1)::INT AS feature_no,
    unnest(features) AS feature
  FROM documents
), shapes AS (
  SELECT layer_id, feature_no,
    coalesce(regexp_replace(feature ->> '$.properties.SIGLA', '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
      '') AS area_code,
    coalesce(feature ->> '$.properties.NOMBRE', '') AS area_label,
    CASE feature ->> '$.geometry.type'
      WHEN 'Polygon' THEN [try_cast(feature -> '$.geometry.coordinates' AS DOUBLE[][][])]
      WHEN 'MultiPolygon' THEN try_cast(feature -> '$.geometry.coordinates' AS DOUBLE[][][][])
    END AS parts
  FROM features
)
SELECT *,
  CASE WHEN coalesce(list_min([len(part) FOR part IN parts]), 0) = 0 THEN 'unsupported_geometry'
    WHEN list_bool_or([len(ring) < 4 OR ring[1][1:2] <> ring[-1][1:2] FOR ring IN flatten(parts)])
      THEN 'bad_ring'
    WHEN list_bool_or([(p[1] > -73 AND p[1] < -65 AND p[2] > -42 AND p[2] < -34) IS NOT TRUE
      FOR p IN flatten(flatten(parts))]) THEN 'outside_region'
    ELSE 'ok' END AS status
FROM shapes
