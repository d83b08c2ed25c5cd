-- Each area's matching parts, bounds and anchor. DuckDB has no NFKD; accents and ordinal
-- indicators, which are what area names hold, are folded instead.
WITH areas AS (
  SELECT entity_id AS area_id, entity_name AS area_name
  FROM {{entity_directory}} WHERE dimension = 'area'
), matched AS (
  SELECT area_id, layer_id, feature_no FROM areas JOIN {{judged_features}} ON area_code = area_id
  WHERE len(list_distinct([
    trim(regexp_replace(
      upper(regexp_replace(translate(strip_accents(label), 'ºª', 'oa'), '[^\x00-\x7F]', '', 'g')),
      '[^A-Z0-9]+', ' ', 'g'))
    FOR label IN [area_label, area_name]])) = 1
), edges AS (SELECT * FROM {{polygon_edges}} JOIN matched USING (layer_id, feature_no)),
largest AS (
  SELECT *, count(*) OVER (PARTITION BY area_id) AS parts
  FROM {{polygon_measures}} JOIN matched USING (layer_id, feature_no)
  QUALIFY row_number() OVER (
    PARTITION BY area_id ORDER BY area DESC, layer_id, feature_no, part_no) = 1
), outline AS (
  SELECT * FROM edges SEMI JOIN largest USING (layer_id, feature_no, part_no)
), scan_lines AS (
  SELECT area_id,
    min(y0) + (max(y0) - min(y0)) * unnest([0.5, 0.25, 0.75, 0.125, 0.875]::DOUBLE[]) AS y
  FROM outline WHERE ring_no = 0 GROUP BY area_id
), crossings AS (
  SELECT area_id, y, ring_no, x0 + (y - y0) * (x1 - x0) / (y1 - y0) AS x
  FROM scan_lines JOIN outline USING (area_id) WHERE (y0 > y) <> (y1 > y)
), spans AS (
  SELECT area_id, y, lead(x) OVER line - x AS width, (lead(x) OVER line + x) / 2 AS middle
  FROM crossings WINDOW line AS (PARTITION BY area_id, y ORDER BY x)
  QUALIFY row_number() OVER line % 2 = 1
), around AS (
  SELECT area_id, y, width, middle, ring_no
  FROM (SELECT DISTINCT * FROM spans) JOIN crossings USING (area_id, y)
  WHERE x > middle GROUP BY ALL HAVING count(*) % 2 = 1
), widest AS (
  SELECT area_id, middle / 1e7 AS span_lon, y / 1e7 AS span_lat FROM around
  GROUP BY area_id, y, width, middle HAVING max(ring_no) = 0
  QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY width DESC, middle DESC, y DESC) = 1
), extents AS (
  SELECT area_id, min(x0) / 1e7 AS min_lon, min(y0) / 1e7 AS min_lat,
    max(x0) / 1e7 AS max_lon, max(y0) / 1e7 AS max_lat
  FROM edges GROUP BY area_id
)
SELECT area_id, area_name,
  CASE WHEN parts IS NULL THEN 'unmatched'
    WHEN centroid_inside OR span_lon IS NOT NULL THEN 'mapped' ELSE 'no_anchor' END AS status,
  coalesce(parts, 0) AS part_count,
  round_even(if(centroid_inside, centroid_lon, span_lon) * 1e7, 0) / 1e7 AS anchor_lon,
  round_even(if(centroid_inside, centroid_lat, span_lat) * 1e7, 0) / 1e7 AS anchor_lat,
  min_lon, min_lat, max_lon, max_lat
FROM areas
LEFT JOIN largest USING (area_id)
LEFT JOIN widest USING (area_id)
LEFT JOIN extents USING (area_id)
