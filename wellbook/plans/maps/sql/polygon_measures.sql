-- Each part's area and centroid, summed over its edges in exact integers.
WITH edges AS (SELECT *, x0 * y1 - x1 * y0 AS swept FROM {{polygon_edges}}),
rings AS (
  SELECT layer_id, feature_no, part_no, ring_no, abs(sum(swept)) AS doubled,
    sum((x0 + x1) * swept) / nullif(3 * sum(swept), 0) AS x,
    sum((y0 + y1) * swept) / nullif(3 * sum(swept), 0) AS y
  FROM edges GROUP BY ALL
), parts AS (
  SELECT layer_id, feature_no, part_no, sum(if(ring_no = 0, doubled, -doubled)) / 2e14 AS area,
    max(x) FILTER (ring_no = 0) AS x, max(y) FILTER (ring_no = 0) AS y
  FROM rings GROUP BY ALL
), parities AS (
  SELECT layer_id, feature_no, part_no, area, x, y, ring_no,
    count(*) FILTER ((y0 > y) <> (y1 > y) AND x < x0 + (y - y0) * (x1 - x0) / (y1 - y0)) % 2 AS odd
  FROM parts JOIN edges USING (layer_id, feature_no, part_no) GROUP BY ALL
)
SELECT layer_id, feature_no, part_no, area, x / 1e7 AS centroid_lon, y / 1e7 AS centroid_lat,
  bool_and((odd = 1) = (ring_no = 0)) AS centroid_inside,
  row_number() OVER (PARTITION BY layer_id, feature_no ORDER BY area DESC, part_no) = 1
    AS is_largest
FROM parities
GROUP BY layer_id, feature_no, part_no, area, x, y
