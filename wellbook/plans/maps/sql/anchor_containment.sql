-- Every feature that contains an anchor, by a ray test against all edges.
WITH anchors AS (
  SELECT area_id, round(anchor_lon * 1e7) AS x, round(anchor_lat * 1e7) AS y
  FROM {{area_map_compile}} WHERE status = 'mapped'
), around AS (
  SELECT area_id, layer_id, feature_no, part_no, ring_no
  FROM anchors JOIN {{polygon_edges}} ON least(y0, y1) <= y AND y < greatest(y0, y1)
  WHERE x < x0 + (y - y0) * (x1 - x0) / (y1 - y0)
  GROUP BY ALL HAVING count(*) % 2 = 1
)
SELECT DISTINCT area_id, layer_id, feature_no, area_code, area_code = area_id AS is_own
FROM around JOIN {{judged_features}} USING (layer_id, feature_no)
GROUP BY area_id, layer_id, feature_no, area_code, part_no
HAVING max(ring_no) = 0
