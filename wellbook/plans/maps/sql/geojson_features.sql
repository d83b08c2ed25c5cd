-- Every feature's status and, if it is ok, its counts and bounds.
WITH measured AS (
  SELECT layer_id, feature_no, count(DISTINCT part_no) AS part_count,
    count(DISTINCT (part_no, ring_no)) - part_count AS hole_count,
    count(*) + part_count + hole_count AS point_count,
    min(x0) / 1e7 AS min_lon, min(y0) / 1e7 AS min_lat,
    max(x0) / 1e7 AS max_lon, max(y0) / 1e7 AS max_lat
  FROM {{polygon_edges}} GROUP BY layer_id, feature_no
)
SELECT * EXCLUDE (parts) FROM {{judged_features}} LEFT JOIN measured USING (layer_id, feature_no)
