-- Every edge of every ring of the ok features, in whole units of 1e-7 degrees.
WITH parts AS (
  SELECT layer_id, feature_no, (generate_subscripts(parts, 1) - 1)::INT AS part_no,
    unnest(parts) AS rings
  FROM {{judged_features}} WHERE status = 'ok'
), rings AS (
  SELECT * EXCLUDE (rings), generate_subscripts(rings, 1) - 1 AS ring_no, unnest(rings) AS ring
  FROM parts
), edges AS (SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)
SELECT * EXCLUDE (a, b), round(a[1] * 1e7)::HUGEINT AS x0, round(a[2] * 1e7)::HUGEINT AS y0,
  round(b[1] * 1e7)::HUGEINT AS x1, round(b[2] * 1e7)::HUGEINT AS y1
FROM edges
