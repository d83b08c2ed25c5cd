-- Families of linked areas, by transitive closure.
WITH RECURSIVE links AS (
  SELECT DISTINCT unnest([old_area_id, new_area_id]) AS area_id,
    unnest([new_area_id, old_area_id]) AS neighbour
  FROM {{dimension_transitions}}
  WHERE old_area_id <> new_area_id
    AND old_area_id NOT IN ('__missing__', '') AND new_area_id NOT IN ('__missing__', '')
), reached AS (
  SELECT area_id, area_id AS kin FROM links
  UNION
  SELECT r.area_id, l.neighbour FROM reached r JOIN links l ON l.area_id = r.kin
)
SELECT area_id, min(kin) AS family_id, count(*) AS family_size,
  (SELECT count(*) FROM links l WHERE l.area_id = r.area_id) AS linked_areas
FROM reached r
GROUP BY area_id
