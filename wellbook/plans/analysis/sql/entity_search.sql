-- The entities that the saved searches find, with their standing in the cutoff month.
WITH entities AS (
  SELECT *, unnest([' agil ', 'CAÑADON', 'eq1', '(grupo)']) AS term,
    if(dimension = 'area', entity_name,
      upper(trim(regexp_replace(entity_name, '[\s\p{Z}]+', ' ', 'g')))
        || if(entity_id IN (SELECT operator_group_id FROM company_groups), ' (GRUPO)', '')
    ) AS display_name
  FROM {{entity_ranking}}
  WHERE mode = 'volume' AND comparison = 'yoy' AND period = DATE '2026-08-01'
), texts AS (
  SELECT *, unnest(if(dimension = 'area', [entity_name || ' ' || entity_id],
    [display_name, entity_name, entity_id])) AS searched
  FROM entities
)
SELECT DISTINCT term, fluid, dimension, entity_id, display_name, volume, volume_rank, share_pct
FROM texts
WHERE contains(lower(strip_accents(searched)), lower(strip_accents(trim(term))))
