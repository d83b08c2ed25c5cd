-- The company and the area that rose or fell most.
SELECT fluid, dimension, period, mode, comparison, entity_id, entity_name, volume_rank,
  shown, base, delta, pct
FROM {{entity_ranking}}
WHERE delta IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY fluid, dimension, period, mode, comparison
  ORDER BY round(abs(delta), 6) DESC, volume_rank) = 1
