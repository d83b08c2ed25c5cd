-- The 36 months up to each month, for the three entities that lead in it.
WITH panel AS (SELECT * FROM {{entity_panel}} WHERE dimension <> 'basin')
SELECT fluid, dimension, l.period AS selected_period, l.volume_rank AS leader_rank, h.period,
  entity_id, entity_name, h.volume, h.value_usd, h.volume_rank
FROM panel l
JOIN panel h USING (fluid, dimension, entity_id)
JOIN {{entity_directory}} USING (dimension, entity_id)
WHERE l.volume_rank <= 3 AND date_diff('month', h.period, l.period) BETWEEN 0 AND 35
