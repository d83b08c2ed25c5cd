-- Each month's five largest companies and areas.
SELECT fluid, dimension, period, volume_rank, entity_id, entity_name, r.volume, rate,
  producing_wells, share_pct, yoy_rate_pct
FROM {{entity_ranking}} r
JOIN {{calendar_comparison}} USING (fluid, dimension, entity_id, period)
WHERE mode = 'volume' AND comparison = 'yoy' AND volume_rank <= 5
