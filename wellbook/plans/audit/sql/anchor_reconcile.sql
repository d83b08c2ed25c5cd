-- The current panel against the accepted baseline.
SELECT fluid, dimension, entity_id, period, b.volume AS anchor_volume, c.volume,
  b.producing_wells AS anchor_wells, c.producing_wells,
  CASE WHEN c.volume IS NULL THEN 'missing' WHEN b.volume IS NULL THEN 'unanchored'
    WHEN abs(c.volume - b.volume) > greatest(1e-8, 1e-10 * abs(c.volume), 1e-10 * abs(b.volume))
      OR abs(c.rate - b.rate) > greatest(1e-8, 1e-10 * abs(c.rate), 1e-10 * abs(b.rate))
      THEN 'volume_differs'
    WHEN c.producing_wells <> b.producing_wells THEN 'wells_differ' ELSE 'match' END AS status,
  status NOT IN ('match', 'unanchored') AS blocks_export
FROM {{accepted_baseline}} b
FULL JOIN {{entity_panel}} c USING (fluid, dimension, entity_id, period)
