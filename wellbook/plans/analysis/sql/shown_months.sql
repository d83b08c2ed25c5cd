-- The last 36 months of each series, from its first observation on.
SELECT fluid, dimension, entity_id, mode,
  unnest(generate_series(
    greatest(min(period), DATE '2023-09-01'), DATE '2026-08-01', INTERVAL 1 MONTH))::DATE AS period
FROM {{entity_observations}}
GROUP BY fluid, dimension, entity_id, mode
