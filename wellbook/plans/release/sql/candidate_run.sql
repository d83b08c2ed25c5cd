-- The mart's main figures over the landed files and the loaded price pages.
WITH declarations AS MATERIALIZED (SELECT *, feed_id AS row_id FROM {{history_landing}}),
reference_prices AS MATERIALIZED (SELECT * FROM {{price_snapshot_load}})
SELECT fluid, dimension, entity_id, period, entity_name, volume, rate, reported_rows,
  producing_wells, volume_rank, value_usd, ytd_value_usd, mom_rate_pct, yoy_rate_pct
FROM {{dashboard_month}}
