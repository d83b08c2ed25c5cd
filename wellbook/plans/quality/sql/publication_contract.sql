-- The mart rows that must not be published, once per reason.
WITH mart AS (
  SELECT *, count(*) OVER (PARTITION BY fluid, dimension, entity_id, period) AS copies
  FROM {{dashboard_month}}
), errors AS (
  SELECT fluid, dimension, entity_id, period,
    unnest([
      if(volume < 0, 'negative_volume', NULL),
      if(valid_rows <> reported_rows, 'invalid_source_volumes', NULL),
      if(source_loaded_at IS NULL, 'no_load_time', NULL),
      if(dimension = 'basin' AND is_absent, 'empty_month', NULL),
      if(value_usd < 0 OR (value_usd IS NOT NULL AND (price_usd > 0) IS NOT TRUE)
        OR (value_usd IS NULL) <> (daily_value_usd IS NULL), 'invalid_value', NULL),
      if(copies > 1, 'duplicate_row', NULL)]) AS error,
    volume, reported_rows, valid_rows
  FROM mart
)
SELECT DISTINCT * FROM errors WHERE error IS NOT NULL
