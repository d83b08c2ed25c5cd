-- The age of each raw load and price series.
WITH rows AS (
  SELECT 'declarations' AS source_name, load_id::VARCHAR AS source_key, _sdc_batched_at AS loaded
  FROM declarations
  UNION ALL
  SELECT 'reference_prices', coalesce(product, '__missing__'), retrieved_at FROM reference_prices
)
SELECT source_name, source_key, count(*) AS row_count, count(*) - count(loaded) AS null_times,
  max(loaded) AS newest_at, min(loaded) AS oldest_at,
  CASE WHEN newest_at IS NULL OR newest_at < TIMESTAMPTZ '2026-10-08 12:00:00+00' THEN 'fail'
    WHEN newest_at < TIMESTAMPTZ '2026-10-10 12:00:00+00' THEN 'warn'
    ELSE 'pass' END AS newest_status,
  CASE WHEN oldest_at IS NULL OR oldest_at < TIMESTAMPTZ '2026-10-08 12:00:00+00' THEN 'fail'
    WHEN oldest_at < TIMESTAMPTZ '2026-10-10 12:00:00+00' THEN 'warn'
    ELSE 'pass' END AS oldest_status
FROM rows
GROUP BY source_name, source_key
