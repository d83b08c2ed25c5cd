-- Whether each feed's accepted history may be released.
WITH manifests AS (SELECT *, TIMESTAMPTZ '2026-10-15 12:00:00+00' AS run_at FROM load_manifests),
feeds AS (
  SELECT feed_id, run_at,
    [date_trunc('month', entry)::DATE FOR entry IN flatten(list(accepted_periods))
      IF entry IS NOT NULL] AS months,
    date_trunc('month', max(approved_period))::DATE AS cutoff,
    max(extracted_at) AS extraction, max(loaded_at) AS ingestion, max(generated_at) AS generation,
    list((epoch_us(run_at) - epoch_us(extracted_at)) / 86400e6) AS ages
  FROM manifests GROUP BY feed_id, run_at
), judged AS (
  SELECT feed_id, date_diff('month', list_max(months), DATE '2026-10-01')::INT AS lag_months,
    concat_ws(',',
      if(date_diff('month', list_min(months), list_max(months)) + 1 > len(list_distinct(months)),
        'calendar_gap', NULL),
      if(extraction <= ingestion AND ingestion <= generation AND generation <= run_at,
        NULL, 'chronology'),
      if(cutoff <> list_max(months), 'cutoff_differs', NULL),
      if(len(months) > len(list_distinct(months)), 'duplicate_periods', NULL),
      if(list_max(ages) > 70, 'extraction_age', NULL),
      if(generation > ingestion + INTERVAL 24 HOUR, 'generation_delayed', NULL),
      if(len(months) = 0, 'no_periods', NULL),
      if(lag_months > 3, 'period_lag', NULL)) AS errors,
    concat_ws(',',
      if(len([age FOR age IN ages IF age > 40 AND age <= 70]) > 0, 'extraction_age', NULL),
      if(lag_months = 3, 'period_lag', NULL)) AS warnings
  FROM feeds
)
SELECT *, CASE WHEN errors <> '' THEN 'fail' WHEN warnings <> '' THEN 'warn' ELSE 'pass' END
  AS status
FROM judged
