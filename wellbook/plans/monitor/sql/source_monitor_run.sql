-- The monitor's state after all downloads.
WITH history AS (
  SELECT *, count(*) FILTER (changed) OVER (
    PARTITION BY feed_id, period ORDER BY downloaded_at, file_id) AS revisions
  FROM {{month_changes}}
), first_looks AS (SELECT * FROM history WHERE changed IS NULL),
month_states AS (
  SELECT *, downloaded_at AS observed_at, TIMESTAMPTZ '2026-10-15 12:00:00+00' AS judged_at,
    min(downloaded_at) OVER streak AS stable_since,
    count(DISTINCT downloaded_at) OVER streak AS observations
  FROM history
  WINDOW streak AS (PARTITION BY feed_id, period, revisions)
  QUALIFY row_number() OVER (
    PARTITION BY feed_id, period ORDER BY downloaded_at DESC, file_id DESC) = 1
), outages AS (
  SELECT f.feed_id FROM source_files f JOIN {{source_file_review}} USING (file_id)
  QUALIFY status NOT IN ('accepted', 'duplicates') AND row_number() OVER (
    PARTITION BY f.feed_id, f.anio ORDER BY downloaded_at DESC, file_id DESC) = 1
), faults AS (
  SELECT feed_id FROM month_states
  WHERE duplicate_rows > 0 OR (row_count = 0 AND period <= DATE '2026-08-01')
), troubled AS (
  SELECT *, string_split(reasons, ',') || [
    CASE WHEN feed_id IN (SELECT * FROM outages) THEN 'source_observation_failed'
      WHEN feed_id IN (SELECT * FROM faults) THEN 'source_quality_failure' END] AS entries
  FROM {{assessed_months}}
), listed AS (SELECT *, list_sort([entry FOR entry IN entries IF entry <> '']) AS why FROM troubled)
SELECT feed_id, period, observed_at, stable_since, observations, revisions, row_count,
  CASE WHEN period <= DATE '2026-08-01' THEN 'accepted' WHEN len(why) = 0 THEN 'ready_for_review'
    ELSE 'observing' END AS status,
  if(status = 'observing', array_to_string(why, ','), '') AS reasons
FROM listed
