-- The events that taken observations raise.
WITH taken AS (
  SELECT *, period <= DATE '2026-08-01' AS is_accepted FROM {{replayed_observations}} WHERE is_taken
), events AS (
  SELECT *, 'new_month_observed' AS kind, '' AS reason
  FROM taken WHERE verdict = 'first' AND NOT is_accepted
  UNION ALL
  SELECT *, 'accepted_month_revised', '' FROM taken WHERE verdict = 'changed' AND is_accepted
  UNION ALL
  SELECT *, 'source_quality_failure', 'accepted_month_missing'
  FROM taken WHERE is_accepted AND row_count = 0
  UNION ALL
  SELECT *, 'source_quality_failure', 'duplicate_well_month' FROM taken WHERE duplicate_rows > 0
)
SELECT e.observation_id, kind, reason, e.feed_id, e.period, e.observed_at,
  p.fingerprint AS before_fingerprint, e.fingerprint AS after_fingerprint,
  e.scope_fingerprint <> p.scope_fingerprint AS scope_changed,
  e.row_count - p.row_count AS row_count_delta
FROM events e
LEFT JOIN taken p ON p.observation_id = if(kind = 'accepted_month_revised', e.previous_id, NULL)
