-- The observations at which a pending month's readiness changed.
WITH taken AS (SELECT * FROM {{replayed_observations}} WHERE is_taken),
first_looks AS (SELECT * FROM taken WHERE verdict = 'first'),
month_states AS (SELECT *, received_at AS judged_at FROM taken WHERE period > DATE '2026-08-01')
SELECT observation_id, feed_id, period,
  if(reasons = '', 'month_ready_for_review', 'month_readiness_withdrawn') AS kind,
  judged_at, fingerprint, reasons
FROM {{assessed_months}}
QUALIFY (reasons = '')
  <> lag(reasons = '', 1, false) OVER (PARTITION BY feed_id, period ORDER BY observation_id)
