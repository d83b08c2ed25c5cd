-- Each month's state once all observations have arrived.
WITH counted AS (
  SELECT *, count(*) FILTER (verdict = 'changed') OVER m AS revisions,
    count(*) FILTER (verdict IN ('future', 'backward', 'conflict')) OVER m AS rejected
  FROM {{replayed_observations}}
  WINDOW m AS (PARTITION BY feed_id, period)
)
SELECT feed_id, period, observed_at, stable_since, observations, revisions, rejected,
  fingerprint, scope_fingerprint, row_count, scope_rows, oil_wells, gas_wells, duplicate_rows,
  oil_m3, gas_km3
FROM counted
WHERE is_taken
QUALIFY row_number() OVER (PARTITION BY feed_id, period ORDER BY observation_id DESC) = 1
