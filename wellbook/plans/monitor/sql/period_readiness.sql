-- Whether each pending month is ready for review at the run time.
WITH taken AS (SELECT * FROM {{replayed_observations}} WHERE is_taken),
first_looks AS (SELECT * FROM taken WHERE verdict = 'first'),
month_states AS (
  SELECT *, TIMESTAMPTZ '2026-10-15 12:00:00+00' AS judged_at
  FROM taken WHERE period > DATE '2026-08-01'
  QUALIFY row_number() OVER (PARTITION BY feed_id, period ORDER BY observation_id DESC) = 1
)
SELECT feed_id, period, if(reasons = '', 'ready_for_review', 'observing') AS status, reasons,
  row_count_ratio, scope_rows_ratio, oil_wells_ratio, gas_wells_ratio, oil_m3_ratio, gas_km3_ratio
FROM {{assessed_months}}
