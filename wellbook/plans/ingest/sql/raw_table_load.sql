-- What each ingestion month of the raw table holds.
SELECT date_trunc('month', timezone('UTC', _sdc_batched_at))::DATE AS ingestion_month,
  count(*) AS row_count, count(DISTINCT load_id) AS load_count,
  count(DISTINCT idpozo) AS well_count, min(periodo) AS first_period, max(periodo) AS last_period
FROM declarations
GROUP BY ALL
