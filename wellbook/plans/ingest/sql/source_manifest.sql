-- The files that would be landed, with their rows per month.
SELECT feed_id, anio, file_id, _source_sha256 AS source_sha256, _sdc_extracted_at AS extracted_at,
  (sum(count(*)) OVER (PARTITION BY file_id))::BIGINT AS year_rows,
  periodo AS period, count(*) AS row_count
FROM {{history_landing}}
GROUP BY feed_id, anio, file_id, _source_sha256, _sdc_extracted_at, periodo
