-- Each download's size, bad records and verdict.
WITH contents AS (
  SELECT file_id, string_agg(record_text || chr(10), '' ORDER BY line_no) AS content,
    count(*) FILTER (line_no <> 0) AS records
  FROM source_lines GROUP BY file_id
), rejects AS (
  SELECT file_id, count(*) AS rejected, bool_or(reason <> 'duplicate_grain') AS is_faulty
  FROM {{csv_record_rejects}} GROUP BY file_id
)
SELECT file_id, feed_id, anio, coalesce(strlen(content), 0) AS byte_count,
  coalesce(records, 0) AS record_count, coalesce(rejected, 0) AS bad_records,
  CASE WHEN modified_before IS DISTINCT FROM modified_after THEN 'changed_during_download'
    WHEN downloaded_at NOT BETWEEN TIMESTAMPTZ '2026-10-08 12:00:00+00'
      AND TIMESTAMPTZ '2026-10-15 12:00:00+00' THEN 'not_fresh'
    WHEN sha256(coalesce(content, '')) <> claimed_sha256 THEN 'hash_differs'
    WHEN names IS NULL THEN 'bad_header'
    WHEN record_count = 0 THEN 'empty'
    WHEN is_faulty THEN 'bad_records'
    WHEN bad_records > 0 THEN 'duplicates'
    ELSE 'accepted' END AS status
FROM source_files
LEFT JOIN contents USING (file_id)
LEFT JOIN rejects USING (file_id)
LEFT JOIN {{good_headers}} USING (file_id)
