-- The last accepted download of each feed and year.
SELECT * FROM source_files
WHERE file_id IN (SELECT file_id FROM {{source_file_review}} WHERE status = 'accepted')
QUALIFY row_number() OVER (PARTITION BY feed_id, anio ORDER BY downloaded_at DESC, file_id DESC) = 1
