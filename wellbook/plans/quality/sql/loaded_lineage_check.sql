-- Each load's rows against the hash, year and times of its manifest.
SELECT load_id, feed_id, year_rows AS expected_rows, count(row_id) AS row_count,
  count(row_id) FILTER ((_source_sha256 = source_sha256 AND d.anio = m.anio) IS NOT TRUE)
    AS hash_mismatches,
  count(row_id) FILTER ((_sdc_extracted_at = extracted_at) IS NOT TRUE) AS retrieval_mismatches,
  count(row_id) FILTER ((_sdc_batched_at BETWEEN extracted_at AND loaded_at
    AND _sdc_received_at BETWEEN extracted_at AND loaded_at) IS NOT TRUE) AS chronology_mismatches,
  if(row_count = year_rows AND hash_mismatches + retrieval_mismatches + chronology_mismatches = 0,
    'pass', 'fail') AS status
FROM declarations d FULL JOIN load_manifests m USING (load_id)
GROUP BY load_id, feed_id, year_rows
