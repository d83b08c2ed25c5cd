-- The typed records of the landed files, with their lineage.
SELECT feed_id, r.* EXCLUDE (line_no, scoped, fault), try(make_date(r.anio, mes, 1)) AS periodo,
  downloaded_at AS _sdc_extracted_at, TIMESTAMPTZ '2026-10-15 12:00:00+00' AS _sdc_batched_at,
  _sdc_batched_at AS _sdc_received_at, claimed_sha256 AS _source_sha256
FROM {{typed_records}} r JOIN {{landed_files}} USING (file_id)
