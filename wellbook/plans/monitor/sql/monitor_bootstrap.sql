-- Each accepted month's first profile against that of the landed file.
WITH profiles AS (
  SELECT * FROM {{source_profile}} WHERE period BETWEEN DATE '2023-01-01' AND DATE '2026-08-01'
), seeds AS (
  SELECT * FROM profiles
  QUALIFY row_number() OVER (PARTITION BY feed_id, period ORDER BY downloaded_at, file_id) = 1
), released AS (SELECT * FROM profiles SEMI JOIN {{landed_files}} USING (file_id))
SELECT feed_id, period, s.file_id, s.downloaded_at AS stable_since, s.row_count, s.scope_rows,
  s.oil_wells, s.gas_wells, s.oil_m3, s.gas_km3,
  CASE WHEN r.file_id IS NULL THEN 'unreleased'
    WHEN s.scope_rows = r.scope_rows AND s.oil_wells = r.oil_wells AND s.gas_wells = r.gas_wells
      AND abs(s.oil_m3 - r.oil_m3) * 6.28981077 <= greatest(1e-6, 1e-10 * s.oil_m3 * 6.28981077)
      AND abs(s.gas_km3 - r.gas_km3) / 1000 <= greatest(1e-6, 1e-10 * s.gas_km3 / 1000)
      THEN 'verified'
    ELSE 'differs' END AS status
FROM seeds s LEFT JOIN released r USING (feed_id, period)
