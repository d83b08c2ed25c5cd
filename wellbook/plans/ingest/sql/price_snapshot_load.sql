-- Both products' quotes up to the cutoff, from their freshest pages.
WITH quotes AS (SELECT * FROM {{price_page_quotes}}),
chosen AS (
  SELECT page_id FROM quotes
  WHERE period = DATE '2026-08-01' AND retrieved_at
    BETWEEN TIMESTAMPTZ '2026-10-08 12:00:00+00' AND TIMESTAMPTZ '2026-10-15 12:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY product ORDER BY retrieved_at DESC, page_id DESC) = 1
)
SELECT product, period AS periodo,
  if(product = 'oil', 'OIL_SPOT_MONTHLY', 'GAS_HUB_MONTHLY') AS benchmark, price, 'USD' AS currency,
  if(product = 'oil', 'bbl', 'MMBTU') AS price_unit, source_url, page_hash AS source_sha256,
  released_on AS source_updated_at, retrieved_at, DATE '2026-08-01' AS accepted_cutoff,
  page_hash AS snapshot_id, if(product = 'gas', 'AVERAGE_1036_BTU_V1', NULL) AS energy_basis
FROM quotes
JOIN chosen USING (page_id)
JOIN (SELECT DISTINCT page_id, source_url, sha256(html) AS page_hash FROM price_pages)
  USING (page_id)
WHERE period <= DATE '2026-08-01' AND (SELECT count(*) FROM chosen) = 2
