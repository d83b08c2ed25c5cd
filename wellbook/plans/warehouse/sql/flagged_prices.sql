-- Every loaded quote with its three flags and its provenance times.
SELECT product, periodo AS period, benchmark, energy_basis,
  if(isfinite(p.price), p.price, NULL) AS price,
  coalesce(
    isfinite(p.price) AND p.price > 0 AND currency = 'USD' AND periodo <= accepted_cutoff AND (
      (product = 'oil' AND benchmark = 'OIL_SPOT_MONTHLY' AND price_unit = 'bbl'
        AND energy_basis IS NULL)
      OR (product = 'gas' AND benchmark = 'GAS_HUB_MONTHLY' AND upper(price_unit) = 'MMBTU'
        AND energy_basis = 'AVERAGE_1036_BTU_V1')),
    false) AS price_valid,
  count(*) OVER (PARTITION BY product, periodo) > 1 AS is_ambiguous,
  coalesce(
    regexp_full_match(source_sha256, '[0-9a-f]{64}') AND snapshot_id = source_sha256
      AND source_url = 'https://prices.example/' || product AND day(periodo) = 1
      AND source_updated_at <= timezone('UTC', retrieved_at)::DATE
      AND retrieved_at <= TIMESTAMPTZ '2026-10-15 12:00:00+00',
    false) AS provenance_ok,
  retrieved_at, source_updated_at
FROM reference_prices p
