-- Every requirement that a loaded quote fails.
WITH failed AS (
  SELECT product, periodo AS period, unnest([
    if(isfinite(price) AND price > 0, NULL, 'positive_price'),
    if(currency = 'USD', NULL, 'in_usd'),
    if(periodo <= accepted_cutoff, NULL, 'within_cutoff'),
    if(product || ' ' || benchmark IN ('oil OIL_SPOT_MONTHLY', 'gas GAS_HUB_MONTHLY'),
      NULL, 'product_benchmark'),
    if((product = 'oil' AND price_unit = 'bbl')
      OR (product = 'gas' AND upper(price_unit) = 'MMBTU'), NULL, 'product_unit'),
    if((product = 'oil' AND energy_basis IS NULL)
      OR (product = 'gas' AND energy_basis = 'AVERAGE_1036_BTU_V1'), NULL, 'product_energy_basis'),
    if(regexp_full_match(source_sha256, '[0-9a-f]{64}'), NULL, 'source_hash'),
    if(snapshot_id = source_sha256, NULL, 'snapshot_id'),
    if(source_url = 'https://prices.example/' || product, NULL, 'source_url'),
    if(day(periodo) = 1, NULL, 'month_start'),
    if(source_updated_at <= timezone('UTC', retrieved_at)::DATE, NULL, 'released_before_retrieval'),
    if(retrieved_at <= TIMESTAMPTZ '2026-10-15 12:00:00+00', NULL, 'retrieved_before_now')
  ]) AS requirement
  FROM reference_prices
)
SELECT *, count(*) AS failing_quotes FROM failed WHERE requirement IS NOT NULL GROUP BY ALL
