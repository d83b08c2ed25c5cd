-- How many facts and how much volume fall under each valuation status.
WITH wells AS (
  SELECT period, unnest(['oil', 'gas']) AS fluid, unnest([oil_status, gas_status]) AS status,
    unnest([oil_bbl, gas_m3 / 1e6]) AS amount, unnest([oil_price, gas_price]) AS price,
    unnest([oil_usd, gas_usd]) AS usd
  FROM {{well_valuation}}
)
SELECT fluid, period, status, count(*) AS fact_rows, coalesce(sum(amount), 0) AS volume,
  max(price) AS price_usd, sum(usd) AS value_usd
FROM wells
GROUP BY fluid, period, status
