-- The price that the valued wells of each fluid and month were given.
SELECT period, unnest(['oil', 'gas']) AS fluid,
  unnest([max(oil_price), max(gas_price)]) AS price_usd
FROM {{well_valuation}}
GROUP BY period
