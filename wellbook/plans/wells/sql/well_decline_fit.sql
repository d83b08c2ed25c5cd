-- Each well's exponential decline of output per effective day.
WITH outputs AS (
  SELECT well_id, period, effective_days, unnest(['oil', 'gas']) AS fluid,
    unnest([oil_m3, gas_km3]) AS amount
  FROM {{well_month_fact}}
), points AS (
  SELECT *, min(period) OVER (PARTITION BY well_id, fluid) AS first_period,
    date_diff('month', first_period, period) AS x, ln(amount / effective_days) AS y
  FROM outputs WHERE amount > 0 AND effective_days > 0
)
SELECT well_id, fluid, first_period, count(*) AS point_count,
  exp(regr_intercept(y, x)) AS initial_rate, exp(regr_slope(y, x)) AS monthly_retention,
  initial_rate * pow(monthly_retention, date_diff('month', first_period, DATE '2026-08-01'))
    AS cutoff_rate
FROM points
GROUP BY well_id, fluid, first_period
HAVING count(DISTINCT period) >= 6
