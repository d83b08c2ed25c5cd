-- Every entity, fluid and accepted month, summed from individually valued wells.
WITH facts AS (SELECT * FROM {{entity_facts}}),
wells AS (
  SELECT f.dimension, f.entity_id, f.period, well_id, unnest(['oil', 'gas']) AS fluid,
    unnest([oil_m3 * 6.28981077, gas_km3 / 1000]) AS amount, unnest([oil_usd, gas_usd]) AS usd
  FROM facts f JOIN {{well_valuation}} v USING (well_id, year, month)
), sums AS (
  SELECT fluid, dimension, entity_id, period, sum(amount) AS amount, count(*) AS reported,
    count(*) FILTER (amount >= 0) AS valid, count(DISTINCT well_id) FILTER (amount > 0) AS wells,
    if(count(usd) = count(*), sum(usd), NULL) AS usd
  FROM wells GROUP BY ALL
), months AS (
  SELECT *,
    unnest(generate_series(DATE '2023-01-01', DATE '2026-08-01', INTERVAL 1 MONTH))::DATE AS period
  FROM (SELECT DISTINCT dimension, entity_id FROM facts)
), filled AS (
  SELECT fluid, dimension, entity_id, period, day(last_day(period))::INT AS days_in_month,
    coalesce(amount, 0) AS volume, volume / days_in_month AS rate,
    coalesce(reported, 0) AS reported_rows, coalesce(valid, 0) AS valid_rows,
    coalesce(wells, 0) AS producing_wells, reported IS NULL AS is_absent,
    if(is_absent, 0 * basin_usd, usd) AS value_usd, value_usd / days_in_month AS daily_value_usd
  FROM (SELECT *, unnest(['oil', 'gas']) AS fluid FROM months)
  LEFT JOIN sums USING (fluid, dimension, entity_id, period)
  LEFT JOIN (SELECT fluid, period, usd AS basin_usd FROM sums WHERE dimension = 'basin')
    USING (fluid, period)
)
SELECT *, row_number() OVER (
  PARTITION BY fluid, dimension, period ORDER BY round(volume, 6) DESC, entity_id) AS volume_rank
FROM filled
