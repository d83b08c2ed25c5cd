-- Each entity's producing wells against those of the month before, by how they came or went.
WITH facts AS {{entity_facts}},
producing AS (
  SELECT well_id, fluid, dimension, entity_id, period, sum(volume) / day(last_day(period)) AS rate
  FROM (
    SELECT *, unnest(['oil', 'gas']) AS fluid, unnest([oil_m3 * 6.28981077, gas_km3 / 1000]) AS volume
    FROM facts
  )
  WHERE volume > 0 GROUP BY well_id, fluid, dimension, entity_id, period
), produced AS (
  SELECT * EXCLUDE (period, rate), (period + INTERVAL 1 MONTH)::DATE AS period, rate AS previous_rate
  FROM producing
), pairs AS (
  FROM producing FULL JOIN produced USING (well_id, fluid, dimension, entity_id, period)
), movements AS (
  SELECT *, CASE
    WHEN rate IS NOT NULL AND previous_rate IS NOT NULL THEN 'continuing'
    WHEN rate IS NOT NULL THEN CASE
      WHEN (well_id, fluid, period) IN (SELECT well_id, fluid, period FROM produced) THEN 'moved_in'
      WHEN EXISTS (FROM producing e WHERE e.well_id = p.well_id AND e.fluid = p.fluid AND e.period < p.period)
        THEN 'resumed'
      ELSE 'first_seen' END
    WHEN (well_id, fluid, period) IN (SELECT well_id, fluid, period FROM producing) THEN 'moved_out'
    WHEN (well_id, period) IN (SELECT well_id, period FROM facts) THEN 'idle'
    ELSE 'unreported' END AS movement
  FROM pairs p
)
SELECT fluid, dimension, entity_id, period, movement, count(*) AS wells,
  coalesce(sum(rate), 0) AS rate, coalesce(sum(previous_rate), 0) AS previous_rate
FROM movements WHERE period BETWEEN DATE '2023-02-01' AND DATE '2026-08-01'
GROUP BY ALL
