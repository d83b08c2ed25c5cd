-- The accepted months for which a feed has no facts.
WITH covered AS (
  SELECT DISTINCT feed_id, period FROM {{winning_declarations}} JOIN load_manifests USING (load_id)
), expected AS (SELECT DISTINCT feed_id, unnest(accepted_periods) AS period FROM load_manifests)
SELECT feed_id, e.period, max(c.period) FILTER (c.period < e.period) AS last_covered_period,
  min(c.period) FILTER (c.period > e.period) AS next_covered_period
FROM expected e LEFT JOIN covered c USING (feed_id)
WHERE e.period BETWEEN DATE '2023-01-01' AND DATE '2026-08-01'
GROUP BY feed_id, e.period
HAVING count(*) FILTER (c.period = e.period) = 0
