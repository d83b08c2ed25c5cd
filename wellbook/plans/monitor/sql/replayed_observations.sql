-- The log replayed one observation at a time; ``before`` and ``after`` are the month's state.
WITH RECURSIVE log AS (
  SELECT * EXCLUDE (periodo) REPLACE (oil_m3::DOUBLE AS oil_m3, gas_km3::DOUBLE AS gas_km3),
    periodo AS period,
    row_number() OVER (PARTITION BY feed_id, periodo ORDER BY observation_id) AS step
  FROM (SELECT DISTINCT * FROM source_observations)
), replay AS (
  SELECT DISTINCT feed_id, period, 0::BIGINT AS step, '' AS verdict,
    NULL::STRUCT(id BIGINT, seen TIMESTAMPTZ, content TEXT, since TIMESTAMPTZ, n BIGINT) AS before,
    before AS after
  FROM log
  UNION ALL
  SELECT o.feed_id, o.period, o.step,
    CASE WHEN observed_at > received_at
        OR o.period > timezone('America/Argentina/Buenos_Aires', received_at)::DATE THEN 'future'
      WHEN r.after IS NULL THEN 'first'
      WHEN observed_at < r.after.seen THEN 'backward'
      WHEN observed_at = r.after.seen THEN if(fingerprint = r.after.content, 'replay', 'conflict')
      ELSE if(fingerprint = r.after.content, 'confirmed', 'changed') END AS outcome,
    r.after,
    CASE WHEN outcome IN ('first', 'changed')
        THEN {id: observation_id, seen: observed_at, content: fingerprint, since: observed_at, n: 1}
      WHEN outcome = 'confirmed'
        THEN {id: observation_id, seen: observed_at, content: fingerprint, since: r.after.since,
          n: r.after.n + 1}
      ELSE r.after END
  FROM replay r JOIN log o ON o.feed_id = r.feed_id AND o.period = r.period AND o.step = r.step + 1
)
SELECT log.*, verdict, verdict IN ('first', 'changed', 'confirmed') AS is_taken,
  before.id AS previous_id, after.since AS stable_since, coalesce(after.n, 0) AS observations
FROM log JOIN replay USING (feed_id, period, step)
