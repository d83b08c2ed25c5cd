-- Each observation's verdict, and its month's stability after it.
SELECT observation_id, feed_id, period, observed_at, verdict, stable_since, observations
FROM {{replayed_observations}}
