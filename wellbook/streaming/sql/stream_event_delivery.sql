-- The delivered alerts once all observations have arrived.
SELECT min(observation_id) AS first_observation_id, kind,
  sha256(to_json({feed_id: feed_id, period: period, kind: kind,
    before_fingerprint: before_fingerprint, after_fingerprint: after_fingerprint})) AS event_id,
  feed_id, period, before_fingerprint, after_fingerprint,
  arg_min(observed_at, observation_id) AS observed_at
FROM {{revision_events}}
GROUP BY feed_id, period, kind, before_fingerprint, after_fingerprint
