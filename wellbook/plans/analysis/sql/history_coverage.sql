-- How much of each window up to the cutoff an entity has reported.
WITH requests AS (
  SELECT dimension, entity_id, list(DISTINCT period) AS months, min(period) AS first_period,
    unnest([12, 24, 36, 0]) AS requested_months
  FROM {{entity_facts}} GROUP BY dimension, entity_id
), windows AS (
  SELECT *,
    if(requested_months = 0, date_diff('month', first_period, DATE '2026-09-01'), requested_months
    )::INT AS resolved_months,
    (DATE '2026-09-01' - to_months(resolved_months))::DATE AS nominal_start
  FROM requests
)
SELECT dimension, entity_id, requested_months, resolved_months,
  greatest(nominal_start, first_period) AS start_period,
  len([seen FOR seen IN months IF seen >= nominal_start])::INT AS available_months,
  (date_diff('month', start_period, DATE '2026-09-01') - available_months)::INT AS hole_months,
  available_months < resolved_months AS is_partial, nominal_start >= first_period AS range_fits
FROM windows
