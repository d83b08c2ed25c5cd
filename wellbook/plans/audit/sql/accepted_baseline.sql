-- The retained panel in the months that have any fact.
SELECT * FROM {{prior_panel}} QUALIFY sum(reported_rows) OVER (PARTITION BY period) > 0
