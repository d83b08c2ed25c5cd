-- The calendar comparison with each league's five largest yearly changes in rate marked.
SELECT *, yoy_rate_delta IS NOT NULL AND row_number() OVER (
    PARTITION BY fluid, dimension, period
    ORDER BY abs(yoy_rate_delta) DESC NULLS LAST, entity_id) <= 5 AS contribution_selected
FROM {{calendar_comparison}}
