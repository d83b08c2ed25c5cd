-- Every loaded quote, flagged as valid, ambiguous and properly sourced.
SELECT * EXCLUDE (retrieved_at, source_updated_at) FROM {{flagged_prices}}
