"""The warehouse models: the well-month fact, rollups, valuation and the dashboard mart."""
