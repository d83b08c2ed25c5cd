"""Column expressions for dates, numbers, text, hashing, rules, parsing and planar geometry."""
