"""Data quality gates for raw loads, model tests, and reconciliation checks."""
