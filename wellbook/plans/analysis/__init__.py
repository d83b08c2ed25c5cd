"""Analytical views of the panel: rankings, time series, KPI cards and their CSV exports.

Each view covers every entity, month and mode at once; a user's selection is applied as a filter.
"""
