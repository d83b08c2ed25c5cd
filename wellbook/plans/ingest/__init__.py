"""Ingest downloaded CSV files and price pages into validated raw tables."""
