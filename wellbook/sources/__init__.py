"""Input tables and file formats: declaration CSV, price pages, GeoJSON, NDJSON and CSV exports."""
