"""Well-level estimates: distinct counts, rate distributions, decline curves and a nowcast."""
