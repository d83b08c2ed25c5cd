"""Storage layer: small JSON documents, scratch data and Parquet tables with atomic commits."""
