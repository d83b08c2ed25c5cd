"""Dashboard mart release candidates, their delivery shards, and the pipeline that builds them."""
