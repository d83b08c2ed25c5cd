"""Surrogate keys and row hashes."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, sha2, struct, to_json


def surrogate_key(*key_columns: str) -> Column:
    """Concatenate the columns of a composite key into one string.

    The result is unique as long as only the last column is free text or nullable.
    """
    return concat_ws(":", *key_columns)


def row_hash(*values: Column | str) -> Column:
    """Hash named columns with SHA-256, distinguishing nulls, empty strings and field boundaries."""
    return sha2(to_json(struct(*values), {"ignoreNullFields": "false"}), 256)
