"""Keyed comparison of two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from wellbook.functions.rules import first_matching_label


def keyed_diff(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Full outer join two tables on a unique, non-null key and classify each row's change.

    The result has the key, the ``before`` and ``after`` values as structs, and a
    ``classification``: added, removed, identical or modified. The comparison is null-safe.
    """
    old, new = col("before"), col("after")
    joined = before.select(*key_cols, struct(*values).alias("before")).join(
        after.select(*key_cols, struct(*values).alias("after")), list(key_cols), "full"
    )
    conditions = {
        "added": old.isNull(),
        "removed": new.isNull(),
        "identical": old == new,
    }
    return joined.withColumn(
        "classification", first_matching_label(conditions, otherwise="modified")
    )


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether both tables have the same multiset of rows, in the columns of ``left``."""
    signed_rows = left.withColumn("_side", lit(1)).unionByName(
        right.select(*left.columns).withColumn("_side", lit(-1))
    )
    count_diffs = signed_rows.groupBy(*left.columns).agg(
        F.sum("_side").alias("_balance")
    )
    return count_diffs.filter(col("_balance") != 0).count() == 0
