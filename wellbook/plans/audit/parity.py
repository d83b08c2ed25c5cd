"""Field-by-field comparison of two releases of the mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, NumericType, StructField

from wellbook.functions.reshape import alias_columns
from wellbook.functions.rules import holds
from wellbook.operators.diff import keyed_diff
from wellbook.plans.warehouse.panel import PANEL_KEY

# This timestamp changes on every load, so a difference does not indicate a data change.
_IGNORED_FIELD = "source_loaded_at"


def compare_releases(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count added, removed and changed rows per fluid, dimension and field.

    All fields are counted in a single aggregation, and only the small result is unpivoted.
    """
    fields = [field for field in new.schema if field.name not in PANEL_KEY]
    diff = keyed_diff(old, new, PANEL_KEY, [field.name for field in fields])
    change_type = col("classification")
    row_counts = {
        "paired_rows": count_if(change_type.isin("identical", "modified")),
        "added_rows": count_if(change_type == "added"),
        "removed_rows": count_if(change_type == "removed"),
    }
    changes = array(
        [_changes(field, change_type == "modified") for field in fields]
    ).alias("changes")
    totals = diff.groupBy("fluid", "dimension").agg(*alias_columns(row_counts), changes)
    is_same = (col("added_rows") + col("removed_rows") == 0) & (
        (col("differing_rows") == 0) | (col("field") == _IGNORED_FIELD)
    )
    return totals.select("*", inline("changes")).select(
        "fluid",
        "dimension",
        "field",
        *row_counts,
        "differing_rows",
        "null_changes",
        "max_difference",
        when(is_same, "same").otherwise("differs").alias("status"),
    )


def _changes(field: StructField, is_modified: Column) -> Column:
    """Aggregate one field's change metrics, tolerating floating-point error in doubles."""
    before = col("before")[field.name]
    after = col("after")[field.name]
    abs_diff = (
        F.abs(after - before) if isinstance(field.dataType, NumericType) else lit(None)
    )
    differs = is_modified & (before != after)
    if isinstance(field.dataType, DoubleType):
        differs &= abs_diff > greatest(
            lit(1e-6), 1e-9 * F.abs(before), 1e-9 * F.abs(after)
        )
    null_changed = is_modified & (before.isNull() != after.isNull())
    metrics = {
        "field": field.name,
        "differing_rows": count_if(holds(differs) | null_changed),
        "null_changes": count_if(null_changed),
        "max_difference": F.max(when(differs, abs_diff.cast("double"))),
    }
    return struct(*alias_columns(metrics))
