"""Operators for tables whose rows are valid over a closed interval, like effective-dated rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, when

from wellbook.errors import require
from wellbook.operators.joins import lookup


def with_overlap_flag(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Add ``overlaps``, true if the interval overlaps an earlier one with the same key.

    An interval with a null bound, or one that ends before it starts, is never valid and is dropped.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    max_prior_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    valid_intervals = intervals.filter(col(start_col) <= col(end_col))
    return valid_intervals.withColumn(
        "overlaps", (col(start_col) <= max_prior_end).eqNullSafe(True)
    )


def point_in_time_join(
    rows: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Left join each row to the interval that has the same key and contains ``as_of_col``.

    Overlapping intervals would duplicate rows, so they raise an error. The range predicate is part
    of the join condition, and skewed keys are handled as in any :func:`lookup`.
    """
    flagged = with_overlap_flag(intervals, keys, start_col, end_col)
    overlap_expr = F.min(
        when(col("overlaps"), concat_ws(" ", *keys, lit("from"), start_col))
    )
    interval_count, first_overlap = flagged.agg(count("*"), overlap_expr).first()
    require(first_overlap is None, f"two intervals overlap for {first_overlap}")
    in_range = col(as_of_col).between(col(start_col), col(end_col))
    valid_intervals = intervals.filter(col(start_col) <= col(end_col))
    return lookup(
        rows, valid_intervals, keys, "left", where=in_range, count=interval_count
    ).drop(start_col, end_col)
