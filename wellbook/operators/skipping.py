"""Data-skipping filters for looking up a set of keys in a Parquet table.

A join on the keys would find the same rows, but only after a full scan. Range predicates are pushed
down to the scan instead, where row-group and page min/max statistics prune most of a sorted table
without reading it.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    conv,
    date_from_unix_date,
    from_json,
    histogram_numeric,
    isnull,
    lit,
    rpad,
    size,
    struct,
    substring,
    unix_date,
)

from wellbook.functions.rules import all_of, any_of
from wellbook.session import max_broadcast_rows


def near_keys(keys: DataFrame, ranges: int = 32) -> Column:
    """Return a range predicate that matches every row with these keys, with few false positives.

    The table should be sorted by the first key column. Its values are clustered into at most
    ``ranges`` ranges, so small key sets match precisely and an outlier doesn't widen the scan to
    everything in between. Each remaining column gets one range. Nulls match if the keys contain
    any. The keys are scanned twice, and one row per range is collected to the driver.
    """
    dtypes, (sort_col, *other_cols) = dict(keys.dtypes), keys.columns
    # Collect dates as epoch days, since not every Spark date survives a round trip through Python.
    keys = keys.withColumns(
        {name: unix_date(name) for name in dtypes if dtypes[name] == "date"}
    )
    position = _to_numeric_position(sort_col, dtypes[sort_col])
    distinct_positions = keys.select(position.alias("spot")).distinct()
    (bin_centers,) = distinct_positions.agg(
        histogram_numeric("spot", lit(ranges))["x"]
    ).first()
    boundaries = str(
        [(left + right) / 2 for left, right in pairwise(bin_centers or [])]
    )
    boundaries = from_json(lit(boundaries), "array<double>")
    cluster_id = size(F.filter(boundaries, lambda boundary: boundary < position))
    cluster_stats = keys.groupBy(cluster_id).agg(*map(_min_max_stats, dtypes)).collect()

    def build_range_predicate(name: str, stats: list[Row]) -> Column:
        endpoints = [
            value for row in stats for value in row[name][:2] if value is not None
        ]
        to_literal = date_from_unix_date if dtypes[name] == "date" else lit
        bounds = [
            to_literal(lit(agg_fn(endpoints, default=None))) for agg_fn in (min, max)
        ]
        in_range = col(name).between(*bounds)
        return (
            in_range | isnull(name)
            if any(row[name].has_null for row in stats)
            else in_range
        )

    in_any_cluster = any_of(
        [lit(False), *(build_range_predicate(sort_col, [row]) for row in cluster_stats)]
    )
    return all_of(
        [
            in_any_cluster,
            *(build_range_predicate(name, cluster_stats) for name in other_cols),
        ]
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Filter to ``keys`` with a broadcast semi join, if ``key_count`` is within the broadcast limit.

    Many scattered keys widen the range predicates until they span the table, and this keeps the
    false positives out of the next shuffle. Above the limit, ``df`` is returned unfiltered, since
    the join would shuffle those rows anyway.
    """
    if key_count > max_broadcast_rows(df.sparkSession):
        return df
    renamed_keys = keys.toDF(*[f"_wanted_{name}" for name in keys.columns])
    join_condition = [
        col(left).eqNullSafe(col(right))
        for left, right in zip(keys.columns, renamed_keys.columns)
    ]
    return df.join(broadcast(renamed_keys), join_condition, "left_semi")


def _to_numeric_position(name: str, dtype: str) -> Column:
    """Map values to doubles, roughly preserving order. Affects only the width of the ranges."""
    if dtype == "string":
        hex_prefix = F.hex(substring(col(name).cast("binary"), 1, 7))
        return conv(rpad(hex_prefix, 14, "0"), 16, 10).cast("double")
    return col(name).cast("double")


def _min_max_stats(name: str) -> Column:
    has_null = bool_or(isnull(name)).alias("has_null")
    return struct(F.min(name), F.max(name), has_null).alias(name)
