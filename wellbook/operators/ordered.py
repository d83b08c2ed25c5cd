"""Skew-safe top-N, row numbering and running aggregates within ordered groups.

A window function sends a whole group to one task. These operators do that only for groups known
to be small. Other rows are range-partitioned by sort order and processed in parallel, with one
row of partial aggregates carried from each range partition to the later ones.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from wellbook.operators.joins import lookup, union_by_name
from wellbook.session import max_group_rows
from wellbook.storage.scratch import materialize

SortOrder = Sequence[Column | str]
AggregateSpec = tuple[Callable[[Column], Column], Column]

# Merge the aggregate of preceding ranges with that of the current range; either may be null.
_COMBINERS = {
    F.max: greatest,
    F.min: least,
    F.sum: lambda preceding, current: coalesce(preceding + current, preceding, current),
}


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    n: int = 1,
    place: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in column ``place`` if given.

    Spark also applies the limit before the shuffle, so skewed groups are reduced on the map side.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = df.withColumn("_place", row_number).filter(col("_place") <= n)
    return top_df.withColumnRenamed("_place", place) if place else top_df.drop("_place")


def find_oversized_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the groups with too many rows for one task, for use with :class:`OrderedGroups`."""
    group_sizes = df.groupBy(*keys).count()
    oversized_groups = group_sizes.filter(
        col("count") > max_group_rows(df.sparkSession)
    )
    return materialize(oversized_groups.select(struct(*keys).alias("_group")))


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    output_col: str,
    max_group_size: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group; ``order`` must not produce ties.

    ``max_group_size`` is the row count of the largest group, if known.
    """
    if max_group_size is not None and max_group_size <= max_group_rows(df.sparkSession):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn(output_col, row_number.cast("bigint"))

    # IDs are consecutive within a partition, so row number = ID + an offset per (group, range).
    partitioned_df = _with_range_id(df, keys, order).sortWithinPartitions(*keys, *order)
    partitioned_df = materialize(
        partitioned_df.withColumn("_id", monotonically_increasing_id())
    )
    range_stats = partitioned_df.groupBy(*keys, "_range").agg(
        F.max("_id").alias("_last"), count("*").alias("_rows")
    )
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = range_stats.select(
        _group_range_key(keys), (cumulative_count - col("_last")).alias("_shift")
    )
    joined_df = lookup(
        partitioned_df.select("*", _group_range_key(keys)),
        materialize(offsets),
        ["_run"],
    )
    return joined_df.select(*df.columns, (col("_id") + col("_shift")).alias(output_col))


class OrderedGroups:
    """Rows partitioned for computing running aggregates by ``order`` within each group.

    Start from :attr:`rows`. Columns can be added and rows filtered out between calls to
    :meth:`with_earlier`. If ``oversized_groups`` (see :func:`find_oversized_groups`) is given,
    only those groups are range-partitioned; otherwise all groups are.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: SortOrder,
        oversized_groups: DataFrame | None = None,
    ) -> None:
        self._keys = list(keys)
        self._order = list(order)
        self._is_split = oversized_groups is None or not oversized_groups.isEmpty()
        self.rows = (
            _split_oversized_groups(df, keys, order, oversized_groups)
            if self._is_split
            else df
        )

    def with_earlier(self, df: DataFrame, **aggregates: AggregateSpec) -> DataFrame:
        """Add aggregates over the group's strictly preceding rows; null where there are none.

        Each aggregate is a pair of a function (``F.max``, ``F.min`` or ``F.sum``) and its input.
        """
        partition_cols = [*self._keys, "_range"] if self._is_split else self._keys
        window = _preceding_rows_window(partition_cols, self._order)
        local_aggs = {
            name: agg_fn(value).over(window)
            for name, (agg_fn, value) in aggregates.items()
        }
        if not self._is_split:
            return df.withColumns(local_aggs)

        # Only the first group in a range can continue from an earlier range, so this broadcasts
        # at most one row per range.
        carryover_df = broadcast(self._carried_into_ranges(df, aggregates))
        merged_aggs = {
            name: _COMBINERS[agg_fn](col(f"_carried.{name}"), local_aggs[name])
            for name, (agg_fn, _) in aggregates.items()
        }
        joined_df = df.select("*", _group_range_key(self._keys)).join(
            carryover_df, "_run", "left"
        )
        return joined_df.withColumns(merged_aggs).drop("_run", "_carried")

    def _carried_into_ranges(
        self, df: DataFrame, aggregates: dict[str, AggregateSpec]
    ) -> DataFrame:
        partitioned_df = df.filter(col("_range").isNotNull())
        range_aggs = partitioned_df.groupBy(*self._keys, "_range").agg(
            *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()]
        )
        window = _preceding_rows_window(self._keys, ["_range"])
        carryover_cols = [
            agg_fn(name).over(window).alias(name)
            for name, (agg_fn, _) in aggregates.items()
        ]
        range_aggs = range_aggs.select(
            _group_range_key(self._keys),
            struct(*carryover_cols).alias("_carried"),
            count("*").over(window).alias("_earlier_runs"),
        )
        return materialize(
            range_aggs.filter(col("_earlier_runs") > 0).drop("_earlier_runs")
        )


def _split_oversized_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    oversized_groups: DataFrame | None,
) -> DataFrame:
    """Range-partition the oversized groups; rows of other groups get a null range ID."""
    if oversized_groups is None:
        return materialize(_with_range_id(df, keys, order))
    keyed_df = df.withColumn("_group", struct(*keys))
    oversized_df, regular_df = (
        lookup(keyed_df, oversized_groups, ["_group"], how).drop("_group")
        for how in ("left_semi", "left_anti")
    )
    return union_by_name(
        [regular_df, materialize(_with_range_id(oversized_df, keys, order))]
    )


def _with_range_id(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Add a range partition ID. Boundaries are sampled, so the result must be materialized."""
    return df.repartitionByRange(*keys, *order).withColumn(
        "_range", spark_partition_id()
    )


def _group_range_key(keys: Sequence[str]) -> Column:
    """Build the (group, range) join key, as a struct so that null keys match."""
    return struct(*keys, "_range").alias("_run")


def _preceding_rows_window(keys: Sequence[str], order: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
