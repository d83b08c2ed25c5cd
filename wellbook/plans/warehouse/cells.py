"""Additive monthly pre-aggregates (cells) that give rollups exact distinct well counts cheaply.

A well has one fact row per declared year and month, so within a period the row count is nearly
the distinct well count. The exception is a row whose period doesn't match its key: it can fall in
the same period as another row of that well. Only those wells keep their id in a cell, as
``shared_well``. All others are simply counted, so no rollup has to shuffle every well id again.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, month, when, year

from wellbook.fluids import FLUIDS
from wellbook.functions.reshape import alias_columns
from wellbook.operators.joins import union_by_name
from wellbook.plans.warehouse.facts import FACT_KEY, MEASURES, period_matches_key


def flag_shared_wells(fact: DataFrame, declarations: DataFrame) -> DataFrame:
    """Add ``shared_well``, set to the well id where a well may have several fact rows in a period.

    This covers rows whose period doesn't match their key, and the same well's rows declared for
    that period. Joining on the fact key to find the latter reuses the shuffle that resolved
    amendments. ``declarations`` is the fact itself or any superset that is cheaper to scan.
    """
    collision_keys = declarations.filter(~period_matches_key()).select(
        "well_id",
        year("period").cast("bigint").alias("year"),
        month("period").cast("bigint").alias("month"),
        lit(True).alias("is_visited"),
    )
    shared_well = when(col("is_visited") | ~period_matches_key(), col("well_id"))
    flagged = fact.join(collision_keys.distinct(), FACT_KEY, "left")
    return flagged.withColumn("shared_well", shared_well).drop("is_visited")


def aggregate_monthly_cells(fact: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Aggregate flagged fact rows by ``group_columns``, period and ``shared_well``."""
    aggregations = {
        "row_count": count("*"),
        "last_batched_at": F.max("batched_at"),
        "last_data_date": F.max("data_date"),
        **{name: F.sum(name) for name in MEASURES},
    }
    for fluid in FLUIDS:
        aggregations[f"{fluid.name}_valid_rows"] = count_if(
            col(fluid.native_column) >= 0
        )
        aggregations[f"{fluid.name}_positive_rows"] = count_if(
            col(fluid.native_column) > 0
        )
    return fact.groupBy(*group_columns, "period", "shared_well").agg(
        *alias_columns(aggregations)
    )


def with_well_counts(
    cells: DataFrame, keys: Sequence[str], **count_columns: str
) -> DataFrame:
    """Add columns that sum to distinct well counts per ``keys`` and period.

    ``count_columns`` maps each new column to the row count column it is derived from. Each shared
    well gets one extra row, in which all other measures are null. The cells are read twice, so
    they should be materialized.
    """
    is_shared = col("shared_well").isNotNull()
    unshared_counts = {
        well_col: when(~is_shared, col(row_col))
        for well_col, row_col in count_columns.items()
    }
    shared_counts = {
        well_col: (F.max(row_col) > 0).cast("bigint")
        for well_col, row_col in count_columns.items()
    }
    shared_wells = (
        cells.filter(is_shared)
        .groupBy(*keys, "period", "shared_well")
        .agg(*alias_columns(shared_counts))
    )
    return union_by_name([cells.withColumns(unshared_counts), shared_wells])
