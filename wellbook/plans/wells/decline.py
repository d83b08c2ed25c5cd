"""Exponential decline curves per well and fluid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    exp,
    lit,
    log,
    regr_intercept,
    regr_slope,
    when,
)

from wellbook.functions.calendar import month_index
from wellbook.plans.warehouse.facts import unpivot_fluids
from wellbook.settings import MonthWindow, month_number

_MASK_BITS = 64


def fit_decline(fact: DataFrame, window: MonthWindow, min_months: int = 6) -> DataFrame:
    """Fit a least-squares regression of log production per effective day on month index."""
    producing_df = unpivot_fluids(fact).filter(
        (col("native") > 0) & (col("effective_days") > 0)
    )
    points_df = producing_df.select(
        "well_id",
        "fluid",
        "period",
        (month_index("period") - month_number(window.start)).alias("x"),
        (log("native") - log("effective_days")).alias("y"),
    )
    fits_df = points_df.groupBy("well_id", "fluid").agg(
        F.min("period").alias("first_period"),
        count("*").alias("point_count"),
        _bitmask_count_distinct(col("x"), window.length).alias("months"),
        F.min("x").alias("first_x"),
        regr_slope("y", "x").alias("slope"),
        regr_intercept("y", "x").alias("intercept"),
    )
    intercept = col("intercept")
    slope = col("slope")
    return fits_df.filter(col("months") >= min_months).select(
        "well_id",
        "fluid",
        "first_period",
        "point_count",
        exp(intercept + slope * col("first_x")).alias("initial_rate"),
        exp(slope).alias("monthly_retention"),
        exp(intercept + slope * (window.length - 1)).alias("cutoff_rate"),
    )


def _bitmask_count_distinct(value: Column, limit: int) -> Column:
    """Count distinct integers in ``[0, limit)`` using bitmasks to avoid an extra shuffle."""
    bit = call_function("shiftleft", lit(1).cast("bigint"), value % _MASK_BITS)
    masks = [
        bit_or(when(value.between(offset, offset + _MASK_BITS - 1), bit).otherwise(0))
        for offset in range(0, limit, _MASK_BITS)
    ]
    return sum(map(bit_count, masks))
