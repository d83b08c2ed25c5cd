"""Calendar-aware window operations on monthly time series.

A series has at most one row per month in its ``period`` column, so its size is bounded by the
number of months regardless of the underlying data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    lag,
    lead,
    lit,
    month,
    sequence,
    when,
    year,
)

from wellbook.functions.calendar import month_from_index, month_index
from wellbook.settings import MonthWindow, month_number

# Supported period-over-period comparisons and their lags in calendar months.
COMPARISON_LAGS = {"mom": 1, "yoy": 12}


class Timeline:
    """Window expressions over monthly series partitioned by ``keys``.

    Set ``dense=True`` only if the series have no gaps. Lagged values are then looked up by row
    offset, which is cheaper than a date range frame.
    """

    def __init__(self, *keys: str, dense: bool = False) -> None:
        self._keys = keys
        self._dense = dense

    def earlier(self, value: Column | str, months: int) -> Column:
        """Return the value lagged by ``months`` calendar months; null if that month is missing."""
        series_window = Window.partitionBy(*self._keys)
        if self._dense:
            return lag(value, months).over(series_window.orderBy("period"))
        lag_window = series_window.orderBy(month_index("period")).rangeBetween(
            -months, -months
        )
        return first(value).over(lag_window)

    def so_far(self, aggregate: Column) -> Column:
        """Apply an aggregate cumulatively, up to and including each month."""
        return aggregate.over(_cumulative_window(self._keys))

    def with_year_to_date(self, df: DataFrame, **sum_cols: str) -> DataFrame:
        """Add year-to-date sums; null if any month from January onward is missing or null."""
        ytd_window = _cumulative_window([*self._keys, "_year"])
        ytd_totals = {
            name: when(
                count(value).over(ytd_window) == month("period"),
                F.sum(value).over(ytd_window),
            )
            for name, value in sum_cols.items()
        }
        return (
            df.withColumn("_year", year("period")).withColumns(ytd_totals).drop("_year")
        )


def fill_missing_months(
    df: DataFrame, keys: Sequence[str], window: MonthWindow
) -> DataFrame:
    """Densify every series to one row per month of the window; added rows have null values.

    Each row is exploded into its adjacent missing months, which avoids a calendar join.
    """
    series_window = Window.partitionBy(*keys).orderBy("period")
    row_month = col("_own")
    first_month = when(
        lag(row_month).over(series_window).isNull(), month_number(window.start)
    ).otherwise(row_month)
    last_month = coalesce(
        lead(row_month).over(series_window) - 1, lit(month_number(window.cutoff))
    )
    value_cols = [name for name in df.columns if name not in (*keys, "period")]
    is_original_row = col("_month") == row_month
    return (
        df.withColumn("_own", month_index("period"))
        .withColumns({"_first": first_month, "_last": last_month})
        .withColumn("_month", explode(sequence("_first", "_last")))
        .select(
            *keys,
            month_from_index(col("_month")).alias("period"),
            *[when(is_original_row, col(name)).alias(name) for name in value_cols],
        )
    )


def build_month_calendar(spark: SparkSession, window: MonthWindow) -> DataFrame:
    """Return one ``period`` row for each month of the window."""
    months = spark.range(
        month_number(window.start), month_number(window.cutoff) + 1, 1, 1
    )
    return months.select(month_from_index(col("id")).alias("period"))


def _cumulative_window(keys: Sequence[str]) -> WindowSpec:
    series_window = Window.partitionBy(*keys).orderBy("period")
    return series_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
