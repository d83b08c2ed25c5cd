"""Display modes: physical volume or its estimated value in USD."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from wellbook.functions.reshape import explode_variants

VOLUME, VALUE = "volume", "value"
# The panel column displayed in each mode.
METRIC_COLUMN_BY_MODE = {VOLUME: "volume", VALUE: "value_usd"}


def explode_modes(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``mode``, with that mode's metric in ``shown``."""
    modes = explode_variants(
        {"mode": mode, "shown": col(column)}
        for mode, column in METRIC_COLUMN_BY_MODE.items()
    )
    return df.select("*", modes)


def select_by_mode(volume_expr: Column, value_expr: Column) -> Column:
    """Return ``volume_expr`` for rows in volume mode and ``value_expr`` otherwise."""
    return when(col("mode") == VOLUME, volume_expr).otherwise(value_expr)
