"""Production coverage and proportional symbol sizes for the area map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    sqrt,
    when,
)

from wellbook.functions.numbers import zero_if_null, percent
from wellbook.plans.analysis.modes import explode_modes
from wellbook.plans.warehouse.panel import FLUID_MONTH_KEY

MAX_RADIUS = 28.0


def map_coverage(area_panel: DataFrame, anchors: DataFrame) -> DataFrame:
    """Count the areas that have an anchor and compute their share of each month's volume."""
    is_located = col("area_id").isNotNull()
    has_reported = ~col("is_absent")
    total_volume = F.sum("volume")
    located_volume = zero_if_null(F.sum(when(is_located, col("volume"))))
    areas = area_panel.join(anchors, col("entity_id") == col("area_id"), "left")
    return areas.groupBy(*FLUID_MONTH_KEY).agg(
        count("*").alias("area_count"),
        count_if(is_located).alias("located_areas"),
        count_if(has_reported).alias("reported_areas"),
        count_if(is_located & has_reported).alias("located_reported_areas"),
        total_volume.alias("total_volume"),
        located_volume.alias("located_volume"),
        percent(located_volume, total_volume).alias("located_share_pct"),
    )


def map_symbols(area_panel: DataFrame, anchors: DataFrame) -> DataFrame:
    """Size a circle per mapped area so that its surface is proportional to volume or value.

    An area that didn't report has a null value, not zero. Unmapped areas don't affect the scale.
    """
    scale_key = [*FLUID_MONTH_KEY, "mode"]
    mapped = explode_modes(area_panel.join(anchors, col("entity_id") == col("area_id")))
    with_value = mapped.withColumn("map_value", when(~col("is_absent"), col("shown")))
    value = col("map_value")
    scales = with_value.groupBy(*scale_key).agg(
        greatest(F.max(value), lit(0.0)).alias("scale_max")
    )
    radius = when(value > 0, sqrt(value / col("scale_max")) * MAX_RADIUS).otherwise(0.0)
    # Safe to broadcast: there is only one scale per fluid, month and mode.
    return with_value.join(broadcast(scales), scale_key).select(
        "fluid",
        "area_id",
        "period",
        "mode",
        "anchor_lon",
        "anchor_lat",
        "map_value",
        "scale_max",
        radius.alias("radius"),
    )
