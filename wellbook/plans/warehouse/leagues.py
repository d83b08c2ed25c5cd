"""Contributions of the largest companies and areas to monthly production and growth.

A ranking group (fluid, dimension and month) can hold any number of entities, so nothing here runs
a window over a whole group. The top entities are found by a top-k that starts on the map side, and
the rest are summed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    desc,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from wellbook.functions.numbers import zero_if_null
from wellbook.functions.rules import holds
from wellbook.operators.ordered import top_n_per_group
from wellbook.operators.timeline import Timeline
from wellbook.plans.warehouse.entities import ENTITY_KEY
from wellbook.plans.warehouse.panel import (
    FLUID_MONTH_KEY,
    RANKING_KEY,
    PANEL_KEY,
    volume_rank_order,
    join_monthly_metrics,
)
from wellbook.storage.scratch import materialize

TOP_N = 5
SHARE_COLUMNS = ["top5_share_pct", "yoy_top5_share_pct", "top5_share_yoy_pp"]

# The id and name of the row that aggregates all entities outside the top contributors.
REST_ID = "rest"
REST_NAME = "Resto"


def get_top_entities(panel: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` entities by volume in each ranking group, with their ``volume_rank``."""
    top_entities = top_n_per_group(
        panel, RANKING_KEY, volume_rank_order(), n, place="volume_rank"
    )
    return top_entities.withColumn("volume_rank", col("volume_rank").cast("bigint"))


def compute_concentration(
    top_entities: DataFrame, basin: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the top entities' share of monthly basin volume and its year-over-year change.

    ``top_entities`` comes from :func:`get_top_entities`. The change is in percentage points.
    """
    top_volumes = top_entities.groupBy(*partition_by, *RANKING_KEY).agg(
        F.sum("volume").alias("top5_volume")
    )
    shares = join_monthly_metrics(
        top_volumes, basin, FLUID_MONTH_KEY, "left", partition_by
    ).select(
        *partition_by,
        "fluid",
        "dimension",
        "period",
        zero_if_null("basin_volume").alias("total_volume"),
        "top5_volume",
        try_divide(col("top5_volume") * 100, "basin_volume").alias("top5_share_pct"),
    )
    prior_year_share = Timeline(*partition_by, "fluid", "dimension").earlier(
        "top5_share_pct", 12
    )
    return shares.withColumns(
        {
            "yoy_top5_share_pct": prior_year_share,
            "top5_share_yoy_pp": col("top5_share_pct") - prior_year_share,
        }
    )


def flag_top_contributors(
    yoy_panel: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``contribution_selected``, true for each group's five largest absolute YoY rate changes."""
    delta = col("yoy_rate_delta")
    order_by = [F.abs(delta).desc(), "entity_id"]
    top_contributors = top_n_per_group(
        yoy_panel.filter(delta.isNotNull()),
        [*partition_by, *RANKING_KEY],
        order_by,
        TOP_N,
    )
    # Five rows per fluid, dimension and month, materialized because several consumers read them.
    flags = materialize(
        top_contributors.select(
            *partition_by, *PANEL_KEY, lit(True).alias("contribution_selected")
        )
    )
    flagged = join_monthly_metrics(yoy_panel, flags, PANEL_KEY, "left", partition_by)
    return flagged.withColumn(
        "contribution_selected", holds(col("contribution_selected"))
    )


def remainder_rate_delta() -> Column:
    """Sum the rate changes of a flagged ranking group's unselected entities.

    The result is 0 if there are none, and null if no entity has a prior-year baseline.
    """
    delta = col("yoy_rate_delta")
    return F.sum(when(col("contribution_selected"), 0.0).otherwise(delta))


def contribution_bridge(yoy_panel: DataFrame, entity_names: DataFrame) -> DataFrame:
    """Break down each year-over-year change in daily rate into five contributors and a remainder."""
    entity_step = struct(
        "entity_id",
        lit(False).alias("is_rest"),
        col("yoy_rate_delta").alias("rate_delta"),
    )
    remainder_step = struct(
        lit(REST_ID).alias("entity_id"),
        lit(True).alias("is_rest"),
        remainder_rate_delta().alias("rate_delta"),
    )
    selected_steps = collect_list(when(col("contribution_selected"), entity_step))
    steps = (
        flag_top_contributors(yoy_panel)
        .groupBy(*RANKING_KEY)
        .agg(array_append(selected_steps, remainder_step).alias("steps"))
        .select(*RANKING_KEY, inline("steps"))
    )
    window_spec = Window.partitionBy(*RANKING_KEY).orderBy(
        "is_rest", desc("rate_delta"), "entity_id"
    )
    numbered_steps = steps.withColumn("position", row_number().over(window_spec))
    display_name = when(col("is_rest"), REST_NAME).otherwise(col("entity_name"))
    return numbered_steps.join(entity_names, ENTITY_KEY, "left").select(
        "fluid",
        "dimension",
        "period",
        "position",
        "entity_id",
        display_name.alias("entity_name"),
        "is_rest",
        "rate_delta",
    )
