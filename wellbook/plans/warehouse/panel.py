"""Dense panel with one row per entity, fluid and accepted month.

The panel distinguishes three states. *Zero* means a reported volume of zero. *Absent* means no
declaration: the volume is 0 and ``is_absent`` is set. *Unknown* means the USD value is null.

Functions that accept ``group_cols`` build a separate panel for each group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from wellbook.fluids import FLUIDS
from wellbook.functions.calendar import days_in_month
from wellbook.functions.numbers import (
    denoised_difference,
    zero_if_null,
    percent,
    percent_change,
    sort_key,
    trend,
)
from wellbook.functions.reshape import by_fluid, alias_columns, explode_variants
from wellbook.operators.joins import lookup
from wellbook.operators.timeline import COMPARISON_LAGS, Timeline, fill_missing_months
from wellbook.plans.warehouse.cells import with_well_counts
from wellbook.plans.warehouse.entities import ENTITY_KEY
from wellbook.plans.warehouse.prices import unpivot_quotes_by_fluid
from wellbook.settings import MonthWindow
from wellbook.storage.scratch import materialize

PANEL_KEY = ["fluid", "dimension", "entity_id", "period"]
# Ranks and shares are computed among the entities that share this key.
RANKING_KEY = ["period", "fluid", "dimension"]
FLUID_MONTH_KEY = ["fluid", "period"]
ENTITY_TIMELINE = Timeline(*ENTITY_KEY, "fluid", dense=True)

PANEL_COLUMNS = """
    fluid dimension entity_id period days_in_month volume rate reported_rows valid_rows
    producing_wells is_absent value_usd daily_value_usd
""".split()
COMPARISON_COLUMNS = """
    mom_volume mom_volume_delta mom_volume_pct yoy_volume yoy_volume_delta yoy_volume_pct
    mom_rate mom_rate_delta mom_rate_pct yoy_rate yoy_rate_delta yoy_rate_pct
    mom_value_usd yoy_value_usd
""".split()


def join_monthly_metrics(
    df: DataFrame,
    metrics: DataFrame,
    on: Sequence[str],
    how: str,
    group_cols: Sequence[str],
) -> DataFrame:
    """Join monthly metrics to a panel. Only ungrouped metrics are always safe to broadcast."""
    if group_cols:
        return lookup(df, materialize(metrics), [*group_cols, *on], how)
    return df.join(broadcast(metrics), list(on), how)


def entity_months(entity_cells: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate cells by entity and month, counting a well in multiple cells only once."""
    well_counters = {
        f"{fluid.name}_wells": f"{fluid.name}_positive_rows" for fluid in FLUIDS
    }
    sum_cols = ["row_count", *well_counters]
    for fluid in FLUIDS:
        sum_cols += [fluid.native_column, f"{fluid.name}_valid_rows"]
    aggs = {name: F.sum(name) for name in sum_cols} | {
        "last_batched_at": F.max("last_batched_at")
    }
    counts_df = with_well_counts(
        entity_cells, [*group_cols, *ENTITY_KEY], **well_counters
    )
    return counts_df.groupBy(*group_cols, *ENTITY_KEY, "period").agg(
        *alias_columns(aggs)
    )


def aggregate_basin_months(
    cells: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute basin totals per fluid for each month that has fact rows."""
    fluid_structs = [
        struct(
            lit(fluid.name).alias("fluid"),
            fluid.to_volume(zero_if_null(F.sum(fluid.native_column))).alias(
                "basin_volume"
            ),
            (F.sum(f"{fluid.name}_valid_rows") == F.sum("row_count")).alias(
                "basin_is_valid"
            ),
            F.max("last_batched_at").alias("basin_loaded_at"),
        )
        for fluid in FLUIDS
    ]
    monthly_df = cells.groupBy(*group_cols, "period").agg(
        array(*fluid_structs).alias("fluids")
    )
    return monthly_df.select(*group_cols, "period", inline("fluids"))


def price_context(basin: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add the resolved price and valuation method to :func:`aggregate_basin_months` output."""
    prices = unpivot_quotes_by_fluid(quotes).select(
        *FLUID_MONTH_KEY, col("price").alias("price_usd")
    )
    priced_df = basin.join(broadcast(prices), FLUID_MONTH_KEY, "left")
    return priced_df.withColumn(
        "valuation_method", by_fluid(lambda fluid: fluid.valuation_method)
    )


def volume_panel(
    monthly_df: DataFrame, window: MonthWindow, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Densify :func:`entity_months` output over the window and unpivot it by fluid."""
    fluid_rows = explode_variants(
        {
            "fluid": fluid.name,
            "volume": fluid.to_volume(zero_if_null(fluid.native_column)),
            "valid_rows": zero_if_null(f"{fluid.name}_valid_rows"),
            "producing_wells": zero_if_null(f"{fluid.name}_wells"),
        }
        for fluid in FLUIDS
    )
    panel = fill_missing_months(monthly_df, [*group_cols, *ENTITY_KEY], window).select(
        *group_cols,
        *ENTITY_KEY,
        "period",
        days_in_month("period").alias("days_in_month"),
        zero_if_null("row_count").alias("reported_rows"),
        col("row_count").isNull().alias("is_absent"),
        "last_batched_at",
        fluid_rows,
    )
    return panel.withColumn("rate", col("volume") / col("days_in_month"))


def with_basin_shares(
    panel: DataFrame, basin: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Join the :func:`aggregate_basin_months` totals and add each row's ``share_pct``."""
    joined_df = join_monthly_metrics(panel, basin, FLUID_MONTH_KEY, "left", group_cols)
    return joined_df.withColumn(
        "share_pct", percent(col("volume"), col("basin_volume"))
    )


def with_usd_values(
    panel: DataFrame, context: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add basin shares and USD values using :func:`price_context` output.

    Each month has a single price, so pricing the total volume equals summing per-well values. An
    absent entity is valued at 0 only if the whole basin could be valued that month.
    """
    is_valid = when(col("is_absent"), col("basin_is_valid")).otherwise(
        col("valid_rows") == col("reported_rows")
    )
    conversion_factor = by_fluid(
        lambda fluid: fluid.base_per_volume * fluid.priced_per_base
    )
    value_usd = when(is_valid, col("volume") * conversion_factor * col("price_usd"))
    return with_basin_shares(panel, context, group_cols).withColumns(
        {
            "value_usd": value_usd,
            "daily_value_usd": value_usd / col("days_in_month"),
            "valuation_method": coalesce("valuation_method", lit("unavailable")),
            "source_loaded_at": coalesce("last_batched_at", "basin_loaded_at"),
        }
    )


def volume_rank_order() -> list[Column]:
    """Return the ranking order: volume descending, with ties broken by ascending entity id."""
    return [sort_key(col("volume")).desc(), col("entity_id")]


def with_lagged_measures(
    panel: DataFrame, *measures: str, series: Timeline = ENTITY_TIMELINE
) -> DataFrame:
    """Add each measure lagged by one month (``mom_*``) and one year (``yoy_*``)."""
    lagged_cols = {
        f"{comparison}_{measure}": series.earlier(measure, lag_months)
        for measure in measures
        for comparison, lag_months in COMPARISON_LAGS.items()
    }
    return panel.withColumns(lagged_cols)


def with_changes(lagged_df: DataFrame, *measures: str) -> DataFrame:
    """Add ``*_delta`` and ``*_pct`` for each lagged column from :func:`with_lagged_measures`."""
    change_cols = {}
    for measure in measures:
        for lag_col in (f"{comparison}_{measure}" for comparison in COMPARISON_LAGS):
            delta = denoised_difference(col(measure), col(lag_col))
            change_cols |= {
                f"{lag_col}_delta": delta,
                f"{lag_col}_pct": percent(delta, col(lag_col)),
            }
    return lagged_df.withColumns(change_cols)


def calendar_comparison(panel: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year changes in volume and daily rate."""
    changes_df = with_changes(
        with_lagged_measures(panel, "volume", "rate", "value_usd"), "volume", "rate"
    )
    yoy_trend = trend(col("yoy_rate_delta")).alias("yoy_trend")
    return changes_df.select(
        *PANEL_KEY, "volume", "rate", *COMPARISON_COLUMNS, yoy_trend
    )


def ytd_growth(panel: DataFrame) -> DataFrame:
    """Compare complete year-to-date volume and USD totals with the same prior-year period."""
    ytd_df = ENTITY_TIMELINE.with_year_to_date(
        panel, ytd_volume="volume", ytd_value_usd="value_usd"
    )
    metrics = {}
    for ytd_col, growth_col in (
        ("ytd_volume", "ytd_volume_pct"),
        ("ytd_value_usd", "ytd_value_pct"),
    ):
        prior_ytd = ENTITY_TIMELINE.earlier(ytd_col, 12)
        metrics[ytd_col] = col(ytd_col)
        metrics[f"prior_{ytd_col}"] = prior_ytd
        metrics[growth_col] = percent_change(col(ytd_col), prior_ytd)
    return ytd_df.select(*PANEL_KEY, *alias_columns(metrics))
