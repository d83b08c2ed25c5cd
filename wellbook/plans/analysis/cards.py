"""Basin-level KPI cards: rate, volume, wells, estimated value and price."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, when

from wellbook.functions.numbers import percent_change
from wellbook.functions.reshape import alias_columns, explode_variants
from wellbook.operators.timeline import COMPARISON_LAGS, Timeline
from wellbook.plans.analysis.modes import select_by_mode, explode_modes
from wellbook.plans.warehouse.panel import FLUID_MONTH_KEY
from wellbook.plans.warehouse.prices import (
    resolve_monthly_quotes,
    unpivot_quotes_by_fluid,
)
from wellbook.settings import MonthWindow


def kpi_metrics(
    basin_panel: DataFrame, prices: DataFrame, window: MonthWindow
) -> DataFrame:
    """Return five KPI cards per observed month and mode, each with its MoM and YoY change.

    Prices are lagged as a separate series, so base-period prices are available even for months
    with no production or before the accepted window.
    """
    quotes = unpivot_quotes_by_fluid(
        resolve_monthly_quotes(prices, window.last(window.length + 12))
    )
    lagged_prices = {
        f"{comparison}_price": Timeline("fluid").earlier("price", months)
        for comparison, months in COMPARISON_LAGS.items()
    }
    quotes = quotes.select(*FLUID_MONTH_KEY, "price", *alias_columns(lagged_prices))
    observations = basin_panel.filter(~col("is_absent"))
    priced_df = explode_modes(
        observations.join(broadcast(quotes), FLUID_MONTH_KEY, "left")
    )

    metrics = {
        "rate": select_by_mode(col("rate"), col("daily_value_usd")),
        "volume": col("shown"),
        "wells": col("producing_wells").cast("double"),
        "estimate": col("value_usd"),
        "price": col("price"),
    }
    cards = priced_df.select(
        "*",
        explode_variants(
            {"kind": kind, "metric_value": value} for kind, value in metrics.items()
        ),
    )
    changes = {}
    for comparison, months in COMPARISON_LAGS.items():
        base_value = when(col("kind") == "price", col(f"{comparison}_price")).otherwise(
            Timeline("fluid", "mode", "kind").earlier("metric_value", months)
        )
        changes[f"{comparison}_pct"] = percent_change(col("metric_value"), base_value)
    return cards.select(
        *FLUID_MONTH_KEY, "mode", "kind", "metric_value", *alias_columns(changes)
    )
