"""CSV exports of the time series.

Exports include units in the headers, report gas in unscaled cubic metres, and leave nulls empty.
Gas values in USD depend on an assumed heat content, so gas files record that assumption. Every
function returns the rows read back from the files, with the original unit-free column names.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, broadcast, col, lit, when

from wellbook.fluids import FLUIDS, GAS, Fluid
from wellbook.functions.reshape import by_fluid, alias_columns
from wellbook.operators.joins import union_by_name
from wellbook.operators.timeline import COMPARISON_LAGS
from wellbook.plans.analysis import rankings, series
from wellbook.plans.analysis.modes import METRIC_COLUMN_BY_MODE, VALUE, select_by_mode
from wellbook.plans.warehouse.models import Models
from wellbook.plans.warehouse.panel import FLUID_MONTH_KEY, PANEL_KEY
from wellbook.session import run_in_parallel
from wellbook.settings import MonthWindow
from wellbook.sources.formats import write_csv
from wellbook.storage.scratch import materialize

GAS_SCENARIO = {
    "benchmark": GAS.benchmark,
    "energy_basis": GAS.energy_basis,
    "mmbtu_per_m3": GAS.priced_per_base,
}


def export_activity(activity: DataFrame, out_dir: str) -> DataFrame:
    """Write the output of ``activity_series`` as one CSV export per fluid."""
    export_df = materialize(activity)

    def export(fluid: Fluid) -> DataFrame:
        headers = {"per_well_day": f"{fluid.base_unit}_per_well_day"}
        return _export_csv(export_df, out_dir, {"fluid": fluid.name}, headers)

    written_dfs = run_in_parallel(
        export_df.sparkSession, *[partial(export, fluid) for fluid in FLUIDS]
    )
    return union_by_name(written_dfs).select(*export_df.columns)


def export_production(
    basin_models: Models, display_window: MonthWindow, out_dir: str
) -> DataFrame:
    """Write the basin's production series as one file per fluid and mode, sorted by month."""
    output_cols = {
        "volume": _to_base_units("volume"),
        "daily_rate": _to_base_units("rate"),
        "price": col("price_usd"),
        "value_usd": col("value_usd"),
        "metric_unit": select_by_mode(
            by_fluid(lambda fluid: fluid.base_unit), lit("USD_estimated")
        ),
    }
    for comparison, months in COMPARISON_LAGS.items():
        output_cols[f"{comparison}_base_period"] = add_months("period", -months)
        output_cols[f"{comparison}_delta"] = _metric_in_base_units(
            f"{comparison}_delta"
        )
        output_cols[f"{comparison}_pct"] = col(f"{comparison}_pct")
    uses_gas_scenario = (col("fluid") == GAS.name) & col("value_usd").isNotNull()
    output_cols |= {
        name: when(uses_gas_scenario, value) for name, value in GAS_SCENARIO.items()
    }
    series_df = series.production_series(basin_models.panel, display_window)
    priced_df = series_df.join(
        broadcast(basin_models.price_context), FLUID_MONTH_KEY, "left"
    )
    export_df = materialize(
        priced_df.select("fluid", "mode", "period", *alias_columns(output_cols))
    )
    # A single partition is safe: there are four rows per displayed month regardless of basin size.
    sorted_df = export_df.coalesce(1).sortWithinPartitions("period")

    def export(fluid: Fluid, mode: str) -> DataFrame:
        headers = {
            "volume": f"volume_{fluid.base_unit}",
            "daily_rate": f"daily_rate_{fluid.base_unit}",
            "price": f"price_usd_per_{fluid.price_unit.lower()}",
            **{
                f"{name}_delta": f"{name}_delta_{_unit_label(fluid, mode)}"
                for name in COMPARISON_LAGS
            },
        }
        output_df = sorted_df if fluid is GAS else sorted_df.drop(*GAS_SCENARIO)
        return _export_csv(
            output_df, out_dir, {"fluid": fluid.name, "mode": mode}, headers
        )

    export_tasks = [
        partial(export, fluid, mode)
        for fluid in FLUIDS
        for mode in METRIC_COLUMN_BY_MODE
    ]
    return union_by_name(run_in_parallel(export_df.sparkSession, *export_tasks)).select(
        *export_df.columns
    )


def export_entity_history(
    models: Models, display_window: MonthWindow, out_dir: str
) -> DataFrame:
    """Write every entity's history per fluid, mode and dimension, aligned to the basin's months."""
    basin_start = models.cells.agg(F.min("period")).first()[0] or display_window.start
    in_window = col("period") >= max(display_window.start, basin_start)
    history = materialize(rankings.build_comparison_panel(models).filter(in_window))
    output_cols = {
        "entity_name": col("entity_name"),
        "shown_unit": select_by_mode(
            by_fluid(lambda fluid: fluid.base_unit), lit("usd")
        ),
        "volume": _to_base_units("volume"),
        "shown": _metric_in_base_units("shown"),
        "share_pct": col("share_pct"),
        "wells": col("producing_wells"),
        "base_period": col("base_period"),
        "base": _metric_in_base_units("base"),
        "delta": _metric_in_base_units("delta"),
        "pct": col("pct"),
    }
    changes_df = rankings.compute_period_changes(history, comparisons=["yoy"])
    export_df = changes_df.select(*PANEL_KEY, "mode", *alias_columns(output_cols))

    def export(fluid: Fluid, mode: str) -> DataFrame:
        headers = {
            name: f"{name}_{_unit_label(fluid, mode)}"
            for name in ("shown", "base", "delta")
        }
        headers["volume"] = f"volume_{fluid.base_unit}"
        output_df = (
            export_df.select("*", *alias_columns(GAS_SCENARIO))
            if (fluid, mode) == (GAS, VALUE)
            else export_df
        )
        return _export_csv(
            output_df,
            out_dir,
            {"fluid": fluid.name, "mode": mode},
            headers,
            ["dimension"],
        )

    export_tasks = [
        partial(export, fluid, mode)
        for fluid in FLUIDS
        for mode in METRIC_COLUMN_BY_MODE
    ]
    return union_by_name(run_in_parallel(export_df.sparkSession, *export_tasks)).select(
        *export_df.columns
    )


def _export_csv(
    df: DataFrame,
    out_dir: str,
    filters: Mapping[str, str],
    headers: Mapping[str, str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write the filtered rows, renamed per ``headers``, to a subdirectory named by filter values."""
    for column, value in filters.items():
        df = df.filter(col(column) == value).drop(column)
    path = f"{out_dir}/{'-'.join(filters.values())}"
    written_df = write_csv(df.withColumnsRenamed(dict(headers)), path, partition_by)
    return written_df.toDF(*df.columns).select("*", *alias_columns(filters))


def _unit_label(fluid: Fluid, mode: str) -> str:
    return "usd" if mode == VALUE else fluid.base_unit


def _to_base_units(volume_col: str) -> Column:
    return col(volume_col) * by_fluid(lambda fluid: fluid.base_per_volume)


def _metric_in_base_units(metric_col: str) -> Column:
    return select_by_mode(_to_base_units(metric_col), col(metric_col))
