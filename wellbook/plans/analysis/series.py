"""Per-entity time series: production, coverage, peaks, yearly overlays and well activity.

These views use only observations, the months in which an entity reported. Absent months, which the
panel zero-fills, are treated as null here and can't serve as the base period of a comparison.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    get,
    least,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from wellbook.functions.calendar import month_from_index, month_index
from wellbook.functions.numbers import (
    denoised_difference,
    percent,
    percent_change,
    sort_key,
)
from wellbook.functions.reshape import by_fluid, alias_columns, explode_variants
from wellbook.operators.timeline import COMPARISON_LAGS, Timeline
from wellbook.plans.analysis.modes import METRIC_COLUMN_BY_MODE, explode_modes
from wellbook.plans.warehouse.entities import ENTITY_KEY
from wellbook.plans.warehouse.panel import (
    PANEL_KEY,
    ENTITY_TIMELINE,
    with_lagged_measures,
)
from wellbook.settings import MonthWindow, month_number

DISPLAY_MONTHS = 36
ALL_HISTORY = 0


def mask_unobserved_months(panel: DataFrame, *measure_cols: str) -> DataFrame:
    """Null out measures in absent months and drop months before an entity's first observation."""
    is_observed = ~col("is_absent")
    masked_df = panel.select(
        *PANEL_KEY,
        "is_absent",
        *[when(is_observed, col(name)).alias(name) for name in measure_cols],
        ENTITY_TIMELINE.so_far(F.min(when(is_observed, col("period")))).alias(
            "history_start"
        ),
    )
    return masked_df.filter(col("history_start").isNotNull())


def production_series(panel: DataFrame, display_window: MonthWindow) -> DataFrame:
    """Return volume and USD with MoM and YoY changes; base periods may precede the window."""
    lagged_df = with_lagged_measures(
        mask_unobserved_months(panel, "volume", "rate", "value_usd"),
        *METRIC_COLUMN_BY_MODE.values(),
    )
    variants = []
    for mode, column in METRIC_COLUMN_BY_MODE.items():
        variant = {"mode": mode, "shown": col(column)}
        for comparison in COMPARISON_LAGS:
            base_value = col(f"{comparison}_{column}")
            delta = denoised_difference(col(column), base_value)
            variant |= {
                f"{comparison}_delta": delta,
                f"{comparison}_pct": percent(delta, base_value),
            }
        variants.append(variant)
    series_df = lagged_df.filter(col("period") >= display_window.start).select(
        "*", explode_variants(variants)
    )
    change_cols = ["mom_delta", "mom_pct", "yoy_delta", "yoy_pct"]
    return series_df.select(
        *PANEL_KEY, "mode", "volume", "rate", "value_usd", "shown", *change_cols
    )


def production_kpis(panel: DataFrame) -> DataFrame:
    """Return the YTD total, YTD growth and peak month as of each observation.

    Ties for the peak go to the latest month. The peak is null once any observation has a null value.
    """
    timeline = Timeline(*ENTITY_KEY, "fluid", "mode", dense=True)
    series_df = timeline.with_year_to_date(
        explode_modes(mask_unobserved_months(panel, *METRIC_COLUMN_BY_MODE.values())),
        ytd="shown",
    )
    metric = col("shown")
    is_observed = ~col("is_absent")
    peak_candidate = when(is_observed, struct(sort_key(metric), "period", "shown"))
    has_no_nulls = timeline.so_far(count_if(is_observed & metric.isNull())) == 0
    kpis = series_df.withColumns(
        {
            "prior_ytd": timeline.earlier("ytd", 12),
            "record": when(has_no_nulls, timeline.so_far(F.max(peak_candidate))),
        }
    )
    return kpis.filter(is_observed).select(
        *PANEL_KEY,
        "mode",
        "shown",
        "ytd",
        "prior_ytd",
        percent_change(col("ytd"), col("prior_ytd")).alias("ytd_pct"),
        col("record.period").alias("record_period"),
        col("record.shown").alias("record_value"),
        "history_start",
    )


def history_coverage(
    entity_months: DataFrame,
    window: MonthWindow,
    lookbacks: Sequence[int] = (12, 24, 36, ALL_HISTORY),
) -> DataFrame:
    """Return each entity's reporting coverage for each lookback, in months up to the cutoff."""
    cutoff = month_number(window.cutoff)
    months_ago = cutoff - month_index("period")
    entity_stats = entity_months.groupBy("dimension", "entity_id").agg(
        (F.max(months_ago) + 1).alias("history"),
        *[
            (count_if(months_ago < lookback) if lookback else count("*")).alias(
                f"in_{lookback}"
            )
            for lookback in lookbacks
        ],
    )
    history_months = col("history")
    resolved_months = col("resolved_months")
    variants = explode_variants(
        {
            "requested_months": lookback,
            "resolved_months": lookback or history_months,
            "available_months": col(f"in_{lookback}").cast("int"),
        }
        for lookback in lookbacks
    )
    covered_months = least(resolved_months, history_months)
    return entity_stats.select("*", variants).select(
        "dimension",
        "entity_id",
        "requested_months",
        "resolved_months",
        month_from_index(cutoff + 1 - covered_months).alias("start_period"),
        "available_months",
        (covered_months - col("available_months")).alias("hole_months"),
        (col("available_months") < resolved_months).alias("is_partial"),
        (resolved_months <= history_months).alias("range_fits"),
    )


def year_overlay(panel: DataFrame, num_years: int = 3) -> DataFrame:
    """Pivot each entity's last observed years into columns, latest first, with a row per month."""
    series_keys = ["fluid", "dimension", "entity_id", "mode"]
    map_entry = struct(month_index("period"), "shown")
    observations = explode_modes(panel.filter(~col("is_absent")))
    histories = observations.groupBy(*series_keys).agg(
        sort_array(collect_set(F.year("period")), asc=False).alias("years"),
        map_from_entries(collect_list(map_entry)).alias("points"),
    )
    year_by_position = {
        position + 1: get("years", position) for position in range(num_years)
    }
    value_cols = {
        f"value_{position}": try_element_at("points", year * 12 + col("month") - 1)
        for position, year in year_by_position.items()
    }
    monthly_df = histories.withColumn("month", explode(sequence(lit(1), lit(12))))
    year_cols = [
        year.alias(f"year_{position}") for position, year in year_by_position.items()
    ]
    return monthly_df.select(
        *series_keys, "month", *year_cols, *alias_columns(value_cols)
    )


def activity_series(panel: DataFrame, display_window: MonthWindow) -> DataFrame:
    """Return producing wells and output per well per calendar day (bbl or m3), with changes."""
    daily_output = col("rate") * by_fluid(lambda fluid: fluid.base_per_volume)
    activity = panel.withColumns(
        {
            "wells": col("producing_wells"),
            "per_well_day": try_divide(daily_output, "producing_wells"),
        }
    )
    lagged_df = with_lagged_measures(
        mask_unobserved_months(activity, "wells", "per_well_day"),
        "wells",
        "per_well_day",
    )
    changes = {
        f"{comparison}_net_wells": col("wells") - col(f"{comparison}_wells")
        for comparison in COMPARISON_LAGS
    }
    for label, measure in (("wells", "wells"), ("per_well", "per_well_day")):
        for comparison in COMPARISON_LAGS:
            base_value = col(f"{comparison}_{measure}")
            changes[f"{comparison}_{label}_pct"] = percent_change(
                col(measure), base_value
            )
    recent_df = lagged_df.filter(col("period") >= display_window.start)
    return recent_df.select(
        *PANEL_KEY, "wells", "per_well_day", *alias_columns(changes)
    )
