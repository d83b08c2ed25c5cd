"""Assess whether months after the cutoff are complete and stable enough for review.

Each month is compared with a baseline: the median of its feed's most recent accepted months, as
first observed. Later revisions of those months never change the baseline.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_first,
    broadcast,
    col,
    count,
    desc,
    explode,
    last_day,
    lit,
    median,
    struct,
    try_divide,
    when,
)

from wellbook.fluids import FLUID_NAMES
from wellbook.functions.calendar import add_duration, local_date
from wellbook.functions.rules import (
    all_matching_labels,
    all_of,
    is_not_true,
    first_matching_label,
    holds,
)
from wellbook.operators.joins import lookup, union_by_name
from wellbook.operators.ordered import (
    OrderedGroups,
    find_oversized_groups,
    top_n_per_group,
)
from wellbook.plans.ingest.price_snapshot import get_latest_pages
from wellbook.plans.monitor.observations import (
    ACCEPTED_VERDICTS,
    aggregate_month_states,
    filter_observed_months,
)
from wellbook.plans.monitor.profiles import FEED_MONTH_KEY
from wellbook.settings import Settings
from wellbook.storage.scratch import materialize

READY, OBSERVING = "ready_for_review", "observing"

_COVERAGE_METRICS = ["row_count", "scope_rows", "oil_wells", "gas_wells"]
_VOLUME_METRICS = ["oil_m3", "gas_km3"]
_METRICS = _COVERAGE_METRICS + _VOLUME_METRICS


def compute_baselines(first_observations: DataFrame, settings: Settings) -> DataFrame:
    """Compute the median metrics (``usual``) of each feed that has enough accepted months."""
    required_months = settings.readiness.baseline_months
    accepted = first_observations.filter(col("period") <= settings.window.cutoff)
    baselines = (
        top_n_per_group(accepted, ["feed_id"], [desc("period")], required_months)
        .groupBy("feed_id")
        .agg(
            count("*").alias("months"),
            struct(*[median(metric).alias(metric) for metric in _METRICS]).alias(
                "usual"
            ),
        )
    )
    return baselines.filter(col("months") == required_months).drop("months")


def assess_readiness(
    months: DataFrame,
    as_of: Column,
    settings: Settings,
    extra_reasons: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``status``, ``reasons`` and ratios to month states that have ``usual`` and ``is_priced``.

    ``as_of`` is the evaluation time. ``extra_reasons`` maps additional reason labels to conditions
    that keep a month in the observing status.
    """
    policy = settings.readiness
    observed_at = col("observed_at")
    ratios = {metric: try_divide(metric, f"usual.{metric}") for metric in _METRICS}
    has_baseline = col("usual").isNotNull()
    is_stable = (col("observations") >= policy.min_observations) & (
        observed_at >= add_duration("stable_since", policy.min_stable_time)
    )
    is_fresh = as_of.between(
        observed_at, add_duration(observed_at, policy.max_observation_age)
    )
    reasons = {
        "month_not_elapsed": local_date(as_of, settings.business_zone)
        <= last_day("period"),
        "observation_not_fresh": ~is_fresh,
        "duplicate_well_month": col("duplicate_rows") > 0,
        "insufficient_accepted_reference": ~has_baseline,
        "stability_not_established": ~is_stable,
        "missing_monthly_reference_price": is_not_true(col("is_priced")),
        **(extra_reasons or {}),
    }
    for metric in _COVERAGE_METRICS:
        reasons[f"coverage_{metric}"] = has_baseline & is_not_true(
            ratios[metric] >= policy.min_coverage
        )
    for metric in _VOLUME_METRICS:
        is_in_range = ratios[metric].between(
            policy.min_volume_ratio, policy.max_volume_ratio
        )
        reasons[f"volume_outlier_{metric}"] = has_baseline & is_not_true(is_in_range)
    assessed = months.withColumns(
        {
            "reasons": all_matching_labels(reasons),
            **{f"{name}_ratio": ratios[name] for name in _METRICS},
        }
    )
    return assessed.withColumn(
        "status", first_matching_label({READY: col("reasons") == ""}, OBSERVING)
    )


def assess_current_readiness(
    states: DataFrame,
    first_observations: DataFrame,
    valid_pages: DataFrame,
    settings: Settings,
    extra_reasons: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Assess one state per feed and month as of the run time, using the prices available by then."""
    latest_pages = get_latest_pages(
        valid_pages.filter(col("retrieved_at") <= settings.now)
    )
    quotes_by_period = latest_pages.select(
        explode("quotes.period").alias("period")
    ).groupBy("period")
    # Small enough to broadcast: one row per month, from just two pages.
    priced = broadcast(
        quotes_by_period.agg((count("*") == len(FLUID_NAMES)).alias("is_priced"))
    )
    months = states.join(
        compute_baselines(first_observations, settings), "feed_id", "left"
    )
    return assess_readiness(
        months.join(priced, "period", "left"),
        lit(settings.now),
        settings,
        extra_reasons,
    )


def period_readiness(
    verdicts: DataFrame, valid_pages: DataFrame, settings: Settings
) -> DataFrame:
    """Assess every pending month in the classified observation log as of the run time."""
    observations = _filter_first_and_pending(verdicts, settings)
    states = filter_observed_months(
        aggregate_month_states(observations.filter(_is_pending(settings)))
    )
    assessed = assess_current_readiness(
        states, observations.filter("verdict = 'first'"), valid_pages, settings
    )
    ratio_columns = [f"{metric}_ratio" for metric in _METRICS]
    return assessed.select(*FEED_MONTH_KEY, "status", "reasons", *ratio_columns)


def readiness_events(
    verdicts: DataFrame, valid_pages: DataFrame, settings: Settings
) -> DataFrame:
    """Assess pending months at each accepted observation and return one event per status change."""
    observations = _filter_first_and_pending(verdicts, settings)
    pending = observations.filter(_is_pending(settings))
    baselines = materialize(
        compute_baselines(observations.filter("verdict = 'first'"), settings)
    )
    priced = _with_price_availability(pending, valid_pages, settings)
    assessed = assess_readiness(
        lookup(priced, baselines, ["feed_id"], "left"), col("received_at"), settings
    )

    assessments = assessed.select(
        "observation_id", *FEED_MONTH_KEY, "received_at", "fingerprint", "reasons"
    )
    months = OrderedGroups(
        assessments,
        FEED_MONTH_KEY,
        ["observation_id"],
        find_oversized_groups(pending, FEED_MONTH_KEY),
    )
    is_ready = col("reasons") == ""
    readiness_state = struct("observation_id", is_ready.alias("is_ready"))
    with_previous = months.with_earlier(months.rows, previous=(F.max, readiness_state))
    return with_previous.filter(is_ready != holds(col("previous.is_ready"))).select(
        "observation_id",
        *FEED_MONTH_KEY,
        readiness_event_kind(is_ready).alias("kind"),
        col("received_at").alias("judged_at"),
        "fingerprint",
        "reasons",
    )


def readiness_event_kind(is_ready: Column) -> Column:
    """Return the event kind for a month that became ready or is no longer ready."""
    return when(is_ready, "month_ready_for_review").otherwise(
        "month_readiness_withdrawn"
    )


def _is_pending(settings: Settings) -> Column:
    return col("period") > settings.window.cutoff


def _filter_first_and_pending(verdicts: DataFrame, settings: Settings) -> DataFrame:
    """Keep each month's first observation and all accepted observations of pending months."""
    verdict = col("verdict")
    is_relevant = (verdict == "first") | (
        verdict.isin(ACCEPTED_VERDICTS) & _is_pending(settings)
    )
    return materialize(verdicts.filter(is_relevant).drop("previous"))


def _with_price_availability(
    pending: DataFrame, pages: DataFrame, settings: Settings
) -> DataFrame:
    """Add ``is_priced``: whether both products' latest pages as of ``received_at`` quote the month.

    This is an as-of join: pages and observations are unioned into one timeline, and each product's
    latest page is forward-filled.
    """
    pending_months = F.filter(
        "quotes.period", lambda period: period > settings.window.cutoff
    )
    page = struct("retrieved_at", "page_id", pending_months.alias("months")).alias(
        "page"
    )
    retrievals = pages.select(
        col("retrieved_at").alias("at"), "page_id", "product", page
    )
    combined = union_by_name([pending.withColumn("at", col("received_at")), retrievals])
    # Pages have a null observation_id, so they sort before observations with the same timestamp.
    order = ["at", asc_nulls_first("observation_id"), "page_id"]
    timeline = OrderedGroups(
        combined.withColumn("timeline", lit(0)), ["timeline"], order
    )
    latest_page_aggs = {
        name: (F.max, when(col("product") == name, col("page"))) for name in FLUID_NAMES
    }
    with_pages = timeline.with_earlier(timeline.rows, **latest_page_aggs).dropna(
        subset="observation_id"
    )
    is_priced = all_of(
        array_contains(f"{name}.months", col("period")) for name in FLUID_NAMES
    )
    return with_pages.select(*pending.columns, is_priced.alias("is_priced"))
