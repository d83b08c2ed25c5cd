"""Replay the monitor's observation log.

An observation is *accepted* if it isn't future-dated and is later than the last accepted one.
Although this rule looks sequential, the last accepted observation is always the first one with the
maximum timestamp so far. Verdicts and stability can therefore be computed from running maxima and
sums, which scale to any number of observations per month. The streaming jobs use the same
functions, resuming from saved state.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from wellbook.functions.calendar import local_date
from wellbook.functions.numbers import zero_if_null
from wellbook.functions.rules import first_matching_label
from wellbook.operators.joins import lookup
from wellbook.operators.ordered import OrderedGroups, find_oversized_groups
from wellbook.plans.monitor.profiles import FEED_MONTH_KEY, FINGERPRINT_COLUMNS
from wellbook.settings import Settings

ACCEPTED_VERDICTS = ["first", "changed", "confirmed"]
REJECTED_VERDICTS = ["future", "backward", "conflict"]

METRICS = (
    "row_count scope_rows oil_wells gas_wells duplicate_rows oil_m3 gas_km3".split()
)
STATE_COLUMNS = [
    *FEED_MONTH_KEY,
    *["observed_at", "stable_since", "observations", "revisions", "rejected"],
    *FINGERPRINT_COLUMNS,
    *METRICS,
]

# Fields of a month's saved state that are needed to classify its subsequent observations.
_SAVED_STATE_FIELDS = {
    "last_observation_id": "bigint",
    "observed_at": "timestamp",
    "stable_since": "timestamp",
    "observations": "bigint",
    "fingerprint": "string",
    "scope_fingerprint": "string",
    "row_count": "bigint",
}


def judge(
    log: DataFrame, settings: Settings, state: DataFrame | None = None
) -> DataFrame:
    """Add a ``verdict`` and the month's resulting stability to each distinct observation.

    ``previous`` is the last accepted observation before it. Given the materialized ``state`` of an
    earlier part of the log, resume from that state and skip observations already processed.
    """
    rows = log.withColumnRenamed("periodo", "period")
    oversized_groups = find_oversized_groups(rows, FEED_MONTH_KEY)
    rows = rows.withColumns(
        {name: col(name).cast("double") for name in ("oil_m3", "gas_km3")}
    )
    unprocessed = _join_saved_state(rows.distinct(), state)
    month_groups = OrderedGroups(
        unprocessed, FEED_MONTH_KEY, ["observation_id"], oversized_groups
    )

    observed_at = col("observed_at")
    previous = col("previous")
    is_future = (observed_at > col("received_at")) | (
        col("period") > local_date("received_at", settings.business_zone)
    )
    sort_key = when(~is_future, _observation_sort_key("", "observation_id"))
    saved_sort_key = when(
        isnotnull("saved.observed_at"),
        _observation_sort_key("saved.", "last_observation_id"),
    )
    rows = month_groups.with_earlier(month_groups.rows, previous=(F.max, sort_key))
    rows = rows.withColumn("previous", greatest(previous, saved_sort_key))

    is_same_time = observed_at == previous.observed_at
    content_changed = col("fingerprint") != previous.fingerprint
    verdict_conditions = {
        "future": is_future,
        "first": previous.isNull(),
        "backward": observed_at < previous.observed_at,
        "conflict": is_same_time & content_changed,
        "replay": is_same_time,
        "changed": content_changed,
    }
    rows = rows.withColumn(
        "verdict", first_matching_label(verdict_conditions, otherwise="confirmed")
    )
    return _with_stability(month_groups, rows).drop("saved")


def aggregate_month_states(
    verdicts: DataFrame, state: DataFrame | None = None
) -> DataFrame:
    """Aggregate verdicts and any prior ``state`` into one row per feed and month.

    Months with no accepted observation are included, with a null ``observed_at``.
    """
    current_columns = [
        "observed_at",
        "stable_since",
        "observations",
        *FINGERPRINT_COLUMNS,
        *METRICS,
    ]
    verdict = col("verdict")
    updates = verdicts.select(
        *FEED_MONTH_KEY,
        col("observation_id").alias("last_observation_id"),
        (verdict == "changed").cast("bigint").alias("revisions"),
        verdict.isin(REJECTED_VERDICTS).cast("bigint").alias("rejected"),
        when(verdict.isin(ACCEPTED_VERDICTS), col("observed_at")).alias("observed_at"),
        *current_columns[1:],
    )
    if state is not None:
        updates = updates.unionByName(state)
    aggregated = updates.groupBy(*FEED_MONTH_KEY).agg(
        F.max("last_observation_id").alias("last_observation_id"),
        F.sum("revisions").alias("revisions"),
        F.sum("rejected").alias("rejected"),
        max_by(struct(*current_columns), "observed_at").alias("current"),
    )
    return aggregated.select(*aggregated.columns[:-1], "current.*")


def filter_observed_months(states: DataFrame) -> DataFrame:
    """Filter the output of :func:`aggregate_month_states` to months with accepted observations."""
    return states.dropna(subset="observed_at").select(*STATE_COLUMNS)


def _join_saved_state(rows: DataFrame, state: DataFrame | None) -> DataFrame:
    if state is None:
        fields = ", ".join(
            f"{name}: {data_type}" for name, data_type in _SAVED_STATE_FIELDS.items()
        )
        return rows.withColumn("saved", lit(None).cast(f"struct<{fields}>"))
    saved_state = state.select(
        *FEED_MONTH_KEY, struct(*_SAVED_STATE_FIELDS).alias("saved")
    )
    is_new = isnull("saved") | (
        col("observation_id") > col("saved.last_observation_id")
    )
    return lookup(rows, saved_state, FEED_MONTH_KEY, "left").filter(is_new)


def _observation_sort_key(prefix: str, id_column: str) -> Column:
    """Build a struct whose maximum is the latest observation, with ties broken by lowest ID."""
    return struct(
        col(f"{prefix}observed_at").alias("observed_at"),
        bitwise_not(f"{prefix}{id_column}").alias("seniority"),
        *[
            col(f"{prefix}{name}").alias(name)
            for name in (*FINGERPRINT_COLUMNS, "row_count")
        ],
    )


def _with_stability(month_groups: OrderedGroups, rows: DataFrame) -> DataFrame:
    """Add ``stable_since`` (last change time) and ``observations`` (count accepted since then)."""
    is_accepted = col("verdict").isin(ACCEPTED_VERDICTS).cast("bigint")
    with_counts = month_groups.with_earlier(
        rows, taken_before=(F.sum, is_accepted)
    ).fillna(0, ["taken_before"])
    starts_streak = col("verdict").isin("first", "changed")
    reset = when(starts_streak, struct("taken_before", "observed_at"))
    with_last_reset = month_groups.with_earlier(with_counts, last_reset=(F.max, reset))
    streak_start = coalesce(reset, "last_reset")
    count_before_streak = coalesce(
        streak_start.taken_before, -zero_if_null("saved.observations")
    )
    return with_last_reset.select(
        *rows.columns,
        coalesce(streak_start.observed_at, "saved.stable_since").alias("stable_since"),
        (col("taken_before") + is_accepted - count_before_streak).alias("observations"),
    )
