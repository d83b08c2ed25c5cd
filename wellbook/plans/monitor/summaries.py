"""Maintain one summary per feed and month, updated incrementally from new downloads.

A summary holds all the state needed to process later downloads, so it replaces the earlier ones in
the month's history. A year is recomputed from its stored profiles only when a download is not newer
than those already summarized. That includes an already summarized download, so reprocessing it
after an interrupted run is idempotent.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from wellbook.functions.numbers import zero_if_null
from wellbook.operators.joins import lookup, union_by_name
from wellbook.plans.ingest.review import DOWNLOAD_ORDER, FEED_YEAR_KEY
from wellbook.plans.monitor.observations import METRICS
from wellbook.plans.monitor.profiles import (
    FEED_MONTH_KEY,
    FINGERPRINT_COLUMNS,
    with_changes,
    add_missing_month_profiles,
)
from wellbook.storage.scratch import materialize
from wellbook.storage.table import Table

# Sort order of the stored profiles, so that a few files' profiles can be read without a full scan.
PROFILE_ORDER = [*FEED_YEAR_KEY, "file_id"]

_OBSERVATION_COLUMNS = [*DOWNLOAD_ORDER, *FINGERPRINT_COLUMNS, *METRICS]


@dataclass(frozen=True)
class SummaryUpdate:
    """The result of merging a batch of downloads into the summaries.

    Attributes:
        looks: The batch's profiles, each with the ``previous`` profile and a ``changed`` flag.
            Includes all profiles of any recomputed year.
        summaries: Every month of the affected years, with its ``first`` and ``latest`` profile,
            ``revisions``, ``stable_since`` and the number of ``observations`` since then.
    """

    looks: DataFrame
    summaries: DataFrame


def compute_summary_update(
    summaries: Table,
    profiles: Table,
    usable_downloads: DataFrame,
    new_downloads: DataFrame,
) -> SummaryUpdate:
    """Merge ``new_downloads``, a subset of ``usable_downloads``, into the summaries without saving."""
    if summaries.exists:
        profile_rows = _build_incremental_history(
            summaries, profiles, usable_downloads, new_downloads
        )
    else:
        profile_rows = profiles.read().withColumn(
            "saved", when(lit(False), _initial_summary_struct())
        )
    history = materialize(with_changes(add_missing_month_profiles(profile_rows)))
    return SummaryUpdate(
        history.filter(isnull("saved")).drop("saved"), _summarize_months(history)
    )


def _build_incremental_history(
    summaries: Table,
    profiles: Table,
    usable_downloads: DataFrame,
    new_downloads: DataFrame,
) -> DataFrame:
    """Union the profiles to process with the summaries that precede them, reshaped as profiles."""
    new_downloads = materialize(new_downloads.select(*FEED_YEAR_KEY, *DOWNLOAD_ORDER))
    earliest = new_downloads.groupBy(*FEED_YEAR_KEY).agg(
        F.min(struct(*DOWNLOAD_ORDER)).alias("earliest")
    )
    high_water_mark = struct(*[f"latest.{name}" for name in DOWNLOAD_ORDER])
    existing = summaries.read(matching=new_downloads.select(*FEED_YEAR_KEY)).join(
        earliest, FEED_YEAR_KEY
    )
    existing = materialize(
        existing.withColumn("starts_over", col("earliest") <= high_water_mark)
    )

    years_to_recompute = materialize(
        existing.filter("starts_over").select(*FEED_YEAR_KEY).distinct()
    )
    files_to_process = union_by_name(
        [
            new_downloads,
            lookup(usable_downloads, years_to_recompute, FEED_YEAR_KEY, "left_semi"),
        ]
    ).select(*PROFILE_ORDER)
    saved_state = struct("first", "revisions", "stable_since", "observations").alias(
        "saved"
    )
    summary_rows = existing.filter("not starts_over").select(
        *FEED_YEAR_KEY, "period", "latest.*", saved_state
    )
    return materialize(
        union_by_name(
            [profiles.read(matching=materialize(files_to_process)), summary_rows]
        )
    )


def _initial_summary_struct() -> Column:
    """Build the initial ``saved`` state from a month's first profile."""
    return struct(
        struct(*_OBSERVATION_COLUMNS).alias("first"),
        lit(0).cast("bigint").alias("revisions"),
        col("downloaded_at").alias("stable_since"),
        lit(1).cast("bigint").alias("observations"),
    )


def _summarize_months(history: DataFrame) -> DataFrame:
    """Aggregate each month's history, starting from the state in its first row."""
    initial_state = when(
        isnull("previous"), coalesce("saved", _initial_summary_struct())
    )
    months = history.groupBy(*FEED_YEAR_KEY, "period").agg(
        F.max(initial_state).alias("start"),
        F.max(struct(*_OBSERVATION_COLUMNS)).alias("latest"),
        count_if("changed").alias("changes"),
        F.max(when(col("changed"), col("downloaded_at"))).alias("changed_at"),
    )
    stable_since = coalesce("changed_at", "start.stable_since")
    months = materialize(months.withColumn("stable_since", stable_since))
    stable_counts = (
        lookup(history, months.select(*FEED_MONTH_KEY, "stable_since"), FEED_MONTH_KEY)
        .filter(col("downloaded_at") >= col("stable_since"))
        .groupBy(*FEED_MONTH_KEY)
        .agg(count_distinct("downloaded_at").alias("times"))
    )
    is_still_stable = col("stable_since") == col("start.stable_since")
    prior_count = zero_if_null(when(is_still_stable, col("start.observations") - 1))
    return months.join(stable_counts, FEED_MONTH_KEY).select(
        *FEED_YEAR_KEY,
        "period",
        "start.first",
        "latest",
        (col("start.revisions") + col("changes")).alias("revisions"),
        "stable_since",
        (prior_count + col("times")).alias("observations"),
    )
