"""Run the source monitor as a recurring batch job over repeated downloads.

The monitor folder holds the tables ``downloads`` (every file reviewed so far), ``profiles`` (their
monthly profiles), ``summaries`` (those profiles aggregated to one row per feed and month), ``state``
and ``events``, plus one report per run. A run parses only new files and merges only their profiles
into the summaries. It then reassesses every summary, since elapsed time and new prices affect all
of them. Delivered events are looked up only for months with candidate events. Every write is keyed
or deduplicated, so a run can be retried or resumed, and the state does not depend on how downloads
are batched across runs.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    forall,
    isnull,
    lit,
    split,
    struct,
    when,
)

from wellbook.fluids import FLUIDS
from wellbook.functions.calendar import in_window
from wellbook.functions.numbers import exceeds_tolerance
from wellbook.functions.rules import any_of, first_matching_label, holds
from wellbook.operators.checks import count_by
from wellbook.operators.joins import lookup, union_by_name
from wellbook.plans.ingest.review import (
    DOWNLOAD_ORDER,
    FEED_YEAR_KEY,
    Downloads,
    get_latest_accepted_downloads,
    get_latest_downloads,
)
from wellbook.plans.monitor import events, profiles, readiness
from wellbook.plans.monitor.profiles import FEED_MONTH_KEY, USABLE_STATUSES
from wellbook.plans.monitor.readiness import OBSERVING, READY
from wellbook.plans.monitor.summaries import PROFILE_ORDER, compute_summary_update
from wellbook.session import run_in_parallel
from wellbook.settings import Settings
from wellbook.storage import files
from wellbook.storage.scratch import materialize
from wellbook.storage.table import Table

ACCEPTED = "accepted"

_FILE_MONTH = ["file_id", "period"]
_OBSERVATION_STATE_COLUMNS = """
    feed_id period observed_at stable_since observations revisions row_count status reasons
""".split()
_SEED_COUNT_COLUMNS = ["scope_rows", "oil_wells", "gas_wells"]
_SEED_METRICS = ["row_count", *_SEED_COUNT_COLUMNS, "oil_m3", "gas_km3"]


class SourceMonitor:
    """Incremental source monitor that persists its state in ``folder``."""

    def __init__(self, spark: SparkSession, settings: Settings, folder: str) -> None:
        self.spark = spark
        self.settings = settings
        self.folder = folder
        self.downloads = Table(spark, f"{folder}/downloads", key=["file_id"])
        self.profiles = Table(
            spark, f"{folder}/profiles", key=_FILE_MONTH, order=PROFILE_ORDER
        )
        self.summaries = Table(
            spark, f"{folder}/summaries", key=FEED_MONTH_KEY, order=FEED_YEAR_KEY
        )
        self.state = Table(spark, f"{folder}/state", key=FEED_MONTH_KEY)
        self.events = Table(spark, f"{folder}/events", order=FEED_MONTH_KEY)

    def bootstrap(self, source_files: DataFrame, source_lines: DataFrame) -> DataFrame:
        """Initialize a monitor from the feeds whose first profiles match the data to be landed.

        Those feeds' first profiles are written to ``seed`` and the rest to ``unverified``; all are
        returned. :meth:`run` continues from the seeded feeds without parsing their files again.
        """
        files.raise_if_exists(self.spark, self.folder)
        profiled = profiles.profile_downloads(
            Downloads(source_files, source_lines, self.settings)
        )
        seeds = materialize(_verify_seeds(profiled, self.settings))
        unverified_feeds = materialize(
            seeds.filter("status != 'verified'").select("feed_id").distinct()
        )

        def write_filtered(table: Table, df: DataFrame, how: str = "left_anti") -> None:
            table.replace(
                lookup(df, unverified_feeds, ["feed_id"], how).select(*df.columns)
            )

        run_in_parallel(
            self.spark,
            lambda: write_filtered(Table(self.spark, f"{self.folder}/seed"), seeds),
            lambda: write_filtered(
                Table(self.spark, f"{self.folder}/unverified"), seeds, "left_semi"
            ),
            lambda: write_filtered(self.profiles, profiled.months),
        )
        write_filtered(
            self.downloads, profiled.review.withColumn("run", lit(self._run))
        )
        return seeds

    def run(
        self, source_files: DataFrame, source_lines: DataFrame, valid_pages: DataFrame
    ) -> DataFrame:
        """Ingest new downloads, assess every month, deliver new events and return the state."""
        self._take_in(source_files, source_lines)
        reviewed = self.downloads.read()
        is_usable = col("status").isin(USABLE_STATUSES)
        is_new = col("run") == self._run
        usable = reviewed.filter(is_usable)
        update = compute_summary_update(
            self.summaries, self.profiles, usable, usable.filter(is_new)
        )
        self.summaries.upsert(update.summaries)
        pages = materialize(valid_pages)
        states = materialize(self._judge(pages))
        # Deliver events before updating the state: they are detected against the previous state.
        file_events = self._file_events(
            update.looks, reviewed.filter(is_new & ~is_usable)
        )
        all_events = union_by_name(
            [file_events, self._turns(states), self._price_events(pages)]
        )
        events.deliver_once(
            events.deduplicate_to_alerts(all_events, "source_id", "cause", "run"),
            self.events,
        )
        current = states.select(*_OBSERVATION_STATE_COLUMNS)
        self.state.upsert(
            current.subtract(self.state.read()) if self.state.exists else current
        )
        self._write_report(states)
        return self.state.read()

    @property
    def _run(self) -> int:
        """The current run number. It increments only after a run has written its state."""
        return self.state.receipt.get("version", 0) + 1

    def _take_in(self, source_files: DataFrame, source_lines: DataFrame) -> None:
        if self.downloads.exists:
            source_files = source_files.join(
                self.downloads.read(), "file_id", "left_anti"
            )
        profiled = profiles.profile_downloads(
            Downloads(source_files, source_lines, self.settings)
        )
        # Write profiles first, so a file is marked as processed only after they are stored.
        self.profiles.upsert(profiled.months)
        self.downloads.upsert(profiled.review.withColumn("run", lit(self._run)))

    def _judge(self, valid_pages: DataFrame) -> DataFrame:
        """Assess pending months; any download or quality failure in a feed blocks all of its months."""
        is_accepted = col("period") <= self.settings.window.cutoff
        is_faulty = (col("duplicate_rows") > 0) | (
            is_accepted & (col("row_count") == 0)
        )
        has_failed = ~col("status").isin(USABLE_STATUSES)
        download = struct(*DOWNLOAD_ORDER)
        latest_downloads = get_latest_downloads(self.downloads.read())
        outages = latest_downloads.groupBy("feed_id").agg(
            bool_or(has_failed).alias("has_outage"),
            coalesce(F.max(when(has_failed, download)), F.max(download)).alias(
                "decisive"
            ),
        )
        summaries = self.summaries.read()
        states = (
            summaries.select("*", "latest.*")
            .withColumnRenamed("downloaded_at", "observed_at")
            .join(outages, "feed_id", "left")
            .withColumn(
                "has_fault", bool_or(is_faulty).over(Window.partitionBy("feed_id"))
            )
        )
        failure_reasons = {
            "source_observation_failed": col("has_outage"),
            "source_quality_failure": col("has_fault") & ~holds(col("has_outage")),
        }
        first_observations = summaries.select(*FEED_MONTH_KEY, "first.*")
        assessed = readiness.assess_current_readiness(
            states, first_observations, valid_pages, self.settings, failure_reasons
        )
        return assessed.withColumns(
            {
                "status": when(is_accepted, ACCEPTED).otherwise(col("status")),
                "reasons": when(is_accepted, "").otherwise(col("reasons")),
            }
        ).select(*_OBSERVATION_STATE_COLUMNS, "decisive", "fingerprint")

    def _file_events(
        self, observations: DataFrame, unusable_downloads: DataFrame
    ) -> DataFrame:
        """Return events for new, revised and faulty months, and for failed downloads."""
        verdicts = {"first": isnull("previous"), "changed": col("changed")}
        observations = observations.withColumn(
            "verdict", first_matching_label(verdicts, otherwise="confirmed")
        )
        failures = unusable_downloads.select(
            "feed_id",
            *DOWNLOAD_ORDER,
            lit("source_observation_failed").alias("kind"),
            col("claimed_sha256").alias("after_fingerprint"),
            concat_ws(" ", "anio", "status").alias("reason"),
        )
        file_events = union_by_name(
            [events.explode_events(observations, self.settings.window), failures]
        )
        return file_events.withColumnsRenamed(
            {"file_id": "source_id", "downloaded_at": "observed_at", "reason": "cause"}
        )

    def _turns(self, states: DataFrame) -> DataFrame:
        """Return events for months that became ready or stopped being ready since the last run.

        A transition is attributed to the feed's failed download, if any, or else its latest one. If
        only elapsed time or prices can have caused it, it is stamped with the run time. Its ``run``
        is the next state version, so a month can transition repeatedly while a resumed run emits no
        duplicate alerts.
        """
        is_ready = col("status") == READY
        transitions = states.filter(is_ready)
        if self.state.exists:
            previously_ready = self.state.read().filter(is_ready)
            observing = states.filter(col("status") == OBSERVING)
            transitions = transitions.join(
                previously_ready, FEED_MONTH_KEY, "left_anti"
            ).unionByName(observing.join(previously_ready, FEED_MONTH_KEY, "left_semi"))
        is_caused_by_download = ~forall(
            split("reasons", ","), lambda reason: reason.rlike("not_fresh|price")
        )
        download = when(is_caused_by_download, col("decisive"))
        return transitions.select(
            *FEED_MONTH_KEY,
            readiness.readiness_event_kind(is_ready).alias("kind"),
            col("fingerprint").alias("after_fingerprint"),
            col("reasons").alias("cause"),
            download.file_id.alias("source_id"),
            coalesce(download.downloaded_at, lit(self.settings.now)).alias(
                "observed_at"
            ),
            lit(self._run).alias("run"),
        )

    def _price_events(self, valid_pages: DataFrame) -> DataFrame:
        """Return events for changed or removed quotes of accepted months; these apply to all feeds."""
        price_after = coalesce(col("price_after").cast("string"), lit("none"))
        return events.price_revisions(valid_pages, self.settings.window).select(
            "period",
            "kind",
            concat_ws(" ", "product", "price_before", lit("to"), price_after).alias(
                "cause"
            ),
            col("page_id").alias("source_id"),
            col("retrieved_at").alias("observed_at"),
        )

    def _write_report(self, states: DataFrame) -> None:
        report = {
            "judged_at": self.settings.now,
            "cutoff": self.settings.window.cutoff,
            "months": count_by(states, "status", [ACCEPTED, READY, OBSERVING]),
            "new_events": self.events.folders[-1],
        }
        path = f"{self.folder}/reports/{self.state.receipt['version']:08d}.json"
        files.write_json(self.spark, path, report)


def _verify_seeds(profiled: profiles.ProfileResult, settings: Settings) -> DataFrame:
    """Compare each accepted month's first profile with that of the file that would be landed."""
    months = materialize(
        profiled.months.filter(in_window(col("period"), settings.window))
    )
    landed = get_latest_accepted_downloads(profiled.review).select(
        "feed_id", "anio", struct(*DOWNLOAD_ORDER).alias("landed")
    )
    file_metrics = months.select(
        col("file_id").alias("landed_id"),
        "period",
        struct(*_SEED_METRICS).alias("released"),
    )
    seeds = profiles.get_first_profiles(months).join(
        landed, ["feed_id", "anio"], "left"
    )
    seeds = seeds.withColumn("landed_id", col("landed.file_id"))
    seeds = seeds.join(file_metrics, ["landed_id", "period"], "left")

    # If the landed file is newer than the seed but lacks the month, treat its metrics as zero.
    released_metrics = {
        name: coalesce(f"released.{name}", lit(0)) for name in _SEED_METRICS
    }
    mismatches = [col(name) != released_metrics[name] for name in _SEED_COUNT_COLUMNS]
    for fluid in FLUIDS:
        seed_volume = fluid.to_volume(col(fluid.native_column))
        mismatches.append(
            exceeds_tolerance(
                seed_volume,
                fluid.to_volume(released_metrics[fluid.native_column]),
                1e-6,
                seed_volume,
            )
        )
    is_released = holds(struct(*DOWNLOAD_ORDER) <= col("landed"))
    failure_conditions = {"unreleased": ~is_released, "differs": any_of(mismatches)}
    return seeds.select(
        *FEED_MONTH_KEY,
        "file_id",
        col("downloaded_at").alias("stable_since"),
        *_SEED_METRICS,
        first_matching_label(failure_conditions, otherwise="verified").alias("status"),
    )
