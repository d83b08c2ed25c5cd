"""Entry points for the monitoring jobs, which read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from wellbook.plans.ingest.review import Downloads
from wellbook.plans.monitor import events, observations, profiles, readiness
from wellbook.plans.monitor.profiles import (
    FEED_MONTH_KEY,
    FINGERPRINT_COLUMNS,
    PROFILE_METRICS,
)
from wellbook.plans.monitor.run import SourceMonitor
from wellbook.settings import DEFAULTS, Settings
from wellbook.sources.price_html import get_valid_pages
from wellbook.sources.tables import Tables
from wellbook.storage.scratch import materialize, make_scratch_path


def source_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each month of every usable download: rows, volumes, wells and anomalies.

    Rows are keyed by file and month. A month present in an earlier download but missing from this
    one gets a zero-filled row.
    """
    downloads = Downloads.of(Tables(spark, data_dir), settings)
    present_months = materialize(
        profiles.profile_downloads(downloads, fingerprints=False).months
    )
    months = profiles.add_missing_month_profiles(present_months)
    return months.select(
        "file_id", "period", "feed_id", "downloaded_at", *PROFILE_METRICS
    )


def period_fingerprints(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fingerprint each downloaded month to detect revisions even when totals are unchanged.

    Fingerprints ignore record order and formatting, but reflect content changes such as moving a
    well to another company. Rows are keyed by file and month.
    """
    downloads = Downloads.of(Tables(spark, data_dir), settings)
    present_months = materialize(profiles.profile_downloads(downloads).months)
    months = profiles.with_changes(profiles.add_missing_month_profiles(present_months))
    return months.select(
        "file_id", "period", "feed_id", *FINGERPRINT_COLUMNS, "changed", "scope_changed"
    )


def source_monitor_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Update the monitor with new downloads and report which months are ready.

    Returns the state per feed and month. Pass the same ``out_dir`` on every run so that only new
    downloads are parsed and no alert is raised twice.
    """
    tables = Tables(spark, data_dir)
    monitor = SourceMonitor(
        spark, settings, out_dir or make_scratch_path(spark, "monitor")
    )
    pages = get_valid_pages(tables["price_pages"])
    return monitor.run(tables["source_files"], tables["source_lines"], pages)


def monitor_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Update the monitor with new downloads and return all alerts raised so far.

    Rows are keyed by ``event_id`` and include the ``cause`` and the file or page where it first
    appeared. Failed-download alerts have no month, and price-revision alerts have no feed.
    """
    monitor_dir = out_dir or make_scratch_path(spark, "monitor")
    source_monitor_run(spark, data_dir, settings, monitor_dir)
    return SourceMonitor(spark, settings, monitor_dir).events.read()


def monitor_bootstrap(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Seed a monitor with baseline profiles of the accepted months, verified against the history.

    Each feed-month is 'verified', 'differs' or 'unreleased'. Only fully verified feeds are
    seeded in ``out_dir``, which must be new.
    """
    tables = Tables(spark, data_dir)
    monitor = SourceMonitor(
        spark, settings, out_dir or make_scratch_path(spark, "monitor")
    )
    return monitor.bootstrap(tables["source_files"], tables["source_lines"])


def observation_verdicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each logged observation and track how long its month has been stable.

    An observation is accepted if it is 'first', 'changed' or 'confirmed'. A 'replay' is ignored,
    and 'future', 'backward' and 'conflict' are rejected.
    """
    verdicts = observations.judge(
        Tables(spark, data_dir)["source_observations"], settings
    )
    stability_columns = ["verdict", "stable_since", "observations"]
    return verdicts.select(
        "observation_id", *FEED_MONTH_KEY, "observed_at", *stability_columns
    )


def revision_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive new months, revisions of accepted months and quality failures from the log.

    Returns one row per accepted observation and event. A quality failure is reported on every
    such observation until it is resolved.
    """
    verdicts = observations.judge(
        Tables(spark, data_dir)["source_observations"], settings
    )
    return events.revision_events(verdicts, settings.window)


def period_readiness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Determine which pending months are complete and stable enough for review, with reasons.

    Returns one row per feed and month after the cutoff. Readiness is advisory and doesn't accept
    the month.
    """
    tables = Tables(spark, data_dir)
    verdicts = observations.judge(tables["source_observations"], settings)
    return readiness.period_readiness(
        verdicts, get_valid_pages(tables["price_pages"]), settings
    )


def readiness_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track when each pending month became ready for review or stopped being ready.

    Readiness is evaluated as of each observation, using only the data available at that time.
    Returns one row per status transition.
    """
    tables = Tables(spark, data_dir)
    verdicts = observations.judge(tables["source_observations"], settings)
    return readiness.readiness_events(
        verdicts, get_valid_pages(tables["price_pages"]), settings
    )


def price_revisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect quotes for accepted months that changed or disappeared between price pages.

    Either would change USD figures that were already released. Rows are keyed by the later page and
    the month.
    """
    pages = get_valid_pages(Tables(spark, data_dir)["price_pages"])
    return events.price_revisions(pages, settings.window)
