"""Entry points that backfill the streaming jobs from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from wellbook.plans.ingest.landing import describe_months
from wellbook.settings import DEFAULTS, Settings
from wellbook.sources.tables import Tables
from wellbook.storage.scratch import make_scratch_path
from wellbook.streaming.declarations import CompanyTotals, FactUpsert
from wellbook.streaming.downloads import FileLanding
from wellbook.streaming.observations import AlertDelivery, ObservationState


def stream_file_landing(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Land downloads as they arrive, with each newer valid file replacing its feed and year.

    The final table matches the one ``history_landing`` writes. Returns totals per feed and month.
    """
    folder = out_dir or make_scratch_path(spark, "file-landing")
    job = FileLanding(spark, settings, folder, f"{data_dir}/source_lines.parquet")
    job.backfill(Tables(spark, data_dir)[job.source])
    monthly_df = describe_months(job.compact(), settings.scope)
    return monthly_df.select(
        "feed_id", "period", "file_id", "row_count", "oil_m3", "gas_km3"
    )


def stream_well_month_upsert(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain the well-month fact table from a stream, upserting arbitrarily late amendments.

    The result has the same rows as ``well_month_fact``, regardless of arrival order.
    """
    job = FactUpsert(
        spark, settings, out_dir or make_scratch_path(spark, "fact-upsert")
    )
    return job.backfill(Tables(spark, data_dir)[job.source])


def stream_company_month(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain monthly totals per company, retracting declarations superseded by amendments.

    An amendment can move a well to another company or month. A company-month row is deleted once
    it has no wells left.
    """
    job = CompanyTotals(
        spark, settings, out_dir or make_scratch_path(spark, "company-totals")
    )
    return job.backfill(Tables(spark, data_dir)[job.source])


def stream_observation_state(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain the observation state per feed and month across restarts.

    Returns the latest accepted observation for each feed and month, with its stability and its
    revision and rejection counts.
    """
    job = ObservationState(
        spark, settings, out_dir or make_scratch_path(spark, "observation-state")
    )
    return job.backfill(Tables(spark, data_dir)[job.source])


def stream_event_delivery(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Deliver each distinct monitor alert exactly once, across replays and restarts.

    Events are deduplicated on feed, month, kind and both fingerprints. Returns the table of
    delivered alerts.
    """
    job = AlertDelivery(spark, settings, out_dir or make_scratch_path(spark, "alerts"))
    return job.backfill(Tables(spark, data_dir)[job.source])
