"""Incremental updates to the raw table from out-of-order download records."""

from dataclasses import replace
from datetime import timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from wellbook.errors import require
from wellbook.operators.joins import lookup
from wellbook.operators.skipping import near_keys
from wellbook.plans.ingest.landing import build_file_lineage, attach_lineage
from wellbook.plans.ingest.review import (
    FEED_YEAR_KEY,
    Downloads,
    get_latest_accepted_downloads,
)
from wellbook.session import run_in_parallel
from wellbook.settings import Settings
from wellbook.sources.schemas import SCHEMAS
from wellbook.storage.scratch import materialize
from wellbook.storage.table import Table
from wellbook.streaming.job import StreamJob


class FileLanding(StreamJob):
    """Lands each accepted download that is newer than the one stored for its feed and year.

    Rows are appended to ``landed``, and ``current_files`` tracks the active file per feed and year.
    Once a file's rows are fully written, a single upsert to ``current_files`` swaps in the whole
    year without rewriting any other. :meth:`compact` drops the rows of superseded files.

    Freshness is checked against the run time in the settings. A long-running stream should set
    ``live`` to use each micro-batch's timestamp instead, which Spark preserves across retries.
    """

    source = "source_files"
    arrival = "file_id"

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        folder: str,
        lines_path: str,
        live: bool = False,
    ) -> None:
        super().__init__(spark, settings, folder)
        self.lines_path = lines_path
        self.live = live

    @property
    def landed(self) -> Table:
        """Rows from the current files and from files superseded since the last compaction."""
        return self.table("landed")

    @property
    def current_files(self) -> Table:
        """The validation result of the active file for each feed and year."""
        return self.table("current_files", *FEED_YEAR_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Add ``judged_at``, the reference time for file validation."""
        run_time = current_timestamp() if self.live else lit(self.settings.now)
        return stream_df.withColumn("judged_at", run_time)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Validate the batch's files, land the newer accepted ones, then mark them as current."""
        if self.current_files.has_batch(batch_id):
            return
        downloads = self._downloads_of(batch_df)
        reviewed_df = downloads.reviewed
        new_files_df = get_latest_accepted_downloads(reviewed_df)
        if self.current_files.exists:
            stored_df = self.current_files.read(
                matching=new_files_df.select(*FEED_YEAR_KEY)
            )
            new_files_df = get_latest_accepted_downloads(
                new_files_df.unionByName(stored_df)
            ).join(stored_df, "file_id", "left_anti")
        new_files_df = materialize(new_files_df)
        landing_df = attach_lineage(
            downloads.parsed, build_file_lineage(new_files_df, downloads.settings)
        )
        rejected_df = reviewed_df.filter(col("status") != "accepted")
        run_in_parallel(
            self.spark,
            lambda: self.landed.append(landing_df, batch_id),
            lambda: self.table("rejected_files", "file_id").upsert(
                rejected_df, batch_id
            ),
        )
        self.current_files.upsert(new_files_df, batch_id)

    def result(self) -> DataFrame:
        """Return the landed rows of the current files."""
        landed_df = self.landed.read()
        current_ids_df = self.current_files.read().select("file_id")
        return lookup(landed_df, current_ids_df, ["file_id"], "left_semi").select(
            *landed_df.columns
        )

    def compact(self) -> DataFrame:
        """Rewrite ``landed`` without superseded files and return it; the stream must be stopped."""
        require(
            self.current_files.has_batch(self.landed.receipt.get("batch_id")),
            "the last batch is unfinished; resume the stream before compacting",
        )
        return self.landed.replace(self.result())

    def _downloads_of(self, batch_df: DataFrame) -> Downloads:
        """Build the batch's :class:`Downloads`, using data skipping to avoid scanning old lines.

        The lines table is re-listed for every batch, because new lines arrive with their files.
        """
        (judged_at,) = batch_df.agg(F.max("judged_at")).first()
        lines_df = self.spark.read.schema(SCHEMAS["source_lines"]).parquet(
            self.lines_path
        )
        return Downloads(
            batch_df.distinct(),
            lines_df.filter(near_keys(batch_df.select("file_id"))),
            replace(
                self.settings,
                now=(judged_at or self.settings.now).astimezone(timezone.utc),
            ),
        )
