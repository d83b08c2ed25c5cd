"""Base class for streaming jobs with a file source and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wellbook.settings import Settings
from wellbook.sources.schemas import SCHEMAS
from wellbook.storage import files
from wellbook.storage.table import Table


class StreamJob(ABC):
    """Streams Parquet files from an inbox folder into tables under ``folder``.

    After a restart, Spark replays the unfinished micro-batch with the same id and rows. Writes are
    idempotent, because each table records its last committed batch id and ignores replays. A job
    therefore only has to ensure that it writes its state table last.
    """

    # The source table's name, and the column whose values increase in arrival order.
    source: str
    arrival: str

    def __init__(self, spark: SparkSession, settings: Settings, folder: str) -> None:
        self.spark = spark
        self.settings = settings
        self.folder = folder
        self._tables: dict[str, Table] = {}

    def table(self, name: str, *key: str) -> Table:
        """Return one of the job's tables, cached so that its commit manifest is only loaded once.

        The table is sorted by its key, so a batch can skip most of the state for other keys.
        """
        table = Table(self.spark, f"{self.folder}/{name}", key, order=key)
        return self._tables.setdefault(name, table)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Filter and project the stream, so that only the required data is read from the files."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one prepared micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, inbox: str, **trigger: Any) -> StreamingQuery:
        """Start or resume the stream from ``inbox``; by default it stops once it has caught up."""
        reader = self.spark.readStream.schema(SCHEMAS[self.source])
        stream_df = self.prepare(reader.parquet(inbox, recursiveFileLookup=True))
        return (
            stream_df.writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def run(self, inbox: str, **trigger: Any) -> None:
        """Like :meth:`start`, but block until the stream terminates, leaving no active query."""
        self.start(inbox, **trigger).awaitTermination()

    def backfill(self, history_df: DataFrame, num_batches: int = 3) -> DataFrame:
        """Replay a stored table through the job in arrival order and return the result.

        The rows are split into ``num_batches`` batches of roughly equal size. The stream stops
        after each batch and resumes from its checkpoint for the next, as in a scheduled run.
        Calling this again resumes an interrupted backfill.
        """
        outbox = f"{self.folder}/outbox"
        inbox = f"{self.folder}/inbox"
        if not files.exists(self.spark, outbox):
            self._cut_into_deliveries(history_df, num_batches, outbox)
        for partition_dir in (f"delivery={i}" for i in range(num_batches)):
            if files.exists(self.spark, f"{outbox}/{partition_dir}"):
                files.publish(
                    self.spark, f"{outbox}/{partition_dir}", f"{inbox}/{partition_dir}"
                )
            if files.exists(self.spark, f"{inbox}/{partition_dir}"):
                self.run(inbox)
        return self.result()

    def _cut_into_deliveries(
        self, history_df: DataFrame, num_batches: int, outbox: str
    ) -> None:
        probabilities = [i / num_batches for i in range(1, num_batches)]
        boundaries = (
            history_df.approxQuantile(self.arrival, probabilities, 0.01)
            if probabilities
            else []
        )
        staging_path = files.make_staging_path(outbox)
        if boundaries:
            batch_index = sum(
                (col(self.arrival) > boundary).cast("int") for boundary in boundaries
            )
            history_df.withColumn("delivery", batch_index).write.partitionBy(
                "delivery"
            ).parquet(staging_path)
        else:
            history_df.write.parquet(f"{staging_path}/delivery=0")
        files.publish(self.spark, staging_path, outbox)
