"""Incremental updates to the monitor's state and alerts from the observation stream.

Batches must arrive in ``observation_id`` order. Rows within a batch may be unordered, and
duplicates may arrive at any time. Each micro-batch is classified by the batch pipeline's code,
starting from the stored state of only the feeds and months it contains, so a skewed month is still
spread across many tasks.
"""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wellbook.plans.monitor import events
from wellbook.plans.monitor.observations import (
    REJECTED_VERDICTS,
    judge,
    aggregate_month_states,
    filter_observed_months,
)
from wellbook.plans.monitor.profiles import FEED_MONTH_KEY
from wellbook.storage import files
from wellbook.storage.scratch import materialize
from wellbook.storage.table import Table
from wellbook.streaming.job import StreamJob


class ObservationState(StreamJob):
    """Maintains ``state`` per feed and month, and quarantines rejected observations."""

    source = "source_observations"
    arrival = "observation_id"

    @property
    def state(self) -> Table:
        """The latest accepted observation, stability and counters per feed and month."""
        return self.table("state", *FEED_MONTH_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Classify a batch's observations, write the resulting output, then update the state."""
        if self.state.has_batch(batch_id):
            return
        prior_state_df = None
        if self.state.exists:
            affected_keys_df = batch_df.select(
                "feed_id", col("periodo").alias("period")
            )
            prior_state_df = materialize(self.state.read(matching=affected_keys_df))
        verdicts_df = materialize(judge(batch_df, self.settings, prior_state_df))
        self.record(verdicts_df, batch_id)
        self.state.upsert(aggregate_month_states(verdicts_df, prior_state_df), batch_id)

    def record(self, verdicts_df: DataFrame, batch_id: int) -> None:
        """Append the batch's rejected observations, with their verdicts, to ``rejected``."""
        rejected_df = verdicts_df.filter(col("verdict").isin(REJECTED_VERDICTS)).select(
            "observation_id",
            *FEED_MONTH_KEY,
            "observed_at",
            "received_at",
            "fingerprint",
            "verdict",
        )
        self.table("rejected").append(rejected_df, batch_id)

    def result(self) -> DataFrame:
        """Return the state of every month that has an accepted observation."""
        return filter_observed_months(self.state.read())


class AlertDelivery(ObservationState):
    """Appends each distinct alert to ``delivered`` exactly once, even if it is raised repeatedly.

    Each batch writes its alerts to the ``raised`` folder. A second stream reads that folder and
    deduplicates on ``event_id`` using its state store, so delivered alerts never need rescanning.
    Each batch waits for this delivery stream, which therefore sees batches one at a time, in order.
    """

    _courier: StreamingQuery | None = None

    @property
    def delivered(self) -> Table:
        """The alerts delivered so far. Rows present before the first batch count as delivered."""
        return self.table("delivered")

    def record(self, verdicts_df: DataFrame, batch_id: int) -> None:
        """Deliver the batch's new alerts."""
        events_df = events.revision_events(verdicts_df, self.settings.window)
        alerts_df = events.deduplicate_to_alerts(
            events_df, "observation_id"
        ).withColumn("is_due", lit(True))
        has_first_batch = files.exists(self.spark, f"{self.folder}/raised/batch-0")
        if self.delivered.exists and not has_first_batch:
            self._hand_over(
                self.delivered.read().withColumn("is_due", lit(False)), "earlier"
            )
        self._hand_over(alerts_df, f"batch-{batch_id}")

    def run(self, inbox: str, **trigger: Any) -> None:
        """Run both streams, stopping the delivery stream when the main stream terminates."""
        try:
            super().run(inbox, **trigger)
        finally:
            if self._courier:
                self._courier.stop()

    def result(self) -> DataFrame:
        """Return the delivered alerts."""
        return self.delivered.read()

    def _hand_over(self, alerts_df: DataFrame, batch_name: str) -> None:
        """Idempotently publish alerts to the delivery stream and wait for it to process them."""
        target_path = f"{self.folder}/raised/{batch_name}"
        if not files.exists(self.spark, target_path):
            staging_path = files.make_staging_path(f"{self.folder}/{batch_name}")
            alerts_df.write.parquet(staging_path)
            files.publish(self.spark, staging_path, target_path)
        if not (self._courier and self._courier.isActive):
            self._courier = self._start_courier(alerts_df.schema)
        self._courier.processAllAvailable()

    def _start_courier(self, schema: StructType) -> StreamingQuery:
        def append_new_alerts(alerts_df: DataFrame, batch_id: int) -> None:
            # Materialize even on a replay: the state store only records ids when the batch is computed.
            new_alerts_df = materialize(alerts_df).filter("is_due").drop("is_due")
            self.delivered.append(new_alerts_df, batch_id)

        reader = self.spark.readStream.schema(schema)
        return (
            reader.parquet(f"{self.folder}/raised", recursiveFileLookup=True)
            .dropDuplicates(["event_id"])
            .writeStream.foreachBatch(append_new_alerts)
            .option("checkpointLocation", f"{self.folder}/delivery_checkpoint")
            .trigger(processingTime="200 milliseconds")
            .start()
        )
