"""Incremental updates to the fact table and company totals from out-of-order declarations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from wellbook.functions.calendar import in_window
from wellbook.functions.numbers import zero_if_null, snap_to_zero
from wellbook.functions.reshape import alias_columns, explode_variants
from wellbook.operators.joins import union_by_name
from wellbook.plans.warehouse import facts
from wellbook.plans.warehouse.entities import fill_missing_id
from wellbook.plans.warehouse.facts import FACT_KEY
from wellbook.session import max_broadcast_rows, max_group_rows
from wellbook.sources.tables import ensure_parallelism
from wellbook.storage.scratch import materialize
from wellbook.storage.table import Table
from wellbook.streaming.job import StreamJob

_OUTPUT_COLUMNS = (
    "period row_id is_amended oil_m3 gas_km3 company_id area_id batched_at".split()
)
_STORED_COLUMNS = [*_OUTPUT_COLUMNS, "extracted_at"]
_COMPANY_MONTH_KEY = ["company_id", "period"]

# Retracting every value from a sum can leave a floating-point residue instead of zero.
_RETRACTION_TOLERANCE = 1e-6


class FactUpsert(StreamJob):
    """Maintains ``winners``: the highest-precedence declaration per well-month, for all periods."""

    source = "declarations"
    arrival = "row_id"

    @property
    def winners(self) -> Table:
        """The stored fact table, clustered by well."""
        return self.table("winners", *FACT_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Filter the stream to in-scope declarations."""
        return facts.stage_declarations(stream_df, self.settings.scope).select(
            *FACT_KEY, *_STORED_COLUMNS
        )

    def backfill(self, history_df: DataFrame, num_batches: int = 3) -> DataFrame:
        """Backfill from stored declarations, copying only the required columns to the inbox."""
        projected_df = history_df.select(
            *facts.get_required_source_fields(_STORED_COLUMNS)
        )
        return super().backfill(
            ensure_parallelism(projected_df, self.arrival), num_batches
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the declarations that are new or take precedence over the stored ones."""
        self.winners.upsert(
            self.successions(batch_df).select(*FACT_KEY, "new.*"), batch_id
        )

    def successions(self, batch_df: DataFrame) -> DataFrame:
        """Return each changed well-month with its ``new`` record and its ``old`` one, if any.

        Each stored version outranks the previous one, so a single aggregation both ranks the
        incoming declarations and finds the current stored record. Unchanged keys are dropped.
        Small batches are coalesced to one partition, so sorting them needs no sampling pass or
        second shuffle.
        """

        def pack_records(df: DataFrame, name: str) -> DataFrame:
            record = struct(
                struct(*facts.precedence_columns()).alias("rank"), *_STORED_COLUMNS
            )
            return df.select(*FACT_KEY, record.alias(name))

        stored_df = batch_df.limit(0)
        row_count = batch_df.count()
        if self.winners.exists:
            stored_df = self.winners.changes_near(batch_df.select(*FACT_KEY), row_count)
        grouped = union_by_name(
            [pack_records(batch_df, "new"), pack_records(stored_df, "old")]
        ).groupBy(*FACT_KEY)
        top_ranked_df = grouped.agg(
            F.max("new").alias("new"), F.max("old").alias("old")
        )
        if row_count <= min(max_group_rows(self.spark), max_broadcast_rows(self.spark)):
            top_ranked_df = top_ranked_df.coalesce(1)
        changes_df = top_ranked_df.filter(
            isnull("old") | (col("new.rank") > col("old.rank"))
        )
        return changes_df.withColumns(
            {n: col(n).dropFields("rank") for n in ("new", "old")}
        )

    def result(self) -> DataFrame:
        """Return the fact rows whose period is within the accepted window."""
        accepted_df = self.winners.read().filter(
            in_window(col("period"), self.settings.window)
        )
        return accepted_df.select(*FACT_KEY, *_OUTPUT_COLUMNS)


class CompanyTotals(FactUpsert):
    """Maintains ``totals`` per legal company and month, retracting superseded declarations.

    Pending months are aggregated too, so the cutoff can advance without a reload.
    """

    @property
    def totals(self) -> Table:
        """The stored totals per company and month."""
        return self.table("totals", *_COMPANY_MONTH_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add new records to the totals, retract superseded ones, then upsert the fact table."""
        if self.winners.has_batch(batch_id):
            return
        changes_df = materialize(self.successions(batch_df))
        amounts_df = self._signed_amounts(changes_df)
        if self.totals.exists:
            affected_keys_df = amounts_df.select(*_COMPANY_MONTH_KEY)
            amounts_df = amounts_df.unionByName(
                self.totals.read(matching=affected_keys_df)
            )
        sums = [
            F.sum(name).alias(name)
            for name in amounts_df.columns
            if name not in _COMPANY_MONTH_KEY
        ]
        updated_df = amounts_df.groupBy(*_COMPANY_MONTH_KEY).agg(*sums)
        self.totals.upsert(updated_df, batch_id, delete_where=col("row_count") == 0)
        self.winners.upsert(changes_df.select(*FACT_KEY, "new.*"), batch_id)

    def result(self) -> DataFrame:
        """Return the totals for months within the accepted window."""
        accepted_df = self.totals.read().filter(
            in_window(col("period"), self.settings.window)
        )
        return accepted_df.withColumns(
            {
                name: snap_to_zero(col(name), _RETRACTION_TOLERANCE)
                for name in ("oil_m3", "gas_km3")
            }
        )

    def _signed_amounts(self, changes_df: DataFrame) -> DataFrame:
        signed_facts = explode_variants(
            [{"sign": 1, "fact": col("new")}, {"sign": -1, "fact": col("old")}]
        )
        sign = col("sign").cast("bigint")
        delta_columns = {
            "company_id": fill_missing_id("fact.company_id"),
            "period": col("fact.period"),
            "row_count": sign,
            "oil_rows": when(col("fact.oil_m3") > 0, sign).otherwise(0),
            "oil_m3": sign * zero_if_null("fact.oil_m3"),
            "gas_km3": sign * zero_if_null("fact.gas_km3"),
        }
        return (
            changes_df.select(signed_facts)
            .select(*alias_columns(delta_columns))
            .dropna(subset="period")
        )
