"""Detect events that need manual review and deliver them idempotently as alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from wellbook.functions.calendar import in_window
from wellbook.functions.hashing import row_hash
from wellbook.functions.reshape import explode_variants
from wellbook.functions.rules import first_matching_label
from wellbook.operators.ordered import OrderedGroups
from wellbook.operators.skipping import near_keys
from wellbook.plans.monitor.observations import ACCEPTED_VERDICTS
from wellbook.plans.monitor.profiles import FEED_MONTH_KEY
from wellbook.settings import MonthWindow
from wellbook.storage.scratch import materialize
from wellbook.storage.table import Table

# Deduplication key: events that match on these columns are the same alert.
ALERT_KEY = [*FEED_MONTH_KEY, "kind", "before_fingerprint", "after_fingerprint"]


def explode_events(observations: DataFrame, window: MonthWindow) -> DataFrame:
    """Explode observations with a ``verdict`` into a row per triggered ``kind`` and ``reason``."""
    is_accepted_month = col("period") <= window.cutoff
    verdict = col("verdict")
    is_missing = col("row_count") == 0
    triggers = [
        ("new_month_observed", "", ~is_accepted_month & (verdict == "first")),
        ("accepted_month_revised", "", is_accepted_month & (verdict == "changed")),
        (
            "source_quality_failure",
            "accepted_month_missing",
            is_accepted_month & is_missing,
        ),
        ("source_quality_failure", "duplicate_well_month", col("duplicate_rows") > 0),
    ]
    candidates = explode_variants(
        {"kind": kind, "reason": reason, "applies": condition}
        for kind, reason, condition in triggers
    )
    events = (
        observations.filter(verdict.isin(ACCEPTED_VERDICTS))
        .select("*", candidates)
        .filter("applies")
    )
    before_revision = when(col("kind") == "accepted_month_revised", col("previous"))
    return events.withColumns(
        {
            "previous": before_revision,
            "before_fingerprint": before_revision.fingerprint,
            "after_fingerprint": col("fingerprint"),
        }
    )


def revision_events(verdicts: DataFrame, window: MonthWindow) -> DataFrame:
    """Derive events for new months, revised accepted months and quality failures from verdicts."""
    return explode_events(verdicts, window).select(
        "observation_id",
        "kind",
        "reason",
        *FEED_MONTH_KEY,
        "observed_at",
        "before_fingerprint",
        "after_fingerprint",
        (col("scope_fingerprint") != col("previous.scope_fingerprint")).alias(
            "scope_changed"
        ),
        (col("row_count") - col("previous.row_count")).alias("row_count_delta"),
    )


def deduplicate_to_alerts(
    events: DataFrame, source_id_column: str, *extra_keys: str
) -> DataFrame:
    """Deduplicate events into alerts, each with an ``event_id`` and its first source.

    The ``extra_keys`` columns are added to the deduplication key.
    """
    dedup_key = [*ALERT_KEY, *extra_keys]
    alerts = events.groupBy(*dedup_key).agg(
        F.min(struct(source_id_column, "observed_at")).alias("first")
    )
    return alerts.select(
        col(f"first.{source_id_column}").alias(f"first_{source_id_column}"),
        "kind",
        row_hash(*dedup_key).alias("event_id"),
        *FEED_MONTH_KEY,
        "before_fingerprint",
        "after_fingerprint",
        "first.observed_at",
        *extra_keys,
    )


def deliver_once(alerts: DataFrame, alert_table: Table) -> None:
    """Append alerts not already in the table, pruning the scan by their feeds and months."""
    alerts = materialize(alerts)
    if alert_table.exists:
        existing = alert_table.read().filter(near_keys(alerts.select(*FEED_MONTH_KEY)))
        alerts = alerts.join(existing, "event_id", "left_anti").select(*alerts.columns)
    alert_table.append(alerts)


def price_revisions(valid_pages: DataFrame, window: MonthWindow) -> DataFrame:
    """Return accepted months whose quote changed or disappeared between consecutive pages."""
    accepted_quotes = F.filter("quotes", lambda quote: in_window(quote.period, window))
    pages = valid_pages.select(
        "page_id", "product", "retrieved_at", accepted_quotes.alias("quotes")
    )
    page_history = OrderedGroups(pages, ["product"], ["retrieved_at", "page_id"])
    with_previous = page_history.with_earlier(
        page_history.rows, previous=(F.max, struct("retrieved_at", "page_id", "quotes"))
    )
    quotes = with_previous.withColumn("prices", map_from_entries("quotes")).select(
        "*", inline("previous.quotes")
    )
    before = col("price")
    after = try_element_at("prices", "period")
    kind_conditions = {
        "accepted_price_missing": after.isNull(),
        "accepted_price_revised": after != before,
    }
    return quotes.select(
        "page_id",
        "period",
        "product",
        col("previous.page_id").alias("previous_page_id"),
        "retrieved_at",
        first_matching_label(kind_conditions).alias("kind"),
        before.alias("price_before"),
        after.alias("price_after"),
    ).dropna(subset="kind")
