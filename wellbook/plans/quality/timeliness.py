"""Source freshness checks and the per-feed release gate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    lit,
)

from wellbook.functions.calendar import add_duration, month_index
from wellbook.functions.rules import (
    all_matching_labels,
    is_not_true,
    first_matching_label,
)
from wellbook.plans.warehouse.entities import MISSING_ID
from wellbook.settings import Settings, month_number


def check_source_freshness(
    declarations: DataFrame, prices: DataFrame, settings: Settings
) -> DataFrame:
    """Run :func:`check_freshness` on each raw load and each price series."""
    load_freshness = check_freshness(
        declarations, "declarations", "load_id", "_sdc_batched_at", settings
    )
    return load_freshness.union(
        check_freshness(prices, "reference_prices", "product", "retrieved_at", settings)
    )


def check_freshness(
    df: DataFrame,
    source_name: str,
    key_col: str,
    timestamp_col: str,
    settings: Settings,
) -> DataFrame:
    """Check the age of the newest and oldest row per key, so a new batch can't mask stale rows."""

    def classify_age(timestamp: Column) -> Column:
        status_conditions = {
            "pass": timestamp >= settings.now - settings.gates.load_warning_age,
            "warn": timestamp >= settings.now - settings.gates.load_max_age,
        }
        return first_matching_label(status_conditions, otherwise="fail")

    freshness_stats = df.groupBy(key_col).agg(
        count("*").alias("row_count"),
        count_if(col(timestamp_col).isNull()).alias("null_times"),
        F.max(timestamp_col).alias("newest_at"),
        F.min(timestamp_col).alias("oldest_at"),
        classify_age(F.max(timestamp_col)).alias("newest_status"),
        classify_age(F.min(timestamp_col)).alias("oldest_status"),
    )
    return freshness_stats.select(
        lit(source_name).alias("source_name"),
        coalesce(col(key_col).cast("string"), lit(MISSING_ID)).alias("source_key"),
        *freshness_stats.columns[1:],
    )


def evaluate_release_gate(manifests: DataFrame, settings: Settings) -> DataFrame:
    """Check each feed for contiguous, recent accepted months and correctly ordered timestamps."""
    now, policy = settings.now, settings.gates
    month = month_index("accepted_period")
    accepted_periods = manifests.withColumn(
        "accepted_period", explode_outer("accepted_periods")
    )
    feed_stats = accepted_periods.groupBy("feed_id").agg(
        count(month).alias("entries"),
        count_distinct(month).alias("months"),
        F.min(month).alias("first"),
        F.max(month).alias("last"),
        F.max("approved_period").alias("cutoff"),
        F.min("extracted_at").alias("oldest_extraction"),
        F.max("extracted_at").alias("newest_extraction"),
        bool_or(
            (col("extracted_at") < now - policy.extraction_warning_age)
            & (col("extracted_at") >= now - policy.extraction_max_age)
        ).alias("is_ageing"),
        F.max("loaded_at").alias("ingestion"),
        F.max("generated_at").alias("generation"),
    )
    lag_months = month_number(now) - col("last")
    ingested_at = col("ingestion")
    generated_at = col("generation")
    errors = {
        "no_periods": col("entries") == 0,
        "duplicate_periods": col("entries") > col("months"),
        "calendar_gap": col("last") - col("first") >= col("months"),
        "cutoff_differs": month_index("cutoff") != col("last"),
        "period_lag": lag_months > policy.max_lag_months,
        "extraction_age": col("oldest_extraction") < now - policy.extraction_max_age,
        "chronology": is_not_true(
            (col("newest_extraction") <= ingested_at)
            & generated_at.between(ingested_at, now)
        ),
        "generation_delayed": generated_at
        > add_duration(ingested_at, policy.max_generation_delay),
    }
    warnings = {
        "extraction_age": col("is_ageing"),
        "period_lag": (lag_months > policy.warning_lag_months)
        & (lag_months <= policy.max_lag_months),
    }
    report = feed_stats.select(
        "feed_id",
        lag_months.alias("lag_months"),
        all_matching_labels(errors).alias("errors"),
        all_matching_labels(warnings).alias("warnings"),
    )
    status_conditions = {"fail": col("errors") != "", "warn": col("warnings") != ""}
    return report.withColumn(
        "status", first_matching_label(status_conditions, otherwise="pass")
    )
