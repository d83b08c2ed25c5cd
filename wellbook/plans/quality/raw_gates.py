"""Quality gates that validate each loaded year and month against its load manifest.

Load sizes are heavily skewed, so rows are pre-aggregated before they are joined to the manifests.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, lit, when

from wellbook.fluids import FLUIDS
from wellbook.functions.calendar import month_start
from wellbook.functions.numbers import finite_or_null, is_finite, zero_if_null
from wellbook.functions.reshape import alias_columns
from wellbook.functions.rules import all_of, any_of, is_not_true, holds, pass_or_fail
from wellbook.operators.checks import find_duplicate_keys
from wellbook.operators.joins import lookup, union_by_name
from wellbook.settings import Settings
from wellbook.sources.schemas import SOURCE_KEY, in_scope

# Required manifest values: a reviewed, complete snapshot, hashed from the published bytes.
REVIEWED_COVERAGE = "reviewed_complete_snapshot"
PUBLISHED_BYTES = "official_csv_bytes"

_MONTH_KEY = ["load_id", "anio", "mes"]


def evaluate_snapshot_gate(
    declarations: DataFrame, manifests: DataFrame, settings: Settings
) -> DataFrame:
    """Profile each annual load and pass it only if it is complete, valid, reviewed and fresh.

    Negative volumes within the round-off tolerance are allowed in rows known to be out of scope.
    """
    now = settings.now
    load_stats = _profile_loads(declarations, manifests, settings)
    error_cols = "outside_year_rows null_keys invalid_periods null_load_times duplicate_rows".split()
    count_cols = ["row_count", *error_cols, "roundoff_rows", "invalid_volumes"]
    profile = (
        manifests.join(load_stats, "load_id", "left")
        .join(
            _count_duplicates_per_load(declarations, "duplicate_rows"),
            "load_id",
            "left",
        )
        .fillna(0, count_cols)
    )
    is_valid = (
        (col("row_count") > 0)
        & (col("row_count") == col("year_rows"))
        & _all_zero(*error_cols, "invalid_volumes")
        & (col("coverage_status") == REVIEWED_COVERAGE)
        & (col("hash_scope") == PUBLISHED_BYTES)
        & col("extracted_at").between(
            now - settings.gates.load_max_age, col("oldest_load")
        )
        & (col("newest_load") <= now)
    )
    status = pass_or_fail(is_valid).alias("status")
    return profile.select("load_id", *count_cols, "oldest_load", "newest_load", status)


def evaluate_history_gate(
    declarations: DataFrame, manifests: DataFrame, settings: Settings
) -> DataFrame:
    """Validate the row count, hash, keys, volumes and load timestamps for each load and month.

    A month missing from either the data or the manifest fails. A single duplicate key fails every
    month of its load.
    """
    actual = _profile_months(declarations, settings)
    metric_cols = actual.drop(*_MONTH_KEY, "_source_sha256", "row_count").columns
    source_files = manifests.select(
        "load_id", col("anio").alias("file_year"), "source_sha256"
    )
    actual = actual.join(source_files, "load_id", "left").withColumn(
        "hash_mismatches", when(is_not_true(_matches_manifest_file()), col("row_count"))
    )
    expected = (
        manifests.select("load_id", inline("month_rows"))
        .filter(col("periodo").isNotNull())
        .select(
            "load_id",
            F.year("periodo").alias("anio"),
            F.month("periodo").alias("mes"),
            col("row_count").alias("expected_rows"),
        )
    )
    sum_cols = ["row_count", "hash_mismatches", *metric_cols]
    combined = union_by_name([actual, expected])
    monthly_stats = combined.groupBy(*_MONTH_KEY).agg(
        F.sum("expected_rows").alias("expected_rows"),
        *[zero_if_null(F.sum(name)).alias(name) for name in sum_cols],
    )
    duplicates = _count_duplicates_per_load(declarations, "load_duplicates")
    error_cols = ["invalid_keys", "invalid_volumes", "invalid_times"]
    is_valid = _is_complete() & _all_zero(
        "hash_mismatches", "load_duplicates", *error_cols
    )
    report = monthly_stats.join(duplicates, "load_id", "left").fillna(
        0, ["load_duplicates"]
    )
    return report.withColumn("status", pass_or_fail(is_valid))


def lineage_check(declarations: DataFrame, manifests: DataFrame) -> DataFrame:
    """Verify each row's hash, year and timestamps against its manifest; nulls are mismatches."""
    manifest_lineage = manifests.select(
        "load_id",
        col("anio").alias("file_year"),
        "source_sha256",
        "extracted_at",
        "loaded_at",
    )
    load_time_cols = ["_sdc_batched_at", "_sdc_received_at"]
    expectations = {
        "hash_mismatches": _matches_manifest_file(),
        "retrieval_mismatches": col("_sdc_extracted_at") == col("extracted_at"),
        "chronology_mismatches": all_of(
            col(name).between(col("extracted_at"), col("loaded_at"))
            for name in load_time_cols
        ),
    }
    lineage_counts = declarations.groupBy(
        "load_id", "anio", "_source_sha256", "_sdc_extracted_at", *load_time_cols
    ).count()
    mismatch_aggs = [
        F.sum(when(is_not_true(condition), col("count"))).alias(name)
        for name, condition in expectations.items()
    ]
    load_stats = (
        lookup(lineage_counts, manifest_lineage, ["load_id"], "left")
        .groupBy("load_id")
        .agg(F.sum("count").alias("row_count"), *mismatch_aggs)
    )
    expected = manifests.select(
        "load_id", "feed_id", col("year_rows").alias("expected_rows")
    )
    report = expected.join(load_stats, "load_id", "full").fillna(
        0, ["row_count", *expectations]
    )
    return report.withColumn(
        "status", pass_or_fail(_is_complete() & _all_zero(*expectations))
    )


def _profile_loads(
    declarations: DataFrame, manifests: DataFrame, settings: Settings
) -> DataFrame:
    """Count total and invalid rows for each non-empty load that has a manifest."""
    now = settings.now
    year = col("anio")
    month = col("mes")
    is_out_of_scope = holds(
        ~in_scope(settings.scope)
        & col("formacion").isNotNull()
        & col("tipo_de_recurso").isNotNull()
    )
    volumes = [col(fluid.source_field) for fluid in FLUIDS]
    min_volume = when(is_out_of_scope, -settings.gates.negative_roundoff).otherwise(0.0)
    is_not_future = (year < now.year) | ((year == now.year) & (month <= now.month))
    count_conditions = {
        "row_count": lit(True),
        "null_keys": any_of(col(field).isNull() for field in SOURCE_KEY),
        "invalid_periods": is_not_true(month.between(1, 12) & is_not_future),
        "null_load_times": col("_sdc_batched_at").isNull(),
        "roundoff_rows": any_of(
            (volume < 0) & (volume >= min_volume) for volume in volumes
        ),
        "invalid_volumes": is_not_true(
            all_of(is_finite(v) & (v >= min_volume) for v in volumes)
        ),
    }
    yearly_stats = declarations.groupBy("load_id", year.alias("declared_year")).agg(
        *_counts(count_conditions),
        F.min("_sdc_batched_at").alias("oldest_load"),
        F.max("_sdc_batched_at").alias("newest_load"),
    )
    outside_year_rows = when(
        is_not_true(col("declared_year") == year), col("row_count")
    )
    return (
        yearly_stats.join(manifests.select("load_id", "anio"), "load_id")
        .groupBy("load_id")
        .agg(
            *[F.sum(name).alias(name) for name in count_conditions],
            F.sum(outside_year_rows).alias("outside_year_rows"),
            F.min("oldest_load").alias("oldest_load"),
            F.max("newest_load").alias("newest_load"),
        )
    )


def _profile_months(declarations: DataFrame, settings: Settings) -> DataFrame:
    """Count total and invalid rows, and sum in-scope volumes, per load, month and source hash."""
    is_in_scope = holds(in_scope(settings.scope))
    volumes = [col(fluid.source_field) for fluid in FLUIDS]
    freshness_cutoff = settings.now - settings.gates.load_max_age
    batched_at = col("_sdc_batched_at")
    error_conditions = {
        "invalid_keys": is_not_true(
            (col("idpozo") > 0)
            & col("anio").between(settings.window.start.year, settings.now.year)
            & (col("periodo") == month_start(col("anio"), col("mes")))
        ),
        "invalid_volumes": is_not_true(
            all_of(is_finite(v) & ((v >= 0) | ~is_in_scope) for v in volumes)
        ),
        "invalid_times": is_not_true(
            col("_sdc_extracted_at").between(freshness_cutoff, batched_at)
            & (batched_at <= settings.now)
        ),
    }
    metrics = {
        "outside_negatives": sum(
            count_if(~is_in_scope & (volume < 0)) for volume in volumes
        ),
        "scope_rows": count_if(is_in_scope),
        **{
            fluid.native_column: F.sum(
                when(is_in_scope, finite_or_null(col(fluid.source_field)))
            )
            for fluid in FLUIDS
        },
    }
    return declarations.groupBy(*_MONTH_KEY, "_source_sha256").agg(
        count("*").alias("row_count"),
        *_counts(error_conditions),
        *alias_columns(metrics),
    )


def _counts(conditions: Mapping[str, Column]) -> list[Column]:
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def _all_zero(*count_cols: str) -> Column:
    return all_of(col(name) == 0 for name in count_cols)


def _is_complete() -> Column:
    return col("row_count") == col("expected_rows")


def _matches_manifest_file() -> Column:
    hash_matches = col("_source_sha256") == col("source_sha256")
    return hash_matches & (col("anio") == col("file_year"))


def _count_duplicates_per_load(declarations: DataFrame, output_col: str) -> DataFrame:
    """Count duplicate well-months in a separate aggregation so that only keys are shuffled."""
    duplicates = find_duplicate_keys(declarations, ["load_id", *SOURCE_KEY])
    return duplicates.groupBy("load_id").agg(F.sum("excess_rows").alias(output_col))
