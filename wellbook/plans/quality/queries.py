"""Entry points that run the quality gates and reconciliations on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellbook.operators.joins import prepend_literal_columns, union_by_name
from wellbook.plans.quality import anomalies, model_tests, raw_gates, timeliness
from wellbook.plans.quality.gated_run import run_gated_transform
from wellbook.plans.warehouse import facts, rollups, valuation
from wellbook.plans.warehouse.entities import AREA, BASIN, COMPANY
from wellbook.plans.warehouse.models import Models
from wellbook.session import run_in_parallel
from wellbook.settings import DEFAULTS, Settings
from wellbook.sources.tables import Tables
from wellbook.storage.scratch import materialize, make_scratch_path
from wellbook.storage.table import Table


def raw_snapshot_gate(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Profile each annual raw load, validate it against its manifest, and write the report.

    The report has one row per manifest, so an empty load also fails.
    """
    tables = Tables(spark, data_dir)
    report = raw_gates.evaluate_snapshot_gate(
        tables["declarations"], tables["load_manifests"], settings
    )
    return Table(spark, out_dir or make_scratch_path(spark, "snapshot-gate")).replace(
        report
    )


def raw_history_gate(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate each month's row count, hash, keys, volumes and timestamps, and write the report.

    The report has one row per load and month found in either the data or the manifest, so it
    locates failures more precisely than the load-level snapshot gate.
    """
    tables = Tables(spark, data_dir)
    report = raw_gates.evaluate_history_gate(
        tables["declarations"], tables["load_manifests"], settings
    )
    return Table(spark, out_dir or make_scratch_path(spark, "history-gate")).replace(
        report
    )


def loaded_lineage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that every loaded row's hash, year and timestamps match its load manifest.

    Returns one row per load. A load without a manifest fails because its rows can't be traced to a
    source file.
    """
    tables = Tables(spark, data_dir)
    return raw_gates.lineage_check(tables["declarations"], tables["load_manifests"])


def source_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check the freshness of the newest and oldest row of each raw load and price series.

    By default a source warns after five days and fails after seven.
    """
    tables = Tables(spark, data_dir)
    return timeliness.check_source_freshness(
        tables["declarations"], tables["reference_prices"], settings
    )


def release_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether each feed's accepted history is contiguous and recent enough to release.

    Reads only the manifests, and reports all errors and warnings for each feed.
    """
    return timeliness.evaluate_release_gate(
        Tables(spark, data_dir)["load_manifests"], settings
    )


def gated_transform_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the fact table for feeds that pass every gate, and report stage statuses per feed.

    The stages are raw_gate, lineage, freshness and build. When a feed fails a stage, its remaining
    stages are skipped and the other feeds continue.
    """
    tables = Tables(spark, data_dir)
    output_dir = out_dir or make_scratch_path(spark, "gated-run")
    return run_gated_transform(
        tables["declarations"], tables["load_manifests"], settings, output_dir
    )


def negative_volume_review(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every negative or invalid volume and how each load policy handles it.

    Rows are keyed by declaration and field, and include superseded and out-of-scope declarations.
    """
    return anomalies.find_invalid_volumes(
        Tables(spark, data_dir)["declarations"], settings
    )


def price_contract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the validity and provenance requirements that loaded benchmark quotes violate.

    Rows are keyed by product, month and requirement. Valid quotes produce no rows.
    """
    return anomalies.count_price_violations(
        Tables(spark, data_dir)["reference_prices"], settings
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate well-months, distinguishing replayed rows from amendments.

    A ``version_count`` of 1 means that a loader wrote the same row again; a higher count means that
    the company filed an amendment.
    """
    return anomalies.duplicate_keys(Tables(spark, data_dir)["declarations"])


def name_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find companies and areas that were declared under multiple names within a month.

    The display name is ambiguous for those months. Renames between months are allowed.
    """
    return anomalies.find_name_conflicts(Models(Tables(spark, data_dir), settings).fact)


def missing_periods(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find accepted months for which a feed has no fact rows.

    The dense panel would show these months as zero production. Each gap is reported with the
    previous and next months that have data.
    """
    tables = Tables(spark, data_dir)
    staged = facts.stage_declarations(
        tables["declarations"], settings.scope, keep=["load_id"]
    )
    fact = facts.well_month_fact(staged, settings.window)
    return anomalies.missing_periods(fact, tables["load_manifests"], settings.window)


def column_constraints(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count column constraint violations in the raw, fact and dimension tables.

    Returns one row per rule with its severity and status. Nothing is written.
    """
    tables = Tables(spark, data_dir)
    fact = Models(tables, settings).fact
    return model_tests.column_constraints(tables["declarations"], fact, settings.window)
