"""Entry points for running snapshot audits and baseline revisions on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from wellbook.plans.audit import snapshots
from wellbook.plans.audit.parity import compare_releases
from wellbook.plans.audit.reclassifications import find_reclassified_wells
from wellbook.plans.audit.restatements import RestatementAudit
from wellbook.plans.warehouse.entities import AREA
from wellbook.plans.warehouse.facts import FACT_KEY
from wellbook.plans.warehouse.models import Models
from wellbook.session import run_in_parallel
from wellbook.settings import DEFAULTS, Settings
from wellbook.sources.tables import Tables
from wellbook.storage import files
from wellbook.storage.scratch import make_scratch_path
from wellbook.storage.table import Table


def snapshot_diff(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Diff the two snapshots by well-month and count the changes explained by corrections.

    Only oil and gas volumes are compared. Rows are keyed by year, month and classification (added,
    removed, identical or modified).
    """
    models = _models(spark, data_dir, settings)
    corrections = models.tables["reviewed_corrections"]
    return snapshots.snapshot_diff(models.prior.fact, models.fact, corrections)


def dimension_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report well-months whose company or area was restated, with the reassigned production.

    These changes affect ranks and shares but not basin totals. Rows are keyed by month and the old
    and new IDs.
    """
    models = _models(spark, data_dir, settings)
    return snapshots.dimension_transitions(models.prior.fact, models.fact)


def area_lineage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group areas linked by restated wells into families, for comparison across splits and mergers.

    Returns one row per linked area. The family ID is the smallest area ID in the family.
    """
    return snapshots.cluster_linked_areas(
        dimension_transitions(spark, data_dir, settings)
    )


def orphan_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find company and area IDs that are missing from the other snapshot's dimensions.

    Joins would drop these keys if facts and dimensions were refreshed at different times.
    """
    models = _models(spark, data_dir, settings)
    return snapshots.orphan_keys(models.fact, models.prior.fact)


def snapshot_merge(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge the current snapshot into the stored fact table and return the change log.

    If the table does not exist, it is first initialized from the prior snapshot.
    """
    models = _models(spark, data_dir, settings)
    table = Table(
        spark, out_dir or make_scratch_path(spark, "merged-fact"), key=FACT_KEY
    )
    if not table.exists:
        table.replace(
            models.prior.fact.select(*FACT_KEY, *snapshots.STORED_VALUE_COLUMNS)
        )
    return snapshots.merge_snapshot(table, models.fact)


def scope_reclassifications(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find wells reclassified into or out of scope, with the volume gained or lost.

    Rows are keyed by well, year, direction and the well's out-of-scope classification.
    Each row also counts the months already explained by a correction.
    """
    tables = Tables(spark, data_dir)
    declaration_snapshots = tables["prior_declarations"], tables["declarations"]
    return find_reclassified_wells(
        *declaration_snapshots, tables["reviewed_corrections"], settings
    )


def _models(spark: SparkSession, data_dir: str, settings: Settings) -> Models:
    """Build the models without entity names, since audits only compare IDs and measures."""
    return Models(Tables(spark, data_dir), settings, named=False)
