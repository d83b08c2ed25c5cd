"""Entry points that run the release jobs on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellbook.errors import require
from wellbook.plans.release.acceptance import FeedAcceptance
from wellbook.plans.release.candidate import CandidateRun
from wellbook.plans.release.provenance import INPUT_COLUMNS
from wellbook.plans.warehouse.entities import COMPANY
from wellbook.plans.warehouse.models import Models
from wellbook.settings import DEFAULTS, Settings
from wellbook.sources.formats import write_json_lines
from wellbook.sources.tables import Tables
from wellbook.storage import files
from wellbook.storage.scratch import make_scratch_path

_RELEASE_COLUMNS = """
    section position fluid period dimension entity_id entity_name volume_rank rule_version
    legal_companies volume rate producing_wells value_usd daily_value_usd ytd_value_usd price_usd
    valuation_method
""".split()
_CANDIDATE_COLUMNS = """
    fluid dimension entity_id period entity_name volume rate reported_rows producing_wells
    volume_rank value_usd ytd_value_usd mom_rate_pct yoy_rate_pct
""".split()


def candidate_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Run every phase from downloads to sharded release, and return the release's key metrics.

    ``out_dir`` must be new. Rejected files and pages are excluded, and USD metrics are null when
    prices are missing. Failed quality gates and model tests mark the release as failing. To abort
    on those failures, or to run the phases separately, use :class:`CandidateRun`.
    """
    run = CandidateRun(
        Tables(spark, data_dir), settings, out_dir or make_scratch_path(spark, "run")
    )
    run.run()
    return run.release.as_panel().select(*_CANDIDATE_COLUMNS)


def release_acceptance(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Run every acceptance gate on each feed's candidate, and export only the feeds that pass.

    Rows are keyed by feed and gate. One gate compares the candidate with a baseline built from the
    feed's first accepted files, so a feed that restated its history isn't released unnoticed.
    """
    return _run_acceptance_gates(Tables(spark, data_dir), settings, out_dir).export()


def release_receipts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a self-contained release for each accepted feed, and return every feed's receipt.

    A receipt lists the gates passed and the candidate's source files. For a released feed it also
    has row and quote counts, and digests that can be recomputed from the stored files.
    """
    acceptance = _run_acceptance_gates(Tables(spark, data_dir), settings, out_dir)
    acceptance.export()
    return acceptance.releases.receipts().drop("inputs_sha256")


def _run_acceptance_gates(
    tables: Tables, settings: Settings, folder: str | None
) -> FeedAcceptance:
    acceptance = FeedAcceptance(
        tables, settings, folder or make_scratch_path(tables.spark, "feeds")
    )
    acceptance.build()
    acceptance.judge()
    return acceptance
