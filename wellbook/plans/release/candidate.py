"""End-to-end pipeline from downloads and price pages to a validated, sharded release candidate.

=========  ======================================================================
prepare    validate files and pages; write ``landing/`` and ``price_snapshot/``
load       overwrite the tables in ``raw/``; check their lineage; run the gates
transform  build and test the models in ``warehouse/``
export     write ``release/`` and ``delivery/``
=========  ======================================================================

Phases can run in one Spark application or across several. Each phase writes a checkpoint of its
settings and output digest, and a later application resumes only if both still match. A resumed run
reuses the original run timestamp, and is rejected if that timestamp is too old.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wellbook.errors import require
from wellbook.operators.checks import count_by
from wellbook.operators.digests import collect_folder_digest
from wellbook.operators.joins import union_by_name
from wellbook.plans.ingest.landing import Landing, land_history, load_raw_table
from wellbook.plans.ingest.price_snapshot import (
    lineage_of,
    load_prices,
    stage_price_snapshot,
    price_snapshot,
    select_snapshot_pages,
)
from wellbook.plans.ingest.review import Downloads
from wellbook.plans.maps.area_map import AreaMap
from wellbook.plans.quality.raw_gates import evaluate_history_gate, lineage_check
from wellbook.plans.quality.timeliness import check_source_freshness
from wellbook.plans.release import provenance
from wellbook.plans.release.export import Release, export_release
from wellbook.plans.release.shards import deliver
from wellbook.plans.warehouse.build import build_warehouse
from wellbook.plans.warehouse.entities import AREA
from wellbook.session import run_in_parallel
from wellbook.settings import Settings
from wellbook.sources.geojson import read_features
from wellbook.sources.price_html import parse_price_pages
from wellbook.sources.tables import Tables
from wellbook.storage import files
from wellbook.storage.scratch import materialize
from wellbook.storage.table import Table

_log = logging.getLogger(__name__)

PHASES = ("prepare", "load", "transform", "export")
ALL_PHASES = "all"

# Output directories of each phase that are read by later phases or downstream consumers.
_PHASE_OUTPUTS = {
    "prepare": ["landing/declarations", "landing/manifest", "price_snapshot"],
    "load": ["raw/declarations", "raw/reference_prices"],
    "transform": ["warehouse/dashboard_month"],
    "export": ["delivery"],
}
# Maps each failure count included in the release to the report it comes from.
_REPORT_PATHS = {
    "failed_raw_months": "gates/raw_history",
    "stale_sources": "gates/freshness",
    "failed_model_tests": "warehouse/test_results",
}


class CandidateRun:
    """A single pipeline run with its own output directory.

    A failed gate or model test marks the candidate as failing, and aborts a ``strict`` run. If an
    accepted ``baseline`` is provided, the candidate also fails when it changes any baseline value.
    Set ``with_map`` to include a map of the release's areas.
    """

    def __init__(
        self,
        tables: Tables,
        settings: Settings,
        folder: str,
        *,
        strict: bool = False,
        baseline: DataFrame | None = None,
        with_map: bool = False,
    ) -> None:
        self.spark = tables.spark
        self.tables = tables
        self.settings = settings
        self.folder = folder
        self.strict = strict
        self.baseline = baseline
        self.with_map = with_map

    @property
    def release(self) -> Release:
        """The release that the export phase writes."""
        return Release(self.spark, f"{self.folder}/release")

    def run(self, phase: str = ALL_PHASES) -> None:
        """Run one phase or all of them, stopping at the first stage that fails."""
        if phase not in (*PHASES, ALL_PHASES):
            raise ValueError(
                f"unknown phase {phase}; choose from {', '.join(PHASES)} or {ALL_PHASES}"
            )
        phases = PHASES if phase == ALL_PHASES else (phase,)
        upstream_phases = PHASES[: PHASES.index(phases[0])]
        files.raise_if_exists(
            self.spark, self._evidence_path(phase) if upstream_phases else self.folder
        )
        if upstream_phases:
            self._resume_after(upstream_phases)
        for current_phase in phases:
            for stage in self._stages(current_phase):
                self._run_stage(current_phase, stage)
            files.write_json(
                self.spark,
                self._evidence_path(current_phase),
                self._evidence(current_phase),
            )

    def report(self) -> list[dict]:
        """Return the result of every attempted stage, in execution order."""
        folder = f"{self.folder}/report"
        filenames = [
            name
            for name in files.list_folder(self.spark, folder)
            if name.endswith(".json")
        ]
        return [files.read_json(self.spark, f"{folder}/{name}") for name in filenames]

    def land_files(self) -> dict:
        """Validate the downloads and write the accepted files to the landing zone."""
        downloads = Downloads.of(self.tables, self.settings)
        return land_history(downloads, f"{self.folder}/landing").summary()

    def snapshot_prices(self) -> dict:
        """Parse the price pages and stage a snapshot from the valid ones."""
        pages = self._table("page_review").replace(
            parse_price_pages(self.tables["price_pages"])
        )
        snapshot = price_snapshot(pages.filter(col("status") == "ok"), self.settings)
        return stage_price_snapshot(snapshot, f"{self.folder}/price_snapshot")

    def load_declarations(self) -> dict:
        """Overwrite the raw table with the rows from the landing zone."""
        table = self._table("raw/declarations")
        load_raw_table(self._table("landing/declarations").read(), table)
        return table.receipt["verified"]

    def load_quotes(self) -> dict:
        """Overwrite the price table with the staged snapshot."""
        table = self._table("raw/reference_prices")
        load_prices(self.spark, f"{self.folder}/price_snapshot", table, self.settings)
        return table.receipt["verified"]

    def check_lineage(self) -> dict:
        """Require each loaded file and price series to match its manifest row count and lineage."""
        failed_loads = lineage_check(*self._loads()).filter(col("status") == "fail")
        prices = self._table("raw/reference_prices").read()
        # A run may continue without prices, but loaded prices must match the staged snapshot.
        failed_series = lineage_of(
            prices, f"{self.folder}/price_snapshot", self.settings
        ).filter("status = 'fail' and (row_count > 0 or expected_rows is not null)")
        num_failed_loads, num_failed_series = run_in_parallel(
            self.spark, failed_loads.count, failed_series.count
        )
        require(
            num_failed_loads == 0,
            f"{num_failed_loads} loaded files differ from their manifest",
        )
        require(
            num_failed_series == 0,
            f"{num_failed_series} price series differ from their manifest",
        )
        return Landing(self.spark, f"{self.folder}/landing").summary()

    def run_gates(self) -> dict:
        """Run the raw history and source freshness gates, and write both reports."""
        declarations, manifest = self._loads()
        freshness = check_source_freshness(
            declarations, self._table("raw/reference_prices").read(), self.settings
        )
        reports = {
            "failed_raw_months": evaluate_history_gate(
                declarations, manifest, self.settings
            ),
            "stale_sources": freshness.withColumn("status", col("oldest_status")),
        }

        def write_report(name: str) -> None:
            count_failures = partial(count_by, column="status", values=["fail"])
            self._table(_REPORT_PATHS[name]).replace(
                reports[name], verify=count_failures
            )

        run_in_parallel(self.spark, *[partial(write_report, name) for name in reports])
        failure_counts = self._findings(reports)
        should_abort = self.strict and any(failure_counts.values())
        require(not should_abort, f"gates failed; see {self.folder}/gates")
        return failure_counts

    def build_models(self) -> dict:
        """Build and test the warehouse, breaking well-month ties by the highest feed ID."""
        declarations = self._table("raw/declarations").read()
        source_tables = self.tables.replacing(
            declarations=declarations.withColumn("row_id", col("feed_id")),
            reference_prices=self._table("raw/reference_prices").read(),
        )
        folder = f"{self.folder}/warehouse"
        build = build_warehouse(source_tables, self.settings, folder)
        require(
            build.accepted or not self.strict,
            f"model tests failed; see {folder}/test_results",
        )
        mart_stats = self._table("warehouse/dashboard_month").receipt["verified"]
        return {
            "mart_rows": mart_stats["row_count"],
            **self._findings(["failed_model_tests"]),
        }

    def write_release(self) -> dict:
        """Export the mart, unless a previous attempt already exported it before failing."""
        if not files.exists(self.spark, self.release.folder):
            mart = self._table("warehouse/dashboard_month").read()
            prices = self._table("raw/reference_prices").read()
            export_release(
                mart,
                prices,
                self.settings,
                self.release.folder,
                self.baseline,
                assets=self._assets(mart, prices),
                earlier_findings=self._findings(_REPORT_PATHS),
            )
        manifest = self.release.manifest
        return {
            name: manifest[name] for name in ("status", "rows", "findings", "sha256")
        }

    def write_shards(self) -> dict:
        """Split the release into shards for delivery."""
        folder = f"{self.folder}/delivery"
        if not files.exists(self.spark, folder):
            deliver(self.release, folder)
        manifest = files.read_json(self.spark, f"{folder}/manifest.json")
        return {
            key: manifest[key]
            for key in ("release_sha256", "shards", "overview_over_budget")
        }

    def _loads(self) -> list[DataFrame]:
        """Read the raw table and its manifest, treating each file as one load."""
        tables = map(self._table, ("raw/declarations", "landing/manifest"))
        return [
            table.read().withColumnRenamed("file_id", "load_id") for table in tables
        ]

    def _findings(self, report_names: Iterable[str]) -> dict[str, int]:
        return {
            name: self._table(_REPORT_PATHS[name]).receipt["verified"]["fail"]
            for name in report_names
        }

    def _assets(self, mart: DataFrame, prices: DataFrame) -> dict[str, DataFrame]:
        """Build the supporting assets: input provenance, company group rules and optional map."""
        manifest, pages, fact, groups = (
            self._table(name).read()
            for name in (
                "landing/manifest",
                "page_review",
                "warehouse/well_month_fact",
                "warehouse/company_groups",
            )
        )
        snapshot_pages = select_snapshot_pages(
            pages.filter(col("status") == "ok"), self.settings
        )
        inputs = [
            provenance.describe_landed_files(
                manifest, self.tables["source_files"], fact
            ),
            provenance.describe_price_pages(
                snapshot_pages, prices, self.settings.window
            ),
        ]
        assets = {"groups": groups}
        if self.with_map:
            layers = self.tables["map_layers"]
            cutoff = self.settings.window.cutoff
            areas = mart.filter((col("dimension") == AREA) & (col("period") == cutoff))
            area_map = AreaMap(
                areas, materialize(read_features(layers, self.settings.region))
            )
            inputs.append(provenance.describe_map_layers(layers, area_map))
            assets["map"] = area_map.geojson()
        return {**assets, "inputs": union_by_name(inputs)}

    def _stages(self, phase: str) -> list[Callable[[], dict]]:
        return {
            "prepare": [self.land_files, self.snapshot_prices],
            "load": [
                self.load_declarations,
                self.load_quotes,
                self.check_lineage,
                self.run_gates,
            ],
            "transform": [self.build_models],
            "export": [self.write_release, self.write_shards],
        }[phase]

    def _run_stage(self, phase: str, stage: Callable[[], dict]) -> None:
        sequence_number = (
            len(files.list_folder(self.spark, f"{self.folder}/report")) + 1
        )
        path = f"{self.folder}/report/{sequence_number:03d}-{stage.__name__}.json"
        entry = {"phase": phase, "stage": stage.__name__}
        _log.info("phase %s: starting %s", phase, stage.__name__)
        try:
            result = stage()
        except Exception as error:
            files.write_json(
                self.spark, path, {**entry, "status": "failed", "error": str(error)}
            )
            raise
        files.write_json(
            self.spark, path, {**entry, "status": "passed", "result": result}
        )

    def _evidence(self, phase: str) -> dict:
        output_digest = collect_folder_digest(
            self.spark, self.folder, _PHASE_OUTPUTS[phase]
        )
        return files.to_json_compatible(
            {"settings": asdict(self.settings), "outputs": output_digest}
        )

    def _resume_after(self, phases: Sequence[str]) -> None:
        """Restore the original run timestamp and validate the checkpoints of completed phases."""
        checkpoints = {}
        for phase in phases:
            path = self._evidence_path(phase)
            require(files.exists(self.spark, path), f"phase {phase} hasn't finished")
            checkpoints[phase] = files.read_json(self.spark, path)

        started_at = datetime.fromisoformat(checkpoints[phases[0]]["settings"]["now"])
        is_fresh = self.settings.now - started_at <= self.settings.gates.load_max_age
        require(is_fresh, f"the run of {started_at} is too old to continue")
        self.settings = replace(self.settings, now=started_at)
        for phase in phases:
            for key, current_value in self._evidence(phase).items():
                require(
                    checkpoints[phase][key] == current_value,
                    f"the {key} of {phase} have changed",
                )

    def _evidence_path(self, phase: str) -> str:
        return f"{self.folder}/evidence/{phase}.json"

    def _table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")
