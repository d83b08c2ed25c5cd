"""Build a release candidate per feed and export it only if it passes every quality gate.

All feeds are built and validated together, in one job per step, but every key includes the feed.
This isolates each feed's files, failures and metrics from the other feeds.

==================  ====================================================================
``landing/``        the raw table and its manifest: each year's latest accepted file
``price_snapshot``  the staged prices, loaded into ``reference_prices``
``baseline``        metrics from each year's *first* accepted file, in ``baseline_files``
``fact``, ``mart``  the candidate tables
``findings``        failures by feed and gate
``verdicts``        gate results; its receipt identifies the validated tables
``release/``        a release for each passing feed, and a receipt for every feed
==================  ====================================================================
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    collect_set,
    concat_ws,
    explode,
    isnull,
    lit,
    regexp_extract,
    size,
    sort_array,
    when,
)

from wellbook.errors import require
from wellbook.functions.numbers import zero_if_null
from wellbook.functions.rules import pass_or_fail
from wellbook.operators.checks import Rule
from wellbook.operators.digests import (
    compute_file_digests,
    compute_folder_digests,
    compute_merkle_digests,
)
from wellbook.operators.joins import prepend_literal_columns, union_by_name
from wellbook.operators.ordered import top_n_per_group
from wellbook.plans.audit.baseline import accepted_baseline, reconcile_anchors
from wellbook.plans.ingest import price_snapshot
from wellbook.plans.ingest.landing import (
    build_file_lineage,
    land_history,
    attach_lineage,
)
from wellbook.plans.ingest.review import DOWNLOAD_ORDER, FEED_YEAR_KEY, Downloads
from wellbook.plans.quality import model_tests
from wellbook.plans.quality.anomalies import find_name_conflicts
from wellbook.plans.quality.publication import is_unfit_for_export, publication_errors
from wellbook.plans.quality.raw_gates import evaluate_history_gate
from wellbook.plans.quality.reconcile import unbound_prices
from wellbook.plans.quality.timeliness import check_freshness
from wellbook.plans.release.feed_releases import FeedReleases, write_feed_releases
from wellbook.plans.warehouse import facts
from wellbook.plans.warehouse.dashboard import dashboard_month
from wellbook.plans.warehouse.entities import SUB_BASIN_DIMENSIONS, COMPANY, ENTITY_KEY
from wellbook.plans.warehouse.models import Models
from wellbook.plans.warehouse.panel import PANEL_KEY
from wellbook.plans.warehouse.prices import resolve_monthly_quotes
from wellbook.session import run_in_parallel
from wellbook.settings import Settings
from wellbook.sources.price_html import get_valid_pages
from wellbook.sources.tables import Tables
from wellbook.storage import files
from wellbook.storage.scratch import materialize
from wellbook.storage.table import Table

GATES = "raw_history price_lineage freshness model_tests anchors export_rows quote_binding".split()

_FEED_KEY = ["feed_id"]
# The tables that the gate results depend on, and the staged price directory that one gate reads.
_INPUT_TABLES = """
    feeds landing/declarations landing/manifest reference_prices company_groups baseline_files
    baseline fact mart
""".split()
_PRICE_SNAPSHOT_TABLE = "price_snapshot"


class FeedAcceptance:
    """A single run of the quality gates over all feeds, with its own output directory."""

    def __init__(self, tables: Tables, settings: Settings, folder: str) -> None:
        self.spark = tables.spark
        self.tables = tables
        self.settings = settings
        self.folder = folder
        self.releases = FeedReleases(self.spark, f"{folder}/release")

    def table(self, name: str) -> Table:
        """Return one of the run's tables."""
        return Table(self.spark, f"{self.folder}/{name}")

    def build(self) -> None:
        """Write the raw and price tables, and each feed's baseline, fact and mart."""
        files.raise_if_exists(self.spark, self.folder)
        downloads = Downloads.of(self.tables, self.settings)
        accepted = downloads.reviewed.filter(col("status") == "accepted")
        baseline_files = build_file_lineage(
            top_n_per_group(accepted, FEED_YEAR_KEY, DOWNLOAD_ORDER), self.settings
        )

        def write_baseline() -> None:
            lineage = self.table("baseline_files").replace(baseline_files)
            baseline_rows = attach_lineage(downloads.parsed, lineage)
            self.table("baseline").replace(
                accepted_baseline(self._models(baseline_rows))
            )

        landing, *_ = run_in_parallel(
            self.spark,
            lambda: land_history(downloads, f"{self.folder}/landing"),
            self._load_prices,
            write_baseline,
            lambda: self.table("feeds").replace(
                downloads.files.select("feed_id").distinct()
            ),
            lambda: self.table("company_groups").replace(self.tables["company_groups"]),
        )
        raw = landing.table("declarations").read()
        fact = facts.write_fact(
            self._models(raw).fact, self.table("fact"), keep=_FEED_KEY
        )
        models = self._models(
            raw, fact, reference_prices=self.table("reference_prices").read()
        )
        self.table("mart").replace(dashboard_month(models, listed=[COMPANY]))

    def judge(self) -> None:
        """Run every gate on the stored tables, and write the failures and gate results.

        Each input table's version and digest are committed atomically with the gate results.
        """
        input_tables = {name: self.table(name) for name in _INPUT_TABLES}
        fingerprints = self._evidence(input_tables)
        input_dfs = {name: table.read() for name, table in input_tables.items()}
        findings = union_by_name(
            prepend_literal_columns(failures, gate=gate)
            for gate, failures in self._findings(input_dfs)
        )
        failure_counts = (
            self.table("findings").replace(findings).groupBy("feed_id", "gate").count()
        )
        feed_gates = _compute_input_digests(input_dfs, fingerprints).withColumn(
            "gate", explode(lit(GATES))
        )
        result_cols = {
            "failures": zero_if_null("count"),
            "status": pass_or_fail(isnull("count")),
        }
        gate_results = feed_gates.join(
            failure_counts, ["feed_id", "gate"], "left"
        ).withColumns(result_cols)
        self.table("verdicts").replace(
            gate_results.drop("count"), verify=lambda _: fingerprints
        )

    def export(self) -> DataFrame:
        """Export passing feeds, and return the gate results with the exported row counts.

        Only the validated table versions are exported. If any table has been replaced or its files
        modified since validation, nothing is exported.
        """
        files.raise_if_exists(self.spark, self.releases.folder)
        input_tables = {name: self.table(name) for name in _INPUT_TABLES}
        results_table = self.table("verdicts")
        gate_results = results_table.read()
        saved_fingerprints = results_table.receipt["verified"] or {}
        fingerprints = self._evidence(input_tables)
        changed = [
            name
            for name in fingerprints
            if fingerprints[name] != saved_fingerprints.get(name)
        ]
        require(
            not changed,
            f"the verdicts are about other inputs: {', '.join(changed)} changed",
        )

        passed_gates = sort_array(
            collect_set(when(col("status") == "pass", col("gate")))
        )
        feed_results = gate_results.groupBy("feed_id", "inputs_sha256").agg(
            array_join(passed_gates, ",").alias("passed_gates"),
            (size(passed_gates) == len(GATES)).alias("is_accepted"),
        )
        source_dfs = [
            input_tables[name].read()
            for name in ("mart", "reference_prices", "landing/manifest")
        ]
        write_feed_releases(
            materialize(feed_results), *source_dfs, self.settings, self.releases.folder
        )
        exported_rows = zero_if_null(col("production_rows") + col("entity_rows")).alias(
            "exported_rows"
        )
        row_counts = self.releases.receipts().select("feed_id", exported_rows)
        return gate_results.select("feed_id", "gate", "failures", "status").join(
            row_counts, "feed_id"
        )

    def _models(
        self, raw: DataFrame, fact: DataFrame | None = None, **overrides: DataFrame
    ) -> Models:
        # Accepted files have no duplicate well-months, so the row_id tiebreaker can be constant.
        tables = self.tables.replacing(
            declarations=raw.withColumn("row_id", lit(0)), **overrides
        )
        return Models(tables, self.settings, fact=fact, within=_FEED_KEY)

    def _load_prices(self) -> None:
        pages = get_valid_pages(
            price_snapshot.filter_fresh_pages(self.tables["price_pages"], self.settings)
        )
        snapshot_dir = f"{self.folder}/{_PRICE_SNAPSHOT_TABLE}"
        table = self.table("reference_prices")
        price_snapshot.stage_price_snapshot(
            price_snapshot.price_snapshot(pages, self.settings), snapshot_dir
        )
        price_snapshot.load_prices(self.spark, snapshot_dir, table, self.settings)

    def _evidence(self, input_tables: Mapping[str, Table]) -> dict[str, dict]:
        """Return each table's version and file digest, hashing all files in a single pass."""
        part_paths = [
            f"{name}/{part}"
            for name in input_tables
            for part in input_tables[name].receipt["parts"]
        ]
        table_name = regexp_extract(
            "path", f"^({'|'.join([*input_tables, _PRICE_SNAPSHOT_TABLE])})/", 1
        )
        file_digests = compute_file_digests(
            self.spark, self.folder, [*part_paths, _PRICE_SNAPSHOT_TABLE]
        )
        file_digests = materialize(file_digests.withColumn("table", table_name))
        table_digests = dict(
            compute_folder_digests(file_digests, ["table"]).drop("byte_count").collect()
        )
        versions = {
            name: input_tables[name].receipt["version"] for name in input_tables
        } | {_PRICE_SNAPSHOT_TABLE: None}
        return {
            name: {"version": versions[name], "sha256": table_digests.get(name)}
            for name in versions
        }

    def _findings(
        self, input_dfs: Mapping[str, DataFrame]
    ) -> list[tuple[str, DataFrame]]:
        """Return ``(gate, failures)`` pairs; failures have ``feed_id`` and ``subject`` columns."""
        table_names = (
            "feeds landing/declarations reference_prices fact mart baseline".split()
        )
        feeds, raw, prices, fact, mart, baseline = (
            input_dfs[name] for name in table_names
        )
        anchor_failures = reconcile_anchors(baseline, mart, _FEED_KEY).filter(
            "blocks_export"
        )
        price_mismatches = unbound_prices(
            mart, resolve_monthly_quotes(prices, self.settings.window)
        )
        return [
            (
                "raw_history",
                self._faulty_years(feeds, raw, input_dfs["landing/manifest"]),
            ),
            *self._source_findings(feeds, raw, prices),
            *[
                ("model_tests", violations)
                for violations in self._broken_rules(feeds, raw, fact)
            ],
            (
                "model_tests",
                _select_failure_subjects(
                    find_name_conflicts(fact, _FEED_KEY), *ENTITY_KEY, "period"
                ),
            ),
            (
                "model_tests",
                _select_failure_subjects(
                    publication_errors(mart, _FEED_KEY), *PANEL_KEY, "error"
                ),
            ),
            (
                "anchors",
                _select_failure_subjects(anchor_failures, *PANEL_KEY, "status"),
            ),
            (
                "export_rows",
                _select_failure_subjects(
                    mart.filter(is_unfit_for_export()), *PANEL_KEY
                ),
            ),
            ("quote_binding", _select_failure_subjects(price_mismatches, *PANEL_KEY)),
        ]

    def _faulty_years(
        self, feeds: DataFrame, raw: DataFrame, landing_manifest: DataFrame
    ) -> DataFrame:
        """Find feed-years that have no landed file passing the raw history gate for every month."""
        declarations, manifest = (
            df.withColumnRenamed("file_id", "load_id") for df in (raw, landing_manifest)
        )
        failed_months = evaluate_history_gate(
            declarations, manifest, self.settings
        ).filter(col("status") == "fail")
        valid_loads = manifest.join(
            failed_months.select("load_id"), "load_id", "left_anti"
        )
        years = list(
            range(self.settings.window.start.year, self.settings.window.cutoff.year + 1)
        )
        expected_years = feeds.withColumn("anio", explode(lit(years)))
        return _select_failure_subjects(
            expected_years.join(valid_loads, FEED_YEAR_KEY, "left_anti"), "anio"
        )

    def _source_findings(
        self, feeds: DataFrame, raw: DataFrame, prices: DataFrame
    ) -> list[tuple[str, DataFrame]]:
        """Check source freshness and price lineage. A price failure applies to every feed."""
        is_fresh = col("newest_status") == "pass"
        fresh_feeds = check_freshness(
            raw, "raw", "feed_id", "_sdc_batched_at", self.settings
        ).filter(is_fresh)
        stale_feeds = feeds.join(
            fresh_feeds, col("feed_id") == col("source_key").cast("long"), "left_anti"
        )
        price_freshness = check_freshness(
            prices, "prices", "product", "retrieved_at", self.settings
        )
        has_stale_prices = lit(price_freshness.filter(is_fresh).isEmpty())
        lineage = price_snapshot.lineage_of(
            prices, f"{self.folder}/{_PRICE_SNAPSHOT_TABLE}", self.settings
        )
        failed_products = [
            row.product for row in lineage.filter(col("status") == "fail").collect()
        ]
        lineage_failures = feeds.withColumn(
            "product", explode(lit(failed_products).cast("array<string>"))
        )
        return [
            ("price_lineage", _select_failure_subjects(lineage_failures, "product")),
            ("freshness", _select_failure_subjects(stale_feeds, lit("raw"))),
            (
                "freshness",
                _select_failure_subjects(feeds.filter(has_stale_prices), lit("prices")),
            ),
        ]

    def _broken_rules(
        self, feeds: DataFrame, raw: DataFrame, fact: DataFrame
    ) -> list[DataFrame]:
        latest_periods = fact.groupBy("feed_id").agg(F.max("period").alias("period"))
        suites = [
            (raw, model_tests.raw_rules()),
            (fact, model_tests.fact_rules()),
            (
                feeds.join(latest_periods, _FEED_KEY, "left"),
                model_tests.headline_rules(self.settings.window),
            ),
        ]
        for dimension in SUB_BASIN_DIMENSIONS:
            name_agg = F.max(f"{dimension}_name").alias(f"{dimension}_name")
            dimension_df = fact.groupBy("feed_id", f"{dimension}_id").agg(name_agg)
            suites.append((dimension_df, model_tests.dimension_rules(dimension)))
        return [_list_violations_per_feed(df, rules) for df, rules in suites]


def _compute_input_digests(
    input_dfs: Mapping[str, DataFrame], fingerprints: Mapping[str, dict]
) -> DataFrame:
    """Hash each feed's candidate and baseline files with the shared prices and company groups."""
    shared_digests = " ".join(
        fingerprints[name]["sha256"] for name in ("reference_prices", "company_groups")
    )
    inputs = union_by_name(
        [
            prepend_literal_columns(input_dfs["landing/manifest"], role="candidate"),
            prepend_literal_columns(input_dfs["baseline_files"], role="baseline"),
            prepend_literal_columns(
                input_dfs["feeds"], role="shared", source_sha256=shared_digests
            ),
        ]
    )
    digests = compute_merkle_digests(
        inputs, _FEED_KEY, concat_ws(" ", "role", "anio", "source_sha256")
    )
    return digests.withColumnRenamed("sha256", "inputs_sha256")


def _list_violations_per_feed(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    failed_rules = array_compact(
        array([when(rule.failures > 0, rule.name) for rule in rules])
    )
    violations = df.groupBy("feed_id").agg(failed_rules.alias("broken"))
    return violations.select("feed_id", explode("broken").alias("subject"))


def _select_failure_subjects(df: DataFrame, *subject_cols: Column | str) -> DataFrame:
    return df.select("feed_id", concat_ws(" ", *subject_cols).alias("subject"))
