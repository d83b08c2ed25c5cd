"""Build the fact table from only the feeds that pass every quality gate."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, greatest, lit, when

from wellbook.functions.numbers import zero_if_null
from wellbook.functions.reshape import explode_variants
from wellbook.functions.rules import is_not_true, first_matching_label
from wellbook.operators.joins import lookup, union_by_name
from wellbook.plans.quality import raw_gates
from wellbook.plans.quality.anomalies import find_name_conflicts
from wellbook.plans.quality.timeliness import check_freshness
from wellbook.plans.warehouse import facts
from wellbook.session import run_in_parallel
from wellbook.settings import Settings
from wellbook.storage.scratch import materialize
from wellbook.storage.table import Table

GATES = ("raw_gate", "lineage", "freshness")
STAGES = (*GATES, "build")


def run_gated_transform(
    declarations: DataFrame, manifests: DataFrame, settings: Settings, folder: str
) -> DataFrame:
    """Write the gate reports and the fact table of passing feeds; write and return the run report.

    All feeds go through each stage together, but a feed's rows and failures never affect another
    feed. Reports are always recomputed from the current input, and the run reads only the versions
    it wrote, so stale reports left in ``folder`` by an earlier run can't make a gate pass.
    """
    spark = declarations.sparkSession

    def get_table(name: str) -> Table:
        return Table(spark, f"{folder}/{name}")

    def write_report(stage: str, df: DataFrame) -> DataFrame:
        return get_table(f"reports/{stage}").replace(df)

    gate_results = (
        raw_gates.evaluate_history_gate(declarations, manifests, settings),
        raw_gates.lineage_check(declarations, manifests),
        check_freshness(
            declarations, "declarations", "load_id", "_sdc_batched_at", settings
        ),
    )
    reports = run_in_parallel(
        spark, *[partial(write_report, *gate) for gate in zip(GATES, gate_results)]
    )
    failure_counts = materialize(_count_gate_failures(manifests, *reports))

    passing_manifests = lookup(
        manifests,
        failure_counts.filter(greatest(*GATES) == 0),
        ["feed_id"],
        "left_semi",
    )
    loads = materialize(passing_manifests.select("load_id", "feed_id"))
    staged = facts.stage_declarations(
        lookup(declarations, loads, ["load_id"]), settings.scope, ["feed_id"]
    )
    candidates = materialize(
        facts.well_month_fact(staged, settings.window, within=["feed_id"])
    )
    conflicts = write_report(
        "build", find_name_conflicts(candidates, within=["feed_id"])
    )
    conflict_counts = conflicts.groupBy("feed_id").agg(count("*").alias("build"))
    valid_facts = lookup(candidates, conflict_counts, ["feed_id"], "left_anti")
    fact = facts.write_fact(valid_facts, get_table("well_month_fact"), keep=["feed_id"])

    written_counts = fact.groupBy("feed_id").agg(count("*").alias("written"))
    feed_results = failure_counts.join(conflict_counts, "feed_id", "left").join(
        written_counts, "feed_id", "left"
    )
    return get_table("run_report").replace(
        feed_results.select("feed_id", _build_stage_rows())
    )


def _count_gate_failures(
    manifests: DataFrame,
    raw_gate_report: DataFrame,
    lineage_report: DataFrame,
    freshness_report: DataFrame,
) -> DataFrame:
    """Count failures per feed and gate. For freshness, warnings and empty loads also count."""
    has_failed = col("status") == "fail"
    is_fresh = (col("newest_status") == "pass").alias("fresh")
    check_results = union_by_name(
        [
            manifests.select("load_id", "feed_id"),
            raw_gate_report.select("load_id", has_failed.alias("raw_gate")),
            lineage_report.select("load_id", has_failed.alias("lineage")),
            freshness_report.select(
                col("source_key").cast("bigint").alias("load_id"), is_fresh
            ),
        ]
    )
    loads = check_results.groupBy("load_id").agg(
        F.max("feed_id").alias("feed_id"),
        count_if("raw_gate").alias("raw_gate"),
        count_if("lineage").alias("lineage"),
        is_not_true(bool_or("fresh")).cast("int").alias("freshness"),
    )
    loads_with_manifest = loads.dropna(subset="feed_id")
    return loads_with_manifest.groupBy("feed_id").agg(
        *[F.sum(gate).alias(gate) for gate in GATES]
    )


def _build_stage_rows() -> Column:
    """Unpivot a feed's failure counts to one row per stage, marking those after a failure skipped."""
    rows, is_reached = [], lit(True)
    for stage_number, stage in enumerate(STAGES, start=1):
        has_passed = is_reached & (zero_if_null(stage) == 0)
        rows.append(
            {
                "stage_no": stage_number,
                "stage": stage,
                "status": first_matching_label(
                    {"passed": has_passed, "failed": is_reached}, "skipped"
                ),
                "failures": when(is_reached, zero_if_null(stage)),
                "fact_rows": (
                    when(has_passed, zero_if_null("written"))
                    if stage == "build"
                    else None
                ),
            }
        )
        is_reached = has_passed
    return explode_variants(rows)
