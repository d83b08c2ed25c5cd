"""Tests that quality gates and reconciliations pass clean rows and detect injected defects."""

import math

import pytest

from tests.support import (
    settings_with_window,
    ago,
    make_declaration,
    make_df,
    manifest,
    month,
    make_quote,
    tables,
    values,
)
from wellbook.plans.quality import raw_gates, timeliness
from wellbook.plans.quality.gated_run import run_gated_transform
from wellbook.plans.warehouse.models import Models
from wellbook.settings import DEFAULTS
from wellbook.storage.table import Table

# Each case pairs field overrides for one row of a load with the gates expected to fail.
DEFECT_CASES = [
    ({}, ""),
    ({"formacion": "other", "prod_gas": -1e-12}, ""),
    ({"formacion": "other", "prod_gas": -1.0}, "snapshot"),
    ({"formacion": None, "prod_gas": -1e-13}, "snapshot"),
    ({"prod_gas": -1e-13}, "snapshot history"),
    ({"prod_pet": math.nan}, "snapshot history"),
    ({"idpozo": 1}, "snapshot history"),
    ({"idpozo": 0}, "history"),
    ({"periodo": None}, "history"),
    ({"_source_sha256": None}, "history lineage"),
    ({"_sdc_received_at": ago()}, "lineage"),
    ({"_sdc_batched_at": ago(days=8)}, "snapshot history lineage"),
    ({"anio": 2025}, "snapshot history lineage"),
]
GATES = {
    "snapshot": lambda df, manifests_df: raw_gates.evaluate_snapshot_gate(
        df, manifests_df, DEFAULTS
    ),
    "history": lambda df, manifests_df: raw_gates.evaluate_history_gate(
        df, manifests_df, DEFAULTS
    ),
    "lineage": raw_gates.lineage_check,
}


@pytest.fixture(scope="module")
def models():
    quotes = [make_quote("oil", "2026-08", 80.0), make_quote("gas", "2026-08", 2.0)]
    rows = [make_declaration(1), make_declaration(2, idempresa="C2")]
    return Models(
        tables(declarations=rows, reference_prices=quotes),
        settings_with_window("2026-08", "2026-08"),
    )


@pytest.mark.parametrize("gate", GATES)
def test_gate_fails_only_loads_with_matching_defects(gate):
    rows, manifests = [], []
    for load_id, (overrides, _) in enumerate(DEFECT_CASES):
        rows += [
            make_declaration(1, load_id=load_id),
            make_declaration(2, load_id=load_id, **overrides),
        ]
        manifests.append(manifest({"2026-08": 2}, load_id=load_id))
    report_df = GATES[gate](
        make_df("declarations", rows), make_df("load_manifests", manifests)
    )
    failed_load_ids = set(values(report_df.filter("status = 'fail'"), "load_id"))
    assert failed_load_ids == {
        load_id for load_id, (_, gates) in enumerate(DEFECT_CASES) if gate in gates
    }


def test_freshness_check_detects_stale_row_despite_fresh_batch():
    df = make_df(
        "key int, at timestamp", [(1, ago(days=5)), (1, ago(days=8)), (2, ago(days=7))]
    )
    freshness_df = timeliness.check_freshness(df, "source", "key", "at", DEFAULTS)
    assert values(freshness_df, "newest_status", "oldest_status") == [
        ("pass", "fail"),
        ("warn", "warn"),
    ]


def test_release_gate_reports_errors_and_warnings():
    manifests = [
        manifest({"2026-07": 1, "2026-08": 1}, feed_id=1),
        manifest({"2026-06": 1, "2026-08": 1}, feed_id=2, extracted_at=ago(days=41)),
        manifest({"2026-07": 1}, feed_id=3, approved_period=month("2026-07")),
        manifest({"2026-06": 1}, feed_id=4, generated_at=ago(hours=-23)),
        manifest({}, feed_id=5),
    ]
    report_df = timeliness.evaluate_release_gate(
        make_df("load_manifests", manifests), DEFAULTS
    )
    assert values(report_df, "feed_id", "status", "errors", "warnings") == [
        (1, "pass", "", ""),
        (2, "fail", "calendar_gap", "extraction_age"),
        (3, "warn", "", "period_lag"),
        (4, "fail", "chronology,cutoff_differs,generation_delayed,period_lag", ""),
        (5, "fail", "no_periods", ""),
    ]


def test_fact_includes_only_feeds_passing_gates_in_current_run(spark, out):
    def run_transform(*second_row_overrides):
        rows = [make_declaration(1, load_id=feed_id) for feed_id in (1, 2, 3)]
        rows += [
            make_declaration(2, load_id=n, **overrides)
            for n, overrides in enumerate(second_row_overrides, start=1)
        ]
        manifests = [
            manifest({"2026-08": 2}, load_id=feed_id, feed_id=feed_id)
            for feed_id in (1, 2, 3)
        ]
        inputs = make_df("declarations", rows), make_df("load_manifests", manifests)
        failures_df = run_gated_transform(*inputs, DEFAULTS, out).filter(
            "status = 'failed'"
        )
        fact_df = Table(spark, f"{out}/well_month_fact").read()
        return values(failures_df, "feed_id", "stage"), values(fact_df, "feed_id")

    failures, feed_ids = run_transform(
        {}, {"_sdc_received_at": None}, {"empresa": "Another name"}
    )
    assert (failures, feed_ids) == ([(2, "lineage"), (3, "build")], [1, 1])
    failures, feed_ids = run_transform({"prod_pet": None}, {}, {})
    assert (failures, feed_ids) == ([(1, "raw_gate")], [2, 2, 3, 3])
