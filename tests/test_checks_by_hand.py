"""Tests for checks and exports, using small synthetic inputs and hand-computed expected results."""

from datetime import date

import pytest
from pytest import approx

from tests.support import (
    ago,
    make_declaration,
    make_download,
    make_download_tables,
    manifest,
    month,
    make_observation,
    page,
    make_quote,
    record,
    values,
    write_tables,
)
from wellbook.catalog import QUERIES

MAY, JUNE, JULY, AUGUST = (month(f"2026-0{number}") for number in (5, 6, 7, 8))


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *settings, **table_rows):
        inputs = {"reference_prices": [], "company_groups": [], **table_rows}
        return QUERIES[name](spark, write_tables(tmp_path, **inputs), *settings)

    return run_query


def test_negative_volume_review(run):
    rows = [
        make_declaration(1, prod_pet=-1e-13, prod_gas=None),
        *[make_declaration(2, prod_pet=-1e-12, prod_gas=-2.0, formacion=None)] * 2,
        make_declaration(3, prod_pet=-0.0, prod_gas=float("-inf"), formacion="other"),
    ]
    result_df = run("negative_volume_review", declarations=rows).drop(
        "row_id", "anio", "mes"
    )
    assert values(result_df) == [
        ("prod_gas", 1, "missing", None, True, "block", "block"),
        ("prod_gas", 2, "negative", -2.0, False, "preserve", "block"),
        ("prod_gas", 3, "not_finite", None, False, "block", "block"),
        ("prod_pet", 1, "negative", -1e-13, True, "block", "block"),
        ("prod_pet", 2, "negative", -1e-12, False, "preserve", "preserve"),
    ]


def test_duplicate_keys(run):
    rows = [
        make_declaration(1),
        *[make_declaration(2, rectificado="T", _sdc_batched_at=None)] * 3,
    ]
    rows += [
        make_declaration(None),
        make_declaration(None, load_id=2, _sdc_batched_at=ago(), formacion=""),
    ]
    assert values(run("duplicate_keys", declarations=rows)) == [
        (None, 2026, 8, 2, 1, 2, 0, 2, ago()),
        (2, 2026, 8, 3, 2, 1, 1, 1, None),
    ]


def test_orphan_keys(run):
    prior = [
        make_declaration(1, "2026-05"),
        make_declaration(2, idareapermisoconcesion="gone"),
    ]
    current = [make_declaration(1), make_declaration(2, idempresa=None)]
    current += [
        make_declaration(3, period, idempresa="") for period in ("2026-06", "2026-08")
    ]
    assert values(
        run("orphan_keys", prior_declarations=prior, declarations=current)
    ) == [
        ("current", "company", "", 2, 1, JUNE, AUGUST),
        ("prior", "area", "gone", 1, 1, AUGUST, AUGUST),
    ]


def test_missing_periods(run):
    months = dict.fromkeys(["2026-05", "2026-06", "2026-07", "2026-08", "2026-09"], 1)
    manifests = [manifest(months), manifest({"2026-08": 1}, load_id=2, feed_id=2)]
    rows = [
        make_declaration(1, "2026-05", prod_pet=None),
        make_declaration(1, "2026-06", formacion="other"),
    ]
    rows += [
        make_declaration(1, "2026-07"),
        make_declaration(1),
        make_declaration(1, load_id=2, rectificado="t"),
    ]
    assert values(
        run("missing_periods", declarations=rows, load_manifests=manifests)
    ) == [
        (1, JUNE, MAY, JULY),
        (1, AUGUST, JULY, None),
    ]


def test_price_contract(run):
    prices = [make_quote("gas", "2026-06", 2.0, price_unit="mmBtu")]
    prices += [make_quote("gas", "2026-07", None, energy_basis=None)] * 2
    prices += [
        make_quote(
            "oil", "2026-08", 70.0, snapshot_id="other", retrieved_at=ago(seconds=-1)
        )
    ]
    assert values(run("price_contract", reference_prices=prices)) == [
        ("gas", JULY, "positive_price", 2),
        ("gas", JULY, "product_energy_basis", 2),
        ("oil", AUGUST, "retrieved_before_now", 1),
        ("oil", AUGUST, "snapshot_id", 1),
    ]


def test_source_manifest(run):
    accepted = make_download(
        2, [record(1, 7), record(1, 8), record(2, 8, formacion="")]
    )
    files = [
        make_download(1, [record()]),
        accepted,
        make_download(3, ["x"]),
        make_download(4, [], feed_id=2),
    ]
    file_metadata = (1, 2026, 2, accepted["claimed_sha256"], ago(hours=1), 3)
    assert values(run("source_manifest", **make_download_tables(*files))) == [
        (*file_metadata, JULY, 1),
        (*file_metadata, AUGUST, 2),
    ]


def test_readiness_events(run):
    observations = [
        make_observation(ago(days=30), period=f"2026-0{number}") for number in (6, 7, 8)
    ]
    fingerprints_by_age = {240: "a", 200: "a", 192: "a", 150: "a", 100: "b", 52: "b"}
    observations += [
        make_observation(ago(hours=hours), fingerprint)
        for hours, fingerprint in fingerprints_by_age.items()
    ]
    pages = [
        page(page_id, product, ["2.00"] * 9, retrieved_at=ago(days=30))
        for page_id, product in enumerate(("oil", "gas"))
    ]
    events_df = run(
        "readiness_events", source_observations=observations, price_pages=pages
    )
    assert values(events_df, "judged_at", "kind", "fingerprint", "reasons") == [
        (ago(hours=192), "month_ready_for_review", "a", ""),
        (ago(hours=100), "month_readiness_withdrawn", "b", "stability_not_established"),
        (ago(hours=52), "month_ready_for_review", "b", ""),
    ]
