"""Test snapshot merges and baseline revisions."""

from dataclasses import replace
from unittest.mock import patch

import pytest
from pytest import approx

from tests.support import (
    settings_with_window,
    make_declaration,
    month,
    tables,
    values,
    write_tables,
)
from wellbook.errors import CheckFailed
from wellbook.plans.audit import queries
from wellbook.plans.warehouse.models import Models
from wellbook.storage import files
from wellbook.storage.table import Table

AUGUST_SETTINGS = settings_with_window("2026-08", "2026-08")


@pytest.fixture(scope="module")
def retained():
    rows = [make_declaration(well, prod_gas=5000.0) for well in (1, 2)]
    return Models(tables(declarations=rows), AUGUST_SETTINGS)


def test_merge_is_resumable_and_idempotent(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path,
        prior_declarations=[
            make_declaration(1),
            make_declaration(2),
            make_declaration(3, tef=None),
        ],
        declarations=[
            make_declaration(2, prod_pet=None),
            make_declaration(3, tef=None),
            make_declaration(4),
        ],
    )
    original_publish = files.publish

    def fail_before_merge_commit(session, staging_path, path):
        if path.endswith("2.json"):
            raise OSError("made-up outage")
        original_publish(session, staging_path, path)

    with patch.object(files, "publish", fail_before_merge_commit), pytest.raises(
        OSError
    ):
        queries.snapshot_merge(spark, data_dir, out_dir=out)
    assert values(Table(spark, out).read(), "well_id") == [1, 2, 3]

    change_log = queries.snapshot_merge(spark, data_dir, out_dir=out)
    assert values(change_log, "well_id", "action") == [
        (1, "delete"),
        (2, "update"),
        (4, "insert"),
    ]
    assert queries.snapshot_merge(spark, data_dir, out_dir=out).isEmpty()
    merged_df = Table(spark, out).read()
    assert values(merged_df, "well_id", "oil_m3") == [(2, None), (3, 10.0), (4, 10.0)]


def test_merge_is_not_committed_if_validation_fails(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path,
        prior_declarations=[make_declaration(1)],
        declarations=[make_declaration(2)],
    )
    original_upsert = Table.upsert

    def upsert_without_deletes(table, rows, delete_where, **kwargs):
        original_upsert(table, rows, **kwargs)

    with patch.object(Table, "upsert", upsert_without_deletes), pytest.raises(
        CheckFailed
    ):
        queries.snapshot_merge(spark, data_dir, out_dir=out)
    assert values(Table(spark, out).read(), "well_id") == [1]


def test_only_wells_in_both_snapshots_count_as_reclassified(spark, tmp_path):
    prior = [
        make_declaration(1, period, formacion=None) for period in ("2026-07", "2026-08")
    ]
    prior += [make_declaration(2, prod_gas=None), make_declaration(3)]
    prior += [make_declaration(5, "2026-09", formacion="")]
    current = [
        make_declaration(1, "2026-07"),
        *[make_declaration(1, prod_pet=None, prod_gas=500.0)] * 2,
    ]
    current += [
        make_declaration(2, formacion="x", rectificado="t"),
        make_declaration(2, formacion="y"),
    ]
    current += [
        make_declaration(3),
        make_declaration(3, formacion="x", rectificado="t"),
    ]
    current += [make_declaration(4), make_declaration(5, "2026-09")]
    corrections = [(n, 1, "C1", "A1", month("2026-07"), 1.0) for n in (1, 2)]
    data_dir = write_tables(
        tmp_path,
        prior_declarations=prior,
        declarations=current,
        reviewed_corrections=corrections,
    )
    assert values(queries.scope_reclassifications(spark, data_dir)) == [
        (1, 2026, "entered", None, "NO CONVENCIONAL", 2, approx(62.8981077), 1.5, 1, 1),
        (2, 2026, "left", "x", "NO CONVENCIONAL", 1, approx(-62.8981077), 0.0, 0, 0),
    ]
