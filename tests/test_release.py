"""Tests for releases, shards and the phases of a candidate run."""

import gzip
import hashlib
import json
import re
import shutil
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.support import (
    settings_with_window,
    ago,
    make_box,
    make_download,
    make_download_tables,
    feature,
    make_layer,
    options,
    page,
    record,
    tables,
    values,
)
from wellbook.cli import main
from wellbook.errors import CheckFailed
from wellbook.plans.ingest.price_snapshot import load_prices
from wellbook.plans.release import candidate
from wellbook.plans.release.candidate import PHASES, CandidateRun
from wellbook.storage.table import Table

JUL_AUG_SETTINGS = settings_with_window("2026-07", "2026-08")


def make_inputs():
    records = [
        record(well_id, mes, idareapermisoconcesion=f"A{well_id}", prod_pet=well_id)
        for well_id in range(1, 8)
        for mes in (7, 8)
    ]
    conflicting_download = make_download(2, [record(1, prod_pet=100)], feed_id=2)
    pages = [
        page(1, "oil", ["80.00"] * 8),
        page(2, "gas", ["2.00"] * 6 + ["NA", "2.00"]),
    ]
    return tables(
        **make_download_tables(make_download(1, records), conflicting_download),
        price_pages=pages,
    )


@pytest.fixture(scope="module")
def finished(tmp_path_factory):
    """Return a completed run whose phases were executed separately, one day apart."""
    folder = str(tmp_path_factory.mktemp("runs") / "run")
    for day, phase in enumerate(PHASES):
        CandidateRun(
            make_inputs(), replace(JUL_AUG_SETTINGS, now=ago(days=-day)), folder
        ).run(phase)
    return CandidateRun(make_inputs(), JUL_AUG_SETTINGS, folder)


@pytest.fixture
def mart(spark, finished):
    return Table(spark, f"{finished.folder}/warehouse/dashboard_month").read()


@pytest.fixture
def prices(spark, finished):
    return Table(spark, f"{finished.folder}/raw/reference_prices").read()


def test_full_run_and_separate_phases_produce_same_release(finished, out):
    full_run = CandidateRun(make_inputs(), JUL_AUG_SETTINGS, out)
    full_run.run()
    columns = [
        "position",
        "fluid",
        "period",
        "entity_id",
        "volume",
        "value_usd",
        "volume_rank",
    ]
    assert values(full_run.release.rows(), *columns) == values(
        finished.release.rows(), *columns
    )
    assert [entry["status"] for entry in full_run.report()] == ["passed"] * 9


def test_valid_release_passes_but_is_not_approved(finished):
    manifest = finished.release.manifest
    assert (manifest["status"], manifest["approved"]) == ("passing", False)
    assert manifest["rows"] == {"production": 4, "entities": 32}
    assert manifest["missing_price_months"] == {"oil": [], "gas": ["2026-07-01"]}
    top_areas_df = finished.release.rows().filter(
        "fluid = 'oil' and dimension = 'area' and volume_rank = 1"
    )
    assert [area for _, area in values(top_areas_df, "period", "entity_id")] == [
        "A7",
        "A1",
    ]


def test_shards_are_gzip_json_and_match_manifest(finished):
    delivery_dir = Path(finished.folder, "delivery")
    for shard in json.loads((delivery_dir / "manifest.json").read_text())["shards"]:
        parts = [
            path.read_bytes()
            for path in delivery_dir.glob(f"shards/shard={shard['shard']}/*.gz")
        ]
        rows = [
            json.loads(line)
            for part in parts
            for line in gzip.decompress(part).splitlines()
        ]
        assert sum(map(len, parts)) == shard["byte_count"]
        assert len(rows) == shard["entity_rows"] + shard["total_rows"] > 0
        assert all(row["yoy_volume"] is None for row in rows)
        if shard["shard"] == "overview":
            assert (
                shard["total_rows"],
                shard["entity_rows"],
                shard["valued_rows"],
            ) == (4, 24, 18)


@pytest.fixture
def copy(finished, out):
    """Copy the release and its shards as a consumer would, omitting .crc checksum files."""
    for name in ("release", "delivery"):
        source, target = (Path(folder, name) for folder in (finished.folder, out))
        shutil.copytree(source, target, ignore=shutil.ignore_patterns("*.crc"))
    return Path(out)


def test_verify_detects_tampered_file_even_if_file_manifest_is_also_tampered(
    spark, copy
):
    price_file = next(copy.glob("release/prices/*.json"))
    original_digest = hashlib.sha256(price_file.read_bytes()).hexdigest()
    price_file.write_text(price_file.read_text().replace("80.0", "90.0"))
    for manifest_file in copy.glob("delivery/manifest_files/*.json"):
        tampered_digest = hashlib.sha256(price_file.read_bytes()).hexdigest()
        manifest_file.write_text(
            manifest_file.read_text().replace(original_digest, tampered_digest)
        )
    assert main(["verify", str(copy), "--report", f"{copy}/report"]) == 1
    report_df = spark.read.json(f"{copy}/report")
    assert values(report_df, "asset", "check") == [("prices", "digest_differs")]


def test_modified_price_table_fails_lineage_check(out):
    def load_prices_and_drop_january(spark, folder, table, settings):
        table.replace(
            load_prices(spark, folder, table, settings).filter("month(periodo) > 1")
        )

    run = CandidateRun(make_inputs(), JUL_AUG_SETTINGS, out)
    with patch.object(candidate, "load_prices", load_prices_and_drop_january):
        with pytest.raises(CheckFailed, match="2 price series"):
            run.run()
    assert run.report()[-1]["stage"] == "check_lineage"


def test_strict_run_aborts_on_failed_model_tests(out):
    run = CandidateRun(
        make_inputs(), settings_with_window("2026-06", "2026-08"), out, strict=True
    )
    with pytest.raises(CheckFailed, match="model tests"):
        run.run()
    assert run.report()[-1]["stage"] == "build_models"
    assert not Path(run.release.folder).exists()


@pytest.mark.parametrize("phase", ["all", "prepare", "export"])
def test_completed_phase_cannot_be_rerun(finished, phase):
    with pytest.raises(FileExistsError):
        finished.run(phase)


def test_phase_resumes_only_from_valid_prior_run_state(out):
    CandidateRun(make_inputs(), JUL_AUG_SETTINGS, out).run("prepare")
    with pytest.raises(CheckFailed, match="load hasn't finished"):
        CandidateRun(make_inputs(), JUL_AUG_SETTINGS, out).run("transform")
    with pytest.raises(CheckFailed, match="settings"):
        CandidateRun(
            make_inputs(), settings_with_window("2026-06", "2026-08"), out
        ).run("load")
    with pytest.raises(CheckFailed, match="too old"):
        CandidateRun(
            make_inputs(), replace(JUL_AUG_SETTINGS, now=ago(days=-8)), out
        ).run("load")

    interrupted_run = CandidateRun(make_inputs(), JUL_AUG_SETTINGS, out)
    with patch.object(candidate, "load_prices", side_effect=OSError), pytest.raises(
        OSError
    ):
        interrupted_run.run("load")
    assert [
        (entry["stage"], entry["status"]) for entry in interrupted_run.report()[-2:]
    ] == [
        ("load_declarations", "passed"),
        ("load_quotes", "failed"),
    ]

    interrupted_run.run("load")


@pytest.mark.parametrize(
    "files", ["landing/declarations/*/*.parquet", "price_snapshot/*/*.json"]
)
def test_phase_detects_modified_input(out, files):
    CandidateRun(make_inputs(), JUL_AUG_SETTINGS, out).run("prepare")
    original_file = next(Path(out).glob(files))
    shutil.copy(original_file, original_file.with_stem("added"))
    with pytest.raises(CheckFailed, match="outputs"):
        CandidateRun(make_inputs(), JUL_AUG_SETTINGS, out).run("load")
