"""Test per-feed quality gates. All feeds declare the same well, to verify that they are isolated."""

import json
import shutil
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.support import (
    settings_with_window,
    ago,
    make_download,
    make_download_tables,
    make_df,
    page,
    record,
    tables,
    values,
)
from tests.test_digests import reference_digest, reference_file_listing
from wellbook.errors import CheckFailed
from wellbook.plans.release import feed_releases
from wellbook.plans.release.acceptance import GATES, FeedAcceptance
from wellbook.plans.release.feed_releases import FeedReleases, write_feed_releases

JUL_AUG_SETTINGS = settings_with_window("2026-07", "2026-08")


def make_company_record(well, mes, empresa="One", **overrides):
    return record(well, mes, empresa=empresa, rectificado="f", **overrides)


def make_inputs():
    valid_records = [make_company_record(1, 7), make_company_record(1, 8, prod_pet=20)]
    restated_records = [make_company_record(1, 7, prod_pet=11), valid_records[1]]
    downloads = [
        make_download(1, valid_records[:1], downloaded_at=ago(days=2)),
        make_download(2, valid_records),
        make_download(3, valid_records, feed_id=2, downloaded_at=ago(days=2)),
        make_download(4, restated_records, feed_id=2),
        make_download(
            5,
            [
                make_company_record(1, 7, tef=40),
                make_company_record(2, 7, empresa="Uno"),
            ],
            feed_id=3,
        ),
        make_download(6, ["x"], feed_id=4),
    ]
    pages = [page(1, "oil", ["80.00"] * 8), page(2, "gas", ["2.00"] * 8)]
    return tables(**make_download_tables(*downloads), price_pages=pages)


@pytest.fixture(scope="module")
def judged(tmp_path_factory):
    acceptance = FeedAcceptance(
        make_inputs(), JUL_AUG_SETTINGS, str(tmp_path_factory.mktemp("feeds") / "run")
    )
    acceptance.build()
    acceptance.judge()
    return acceptance


@pytest.fixture(scope="module")
def report(judged):
    return judged.export()


def test_exports_only_feeds_that_pass_all_gates(judged, report):
    assert values(report.filter("status = 'fail'"), "feed_id", "gate", "failures") == [
        (2, "anchors", 3),
        (3, "model_tests", 11),
        (3, "quote_binding", 6),
        (4, "freshness", 1),
        (4, "model_tests", 1),
        (4, "raw_history", 1),
    ]
    assert values(report, "feed_id", "exported_rows") == [
        (feed_id, 12 * (feed_id == 1)) for feed_id in (1, 2, 3, 4) for _ in range(7)
    ]
    exported_paths = Path(judged.folder, "release/feeds").glob("feed*")
    assert [path.name for path in exported_paths] == ["feed_id=1"]
    manifests = judged.releases.asset("manifest", "approved boolean")
    assert values(manifests, "feed_id", "approved") == [(1, False)]
    subjects = values(judged.table("findings").read(), "subject")
    assert {"fact_effective_days_range", "oil area A1 2026-07-01 volume_differs"} < set(
        subjects
    )


def read_json_lines(folder):
    texts = [path.read_text() for path in sorted(folder.rglob("part-*.json"))]
    return [json.loads(line) for text in texts for line in text.splitlines()]


def test_feed_release_is_self_contained_and_independently_verifiable(judged, report):
    folder = Path(judged.releases.folder, "feeds/feed_id=1")
    row_files, price_files = (
        reference_file_listing(folder, f"asset={name}") for name in ("rows", "prices")
    )
    hashes = [reference_digest(files)["sha256"] for files in (row_files, price_files)]
    (source_hash,) = values(
        make_inputs()["source_files"].filter("file_id = 2"), "claimed_sha256"
    )
    receipts = values(judged.releases.receipts().drop("inputs_sha256"))
    passed_gates = ",".join(sorted(GATES))
    assert receipts[0][:6] == (
        1,
        "released",
        passed_gates,
        2,
        source_hash,
        ago(hours=1),
    )
    assert receipts[0][6:] == (4, 8, 16, 0, *hashes, False)
    passed_gates = "anchors,export_rows,price_lineage,quote_binding"
    assert receipts[3] == (4, "refused", passed_gates, 0, "", *[None] * 7, False)

    manifest_files = [
        tuple(file.values())
        for file in read_json_lines(folder / "asset=manifest_files")
    ]
    assert (
        sorted(manifest_files) == sorted(row_files + price_files)
        and len(manifest_files) == 3
    )
    (manifest,) = read_json_lines(folder / "asset=manifest")
    assert [file["source_sha256"] for file in manifest["inputs"]] == [source_hash]
    assert manifest["missing_price_months"] == {"oil": [], "gas": []}
    production_rows = read_json_lines(folder / "asset=rows/section=production")
    assert [row["position"] for row in production_rows if row["entity_id"] is None] == [
        1,
        2,
        3,
        4,
    ]
    with pytest.raises(FileExistsError):
        judged.export()


def test_detects_reordered_lines_in_feed_release(spark, judged, report, out):
    shutil.copytree(judged.releases.folder, out, ignore=shutil.ignore_patterns("*.crc"))
    price_file = next(Path(out).glob("feeds/*/asset=prices/*.json"))
    price_file.write_text(
        "".join(price_file.read_text().splitlines(keepends=True)[::-1])
    )
    assert values(FeedReleases(spark, out).faults(), "feed_id", "check") == [
        (1, "hash_differs"),
        (1, "manifest_differs"),
        (1, "receipt_differs"),
    ]


def test_writes_only_receipts_when_no_feed_is_accepted(judged, out):
    schema = (
        "feed_id bigint, inputs_sha256 string, passed_gates string, is_accepted boolean"
    )
    sources = [
        judged.table(n).read() for n in ("mart", "reference_prices", "landing/manifest")
    ]
    releases = write_feed_releases(
        make_df(schema, [(1, "", "", False)]), *sources, JUL_AUG_SETTINGS, out
    )
    assert values(releases.receipts(), "status", "raw_rows", "price_rows") == [
        ("refused", 2, None)
    ]


@pytest.fixture
def unexported(judged, out):
    shutil.copytree(judged.folder, out, ignore=shutil.ignore_patterns("release"))
    return FeedAcceptance(make_inputs(), JUL_AUG_SETTINGS, out)


@pytest.mark.parametrize("name", ["reference_prices", "mart"])
def test_export_fails_if_table_is_replaced_after_validation(unexported, name):
    table = unexported.table(name)
    table.replace(table.read().replace(80.0, 99.0))
    with pytest.raises(CheckFailed, match=f"other inputs: {name} changed"):
        unexported.export()
    assert not Path(unexported.releases.folder).exists()


def test_export_fails_if_table_files_change_in_place_after_validation(unexported):
    for name in ("landing/declarations", "baseline", "fact"):
        original = next(Path(unexported.table(name).folders[0]).glob("*.parquet"))
        shutil.copy(original, original.with_stem("added"))
    with pytest.raises(
        CheckFailed, match="landing/declarations, baseline, fact changed"
    ):
        unexported.export()


def test_small_per_feed_files_are_written_in_parallel(spark, judged, out):
    schema = (
        "feed_id bigint, inputs_sha256 string, passed_gates string, is_accepted boolean"
    )
    outcomes = make_df(
        schema, [(feed_id, "", "", True) for feed_id in range(1, 25)]
    ).coalesce(1)
    sources = [
        judged.table(n).read() for n in ("mart", "reference_prices", "landing/manifest")
    ]
    write_feed_releases(outcomes, *sources, JUL_AUG_SETTINGS, out)
    asset_patterns = [
        f"feeds/*/asset={name}" for name in ("prices", "manifest", "manifest_files")
    ]
    for pattern in (*asset_patterns, "receipts/*"):
        task_ids = [
            path.name.split("-")[1] for path in Path(out).glob(f"{pattern}/part-*")
        ]
        assert len(task_ids) == 24
        assert len(set(task_ids)) >= min(spark.sparkContext.defaultParallelism, 3)


def test_verify_lists_feeds_folder_once_for_all_assets(judged, report):
    original_read = feed_releases.read_json_lines
    with patch.object(
        feed_releases, "read_json_lines", side_effect=original_read
    ) as mock_read:
        judged.releases.verify()
    folders = [Path(call.args[1]).name for call in mock_read.call_args_list]
    assert sorted(folders) == ["feeds", "receipts"]
