"""Tests for table storage, JSON documents and export formats."""

from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from tests.support import make_df, month, count_scanned_rows, values
from wellbook.errors import CheckFailed
from wellbook.operators.checks import require_row_count
from wellbook.sources.formats import read_json_lines, write_csv, write_json_lines
from wellbook.storage import files
from wellbook.storage.scratch import get_shared_folder
from wellbook.storage.table import Table


def make_key_value_df(*rows):
    return make_df("id int, v string", rows)


def test_replace_overwrites_all_partitions(spark, out):
    Table(spark, out).replace(
        make_key_value_df((1, "old"), (2, None)), partition_by=["v"]
    )
    Table(spark, out).replace(make_key_value_df((3, "new")), partition_by=["v"])
    assert values(Table(spark, out).read()) == [(3, "new")]


def test_failed_verification_leaves_table_unchanged(spark, out):
    Table(spark, out).replace(
        make_key_value_df((1, "kept")), verify=lambda df: require_row_count(df, 1)
    )
    with pytest.raises(CheckFailed):
        Table(spark, out).replace(
            make_key_value_df((2, "x")), verify=lambda df: require_row_count(df, 5)
        )
    assert values(Table(spark, out).read()) == [(1, "kept")]
    assert Table(spark, out).receipt["verified"]["row_count"] == 1


def test_compaction_preserves_upserts_and_deletes(spark, out):
    table = Table(spark, out, key=["id"], max_parts=3)
    table.replace(make_key_value_df((1, "a"), (2, "a"), (3, "a")))
    table.upsert(make_key_value_df((2, "b"), (4, "b")))
    table.upsert(
        make_key_value_df((1, "gone"), (3, None)), delete_where=col("v") == "gone"
    )
    assert values(table.read()) == [(2, "b"), (3, None), (4, "b")]
    table.upsert(make_key_value_df((4, "c")))
    assert len(table.folders) == 2
    assert values(Table(spark, out).read()) == [(2, "b"), (3, None), (4, "c")]
    assert values(table.read(matching=make_df("id int", [(1,), (4,)]))) == [(4, "c")]


def test_small_upserts_are_compacted_without_rewriting_large_part(spark, out):
    table = Table(spark, out, key=["id"], max_parts=3, order=["id"])
    table.replace(
        spark.range(5000).selectExpr("int(id) as id", "sha1(string(id)) as v")
    )
    (large_part,) = table.folders
    for change in [(1, "gone"), (2, "a"), (2, "b"), (3, "c")]:
        table.upsert(make_key_value_df(change), delete_where=col("v") == "gone")
    assert len(table.folders) == 3 and table.folders[0] == large_part
    assert values(table.read(matching=make_df("id int", zip([1, 2, 3])))) == [
        (2, "b"),
        (3, "c"),
    ]
    assert Table(spark, out).read().count() == 4999


def test_sorted_table_scans_only_pages_with_matching_keys(spark, out):
    table = Table(spark, out, key=["id"], order=["id"])
    table.replace(spark.range(200_000).repartition(4))
    matched_df = table.read(
        matching=make_df("id bigint", zip([5, 100_000, 199_999, -1]))
    )
    assert values(matched_df) == [5, 100_000, 199_999]
    assert count_scanned_rows(matched_df, out) <= 3000


def test_append_is_idempotent_per_batch_id(spark, out):
    for batch_id in (0, 0, 1, 0):
        Table(spark, out).append(make_key_value_df((batch_id, "x")), batch_id)
    assert values(Table(spark, out).read(), "id") == [0, 1]


def test_stale_writer_is_rejected_after_concurrent_commit(spark, out):
    stale_writer = Table(spark, out)
    stale_writer.replace(make_key_value_df((1, "first")))
    Table(spark, out).replace(make_key_value_df((2, "second")))
    with pytest.raises(FileExistsError):
        stale_writer.append(make_key_value_df((3, "stale")))
    assert values(Table(spark, out).read(), "v") == ["second"]


def test_write_json_does_not_overwrite_existing_file(spark, out):
    files.write_json(spark, out, {"month": month("2026-08"), "name": "Ñandú"})
    with pytest.raises(FileExistsError):
        files.write_json(spark, out, {})
    assert files.read_json(spark, out) == {"month": "2026-08-01", "name": "Ñandú"}


@pytest.mark.parametrize("write", [write_csv, write_json_lines])
def test_exports_round_trip_losslessly(out, write):
    texts = [
        None,
        "",
        " ",
        " padded ",
        'a,"b"',
        "\\",
        "NULL",
        "one\ntwo",
        "one\r\ntwo\r",
        "#ñ",
        '""',
    ]
    timestamp = datetime(2026, 1, 2, 3, 4, 5, 678901, timezone.utc)
    rows = [
        (text, 2**53 + n, 0.1 + n * 1e21, timestamp) for n, text in enumerate(texts)
    ]
    original_df = make_df(
        "t string, n bigint, x double, at timestamp", [*rows, (None,) * 4]
    )
    assert values(write(original_df, out)) == values(original_df)


def test_read_json_lines_fails_on_malformed_record(spark, out):
    Path(out).write_text('{"id": 1}\n{"id": "one"}\n')
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        values(read_json_lines(spark, out, "id int"))


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = Mock(
        **{"sparkContext.master": "yarn", "conf.get.return_value": None}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
    cluster_session.conf.get.return_value = "hdfs:///shared"
    assert get_shared_folder(cluster_session) == "hdfs:///shared"
