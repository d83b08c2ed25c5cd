"""Tests for the command-line interface."""

import pytest

from tests.support import (
    make_declaration,
    make_download,
    make_download_tables,
    month,
    record,
    values,
    write_tables,
)
from wellbook.catalog import QUERIES
from wellbook.cli import main
from wellbook.storage.table import Table


def test_list_prints_every_query_with_summary(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_describe_prints_details_for_every_query(capsys):
    for name in QUERIES:
        assert main(["describe", name]) == 0
        assert "\n\n" in capsys.readouterr().out, name


def test_query_reads_settings_from_cli_options(spark, tmp_path, out):
    rows = [
        make_declaration(1, period, formacion="other")
        for period in ("2025-01", "2025-02")
    ]
    data_dir = write_tables(tmp_path, declarations=rows)
    settings = ["--cutoff", "2025-01", "--formation", "other"]
    assert (
        main(["query", "headline_rate", "--data", data_dir, "--save", out, *settings])
        == 0
    )
    assert values(spark.read.parquet(out), "period") == [month("2025-01")]


@pytest.mark.parametrize("options", [["--out", "somewhere"], ["--start", "2027-01"]])
def test_invalid_options_exit_with_usage_error(options):
    with pytest.raises(SystemExit, match="2"):
        main(["query", "headline_rate", "--data", "anywhere", *options])


def test_error_message_names_missing_input(tmp_path, capsys):
    assert main(["query", "dim_area", "--data", str(tmp_path)]) == 1
    assert "declarations.parquet is missing" in capsys.readouterr().err


def test_run_fails_on_unfinished_upstream_stage_or_missing_prices(
    tmp_path, out, capsys
):
    download_tables = make_download_tables(make_download(1, [record()]))
    data_dir = write_tables(
        tmp_path, **download_tables, price_pages=[], company_groups=[]
    )
    args = ["--data", data_dir, "--out", out, "--start", "2026-08"]
    assert main(["run", "load", *args]) == 1
    assert "prepare hasn't finished" in capsys.readouterr().err
    assert main(["run", "all", *args]) == 1
    assert "'unpriced_cutoff': 2" in capsys.readouterr().out


def test_stream_processes_available_data_and_exits(spark, tmp_path, out):
    inbox = write_tables(tmp_path / "inbox", declarations=[make_declaration(7)])
    assert main(["stream", "fact", "--inbox", inbox, "--out", out]) == 0
    assert values(Table(spark, f"{out}/winners").read(), "well_id") == [7]
