"""Tests for source validation, landing and loading. All malformed files and pages are synthetic."""

import csv
import hashlib
import io
import json
from pathlib import Path
from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import inline, lit

from tests.support import (
    NOW,
    ago,
    make_declaration,
    make_download,
    make_download_tables,
    make_df,
    month,
    options,
    page,
    make_quote,
    record,
    tables,
    values,
    write_tables,
)
from wellbook.errors import CheckFailed
from wellbook.plans.ingest import landing, queries
from wellbook.plans.ingest import review as review_module
from wellbook.plans.ingest.price_snapshot import (
    load_prices,
    stage_price_snapshot,
    price_snapshot,
)
from wellbook.plans.ingest.review import Downloads, count_well_month_records
from wellbook.settings import DEFAULTS
from wellbook.sources.csv_folder import read_csv_folder
from wellbook.sources.price_html import parse_price_pages, get_valid_pages
from wellbook.sources.schemas import SOURCE_FIELDS
from wellbook.storage.table import Table

HEADER = ",".join(SOURCE_FIELDS)
NOTE = ' first, "second"\nthird \\ NULL '
NINE_MONTHS = ["2.78"] * 9
COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


def make_downloads(*files):
    return Downloads.of(tables(**make_download_tables(*files)), DEFAULTS)


def write_download_files(folder, contents):
    """Write each download as a CSV file with its own feed ID, plus the `source_files` metadata."""
    (folder / "downloads").mkdir()
    files = []
    for file_id, content in enumerate(contents):
        (folder / "downloads" / f"{file_id}.csv").write_bytes(content)
        checksum = hashlib.sha256(content).hexdigest()
        files.append(
            make_download(file_id, [], feed_id=file_id, claimed_sha256=checksum)
        )
    return write_tables(folder, source_files=files)


def build_price_snapshot(*pages):
    return price_snapshot(get_valid_pages(make_df("price_pages", pages)), DEFAULTS)


def test_reject_reason_is_first_failed_check():
    records = {
        record(1): None,
        record(2) + ",": "malformed",
        '"' + record(3): "malformed",
        record("1.5", mes=13): "bad_number",
        record(5, mes=13, fecha_data="invalid"): "bad_timestamp",
        record(6, anio=2025, prod_pet=""): "bad_grain",
        record(7, prod_gas="-1e-9"): "bad_volume",
        record(7, prod_gas="-5", formacion=""): None,
        record("1.0", mes="08"): "duplicate_grain",
    }
    rejects_df = make_downloads(
        make_download(1, list(records)), make_download(2, ["x"], header="x")
    ).rejects()
    expected = {text: reason for text, reason in records.items() if reason}
    assert dict(values(rejects_df, "record_text", "reason")) == expected


def test_download_status_is_first_failed_check():
    valid_records = [record()]
    files = {
        "accepted": make_download(
            1, valid_records, header="\ufeff" + HEADER, downloaded_at=ago(days=7)
        ),
        "changed_during_download": make_download(2, [], modified_after=NOW),
        "not_fresh": make_download(
            3, valid_records, downloaded_at=ago(seconds=-1), claimed_sha256=""
        ),
        "hash_differs": make_download(
            4, valid_records, header="x", claimed_sha256="0" * 64
        ),
        "bad_header": make_download(5, valid_records, header=HEADER + ",id"),
        "empty": make_download(6, []),
        "bad_records": make_download(7, [*valid_records, *valid_records, "x"]),
        "duplicates": make_download(8, valid_records * 2),
    }
    downloads = make_downloads(*files.values())
    review_df = downloads.review(count_well_month_records(downloads.records()))
    assert [status for _, status in values(review_df, "file_id", "status")] == list(
        files
    )


def test_landing_uses_latest_accepted_file_and_preserves_values(out):
    reversed_fields = list(SOURCE_FIELDS)[::-1]
    accepted_record = record(
        2**53 + 1,
        header=reversed_fields,
        observaciones=NOTE,
        fecha_data="2026-10-15T09:00:00-03:00",
    )
    downloads = make_downloads(
        make_download(1, [record(1)], downloaded_at=ago(days=3)),
        make_download(
            2,
            [accepted_record],
            header=",".join(reversed_fields),
            downloaded_at=ago(days=2),
        ),
        make_download(3, [record(3), record(4, prod_pet="nan")]),
    )
    landed = landing.land_history(downloads, out)
    df = landed.table("declarations").read()
    columns = [
        "idpozo",
        "observaciones",
        "sigla",
        "idusuario",
        "id",
        "fecha_data",
        "_sdc_extracted_at",
    ]
    assert values(df, *columns) == [(2**53 + 1, NOTE, "", None, None, NOW, ago(days=2))]
    assert values(landed.table("rejected_files").read(), "file_id", "status") == [
        (3, "bad_records")
    ]
    assert values(landed.table("rejected_records").read(), "file_id", "line_no") == [
        (3, 2)
    ]
    assert landed.summary()["oldest_retrieval"] == ago(days=2).isoformat()

    with pytest.raises(FileExistsError):
        landing.land_history(downloads, out)
    for corrupted_df in (df.union(df), df.withColumn("_source_sha256", lit("other"))):
        with pytest.raises(CheckFailed):
            landing.validate_against_manifest(
                corrupted_df, landed.table("manifest").read()
            )


def test_landing_from_folder_verifies_exact_file_bytes(spark, tmp_path):
    lines = [
        HEADER,
        *[
            record(well_id, observaciones=NOTE * (well_id % 4))
            for well_id in range(1, 41)
        ],
    ]
    contents = [
        "\n".join(lines) + "\n",
        "\ufeff" + "\r\n".join(lines) + "\r\n",
        "\ufeff" + "\n".join(lines),
        "\r\n".join(lines),
    ]
    data_dir = write_download_files(tmp_path, [text.encode() for text in contents])
    with options({"spark.sql.files.maxPartitionBytes": "900"}):
        landed_df = queries.history_landing(spark, data_dir)
    assert values(landed_df, "file_id", "idpozo", "observaciones") == [
        (file_id, well_id, NOTE * (well_id % 4))
        for file_id in range(4)
        for well_id in range(1, 41)
    ]


def test_rejects_entire_file_with_invalid_utf8_or_unclosed_quote(spark, tmp_path):
    contents = [
        f"{HEADER}\n{record(1, sigla='Ñ')}\n{record(2)}\n".encode("latin-1"),
        f'{HEADER}\n{record(1)}\n"{record(2)}\n{record(3)}\n'.encode(),
        b"",
    ]
    review_df = queries.source_file_review(
        spark, write_download_files(tmp_path, contents)
    )
    assert values(review_df, "file_id", "byte_count", "bad_records", "status") == [
        (0, len(contents[0]), 1, "bad_records"),
        (1, len(contents[1]), 1, "bad_records"),
        (2, 0, 0, "bad_header"),
    ]


def test_folder_and_table_sources_match_on_long_fields_and_unescaped_quotes(
    spark, tmp_path
):
    def make_unescaped_record(well_id, raw_value, **overrides):
        return record(well_id, observaciones="@", **overrides).replace("@", raw_value)

    files = [
        make_download(0, [record(1, observaciones="line\n" * 100_001), record(2)]),
        make_download(
            1,
            [
                make_unescaped_record(1, '5" pipe'),
                record(2),
                record("x"),
                make_unescaped_record(4, '"a\n"b"'),
                record(5),
            ],
        ),
        make_download(
            2,
            [
                make_unescaped_record(1, '"a\nb,"'),
                record(2, observaciones='\n",\n,"\n'),
                make_unescaped_record(2, 'c"'),
            ],
        ),
    ]
    contents = [
        "".join(f"{line['record_text']}\n" for line in file["lines"]) for file in files
    ]
    table_dir = write_tables(tmp_path / "table", **make_download_tables(*files))
    for data_dir in (
        table_dir,
        write_download_files(tmp_path, [text.encode() for text in contents]),
    ):
        review_df = queries.source_file_review(spark, data_dir)
        assert values(
            review_df, "file_id", "record_count", "bad_records", "status"
        ) == [
            (0, 2, 0, "accepted"),
            (1, 5, 1, "bad_records"),
            (2, 3, 1, "duplicates"),
        ]
        rejects_df = queries.csv_record_rejects(spark, data_dir)
        assert values(rejects_df, "file_id", "reason") == [
            (1, "bad_number"),
            (2, "duplicate_grain"),
        ]


def test_record_boundaries_across_splits_match_sequential_reader(spark, tmp_path):
    text = (
        "".join(Random(5).choices('"",,a\n', k=3000)) + '\n",\n"a,"never closed\nx\ny\n'
    )
    (tmp_path / "1.csv").write_text(text)
    reader = csv.reader(io.StringIO(text))
    start_lines = [0, *[reader.line_num for _ in reader]][:-1]
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "200",
        COALESCE_PARTITIONS_KEY: "false",
    }
    with options(split_conf):
        df = read_csv_folder(spark, str(tmp_path))
    assert values(df.filter("not is_remainder"), "line_no") == start_lines
    assert values(df.filter("is_remainder"), "record_text")[-2:] == ["x", "y"]
    assert "".join(row[1] + row[2] for row in values(df.drop("file_id"))) == text


def test_landing_parses_once_and_excludes_invalid_records_with_null_keys_from_join(out):
    downloads = make_downloads(
        make_download(1, [record()] * 2), make_download(2, ["x"] * 50, header="x")
    )
    with (
        patch.object(
            review_module, "read_records", wraps=review_module.read_records
        ) as read_records_spy,
        patch.object(review_module, "lookup", wraps=review_module.lookup) as lookup_spy,
    ):
        landing.land_history(downloads, out)
    assert read_records_spy.call_count == 1
    assert [
        call.args[0].count()
        for call in lookup_spy.mock_calls
        if "idpozo" in call.args[2]
    ] == [2]


def test_ndjson_load_validates_more_strictly_and_writes_sorted_keys_with_nulls(
    spark, out
):
    downloads = make_downloads(
        make_download(1, [record(formacion="", prod_gas="-1e-12")]),
        make_download(2, [record(formacion="", prod_gas="-1e-11")], feed_id=2),
    )
    assert values(landing.load_via_ndjson(downloads, out), "file_id", "prod_gas") == [
        (1, -1e-12)
    ]
    load_metadata = Table(spark, f"{out}/declarations").receipt["verified"]
    text = "".join(
        path.read_text() for path in Path(load_metadata["source"]).glob("*.json")
    )
    json_record = json.loads(text)
    assert list(json_record) == sorted(json_record)
    assert (
        json_record["vida_util"],
        json_record["sigla"],
        load_metadata["row_count"],
    ) == (None, "", 1)


def test_raw_table_is_partitioned_by_ingestion_month_and_clustered(spark, out):
    rows = [
        make_declaration(well_id, empresa=f"E{well_id % 3}")
        for well_id in range(60, 0, -1)
    ]
    rows.append(make_declaration(_sdc_batched_at=None))
    table = Table(spark, out)
    raw = landing.load_raw_table(make_df("declarations", rows), table)
    assert values(landing.describe_partitions(raw), "ingestion_month", "row_count") == [
        (None, 1),
        (month("2026-10"), 60),
    ]
    paths = sorted(
        Path(table.folders[0], "ingestion_month=2026-10-01").glob("*.parquet")
    )
    stored_keys = [
        (row["empresa"], row["idpozo"])
        for p in paths
        for row in pq.read_table(p).to_pylist()
    ]
    assert stored_keys == sorted((row["empresa"], row["idpozo"]) for row in rows[:-1])


def test_parses_price_cells_from_irregular_markup():
    cells = (
        '<TD title="a>b"><i>&#160;1&#46;50</i>\n<td>--<td>&#x32;.25</td>' + "<td>" * 9
    )
    commented_row = "<!-- <tr><td>2020" + "<td>9.99" * 12 + " -->"
    html = f"Dollars per Barrel <table><tr><td><table><TR><td>2026{cells}</table></table>{commented_row}"
    pages_df = make_df(
        "price_pages", [page(1, "oil", [], html=html + "Release Date:\n9/02/2026")]
    )
    quotes_df = get_valid_pages(pages_df).select(inline("quotes"))
    assert values(quotes_df) == [(month("2026-01"), 1.5), (month("2026-03"), 2.25)]


def test_reads_pages_from_html_files_and_rejects_invalid_filename(spark, tmp_path):
    (tmp_path / "pages" / "gas").mkdir(parents=True)
    html = page(7, "gas", ["&nbsp2&period;78"], released="1/2/2020")["html"]
    (tmp_path / "pages" / "gas" / "7.html").write_text(html.replace("<td>", "\n<td>"))
    quotes_df = queries.price_page_quotes(spark, str(tmp_path))
    assert values(quotes_df, "page_id", "product", "price") == [(7, "gas", 2.78)]

    (tmp_path / "pages" / "gas" / "latest.html").write_text(html)
    with pytest.raises(Exception, match="latest.html must be named"):
        queries.price_page_quotes(spark, str(tmp_path)).collect()


def test_page_status_is_first_failed_check():
    pages = {
        "ok": page(1, "oil", ["1.00"], released="10/15/2026"),
        "wrong_series": {**page(2, "oil", ["x"]), "product": "gas"},
        "bad_price": page(3, "oil", ["1.00", "1.0"]),
        "no_prices": page(4, "oil", ["NA"], released=""),
        "no_release_date": page(5, "oil", ["1.00"], released="2/30/2026"),
        "duplicate_month": page(
            6, "oil", [], html=page(6, "oil", ["1.00"])["html"] * 2
        ),
        "released_after_retrieval": page(7, "oil", ["1.00"], released="10/16/2026"),
    }
    review_df = parse_price_pages(make_df("price_pages", [*pages.values()] * 2))
    assert [status for _, status in values(review_df, "page_id", "status")] == list(
        pages
    )


def test_snapshot_ends_at_cutoff_and_requires_cutoff_price_for_both_products():
    oil_page = page(1, "oil", NINE_MONTHS)
    assert build_price_snapshot(oil_page, page(2, "gas", NINE_MONTHS)).count() == 16
    assert (
        build_price_snapshot(oil_page, page(2, "gas", ["NA", *NINE_MONTHS])).count()
        == 15
    )
    assert build_price_snapshot(
        oil_page, page(2, "gas", [*NINE_MONTHS[:7], "NA", "2.78"])
    ).isEmpty()


def test_load_prices_rejects_modified_staging_data(spark, tmp_path, out):
    stage_price_snapshot(
        build_price_snapshot(page(1, "oil", NINE_MONTHS), page(2, "gas", NINE_MONTHS)),
        out,
    )
    staged_file = next(Path(out, "rows").glob("*.json"))
    Path(out, "rows", "added.json").write_text(staged_file.read_text().splitlines()[0])
    table = Table(spark, str(tmp_path / "prices"))
    with pytest.raises(CheckFailed):
        load_prices(spark, out, table, DEFAULTS)
    assert not table.exists


def test_empty_snapshot_does_not_overwrite_loaded_prices(spark, tmp_path, out):
    pages = [page(1, "oil", NINE_MONTHS), page(2, "gas", NINE_MONTHS)]
    both_products_dir = write_tables(tmp_path / "both", price_pages=pages)
    oil_only_dir = write_tables(tmp_path / "oil", price_pages=pages[:1])
    assert (
        queries.price_snapshot_load(spark, both_products_dir, out_dir=out).count() == 16
    )
    assert queries.price_snapshot_load(spark, oil_only_dir, out_dir=out).isEmpty()
    assert Table(spark, f"{out}/reference_prices").read().count() == 16


def test_lineage_check_fails_for_prices_from_another_load(spark, tmp_path):
    pages = [page(1, "oil", NINE_MONTHS), page(2, "gas", ["NA", *NINE_MONTHS])]
    oil_rows = (
        build_price_snapshot(*pages).filter("product = 'oil'").toArrow().to_pylist()
    )
    retained_rows = [{**row, "price_unit": "BBL"} for row in oil_rows]
    retained_rows += [
        make_quote("gas", "2026-08", 2.78),
        make_quote("gas", "2026-08", 0.0, currency=None),
    ]
    retained_rows += [{**make_quote("oil", "2026-09", 1.0), "product": None}]
    data_dir = write_tables(tmp_path, price_pages=pages, reference_prices=retained_rows)
    assert values(queries.price_lineage_check(spark, data_dir)) == [
        ("loaded", "gas", 7, 7, 0, 0, 0, 0, 1, "pass"),
        ("loaded", "oil", 8, 8, 0, 0, 0, 0, 1, "pass"),
        ("retained", "__missing__", None, 1, 1, 1, 1, 0, 0, "fail"),
        ("retained", "gas", 7, 2, 2, 1, 1, 1, 2, "fail"),
        ("retained", "oil", 8, 8, 0, 0, 0, 0, 1, "pass"),
    ]
