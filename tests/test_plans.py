"""Tests for the physical plan properties that the jobs rely on at scale."""

import hashlib
import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import inline, raise_error, when

from tests.support import make_declaration, make_df, options, page, tables, values
from wellbook.catalog import QUERIES
from wellbook.plans.ingest.review import Downloads
from wellbook.plans.warehouse.cells import flag_shared_wells
from wellbook.plans.warehouse.models import Models
from wellbook.plans.wells.turnover import count_well_movements
from wellbook.settings import DEFAULTS
from wellbook.sources import price_html
from wellbook.sources.declaration_csv import read_records
from wellbook.sources.tables import Tables


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_fact_pushes_down_filters_and_partially_deduplicates_before_single_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(Models(Tables(spark, sample_dir)).fact.select("well_id", "oil_m3"))
    assert "EqualTo(formacion,piedra umbria)" in plan
    assert "observaciones" not in plan
    assert "prod_gas" not in plan
    assert "row_number(), 1, Partial" in plan
    assert count_shuffles(plan) == 1


def test_snapshot_join_adds_no_shuffle(spark, sample_dir, plan_of):
    assert (
        count_shuffles(plan_of(QUERIES["dimension_transitions"](spark, sample_dir)))
        == 3
    )


def test_valuation_broadcasts_prices_instead_of_shuffling_fact(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["well_valuation"](spark, sample_dir))
    assert "BroadcastHashJoin LeftOuter BuildRight" in plan
    assert count_shuffles(plan) == 2


@pytest.mark.parametrize(
    "name", ["calendar_comparison", "ytd_growth", "production_kpis"]
)
def test_time_series_metrics_reuse_panel_partitioning(spark, sample_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert count_shuffles(plan) == count_shuffles(
        plan_of(Models(Tables(spark, sample_dir)).panel)
    )
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


def test_record_is_split_once_into_projected_column(spark, sample_dir, plan_of):
    records_df = (
        Downloads.of(Tables(spark, sample_dir), DEFAULTS).records().drop("fault")
    )
    plan = plan_of(records_df)
    assert plan.count("split(record_text") == 1
    assert " AS fields#" in plan


@pytest.mark.parametrize(
    ("name", "parser", "calls"),
    [
        ("polygon_measures", "from_json(", 3),
        ("price_page_quotes", "regexp_extract_all(", 2),
    ],
)
def test_filters_do_not_reparse_documents(
    spark, sample_dir, plan_of, name, parser, calls
):
    assert plan_of(QUERIES[name](spark, sample_dir)).count(parser) == calls


def test_flag_shared_wells_shuffles_fact_once_with_broadcast_disabled(
    spark, sample_dir, plan_of
):
    models = Models(Tables(spark, sample_dir))
    with options({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(flag_shared_wells(models.fact, models.staged))
    assert len(re.findall(r"\) Exchange\nInput .*oil_m3", plan)) == 1


def test_hashing_and_parsing_each_shuffle_raw_text_once_with_broadcast_disabled(
    spark, sample_dir, plan_of, as_if_huge
):
    downloads = Downloads.of(Tables(spark, sample_dir), DEFAULTS)
    with options({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        hash_plan = plan_of(downloads.digests(downloads.files))
        parse_plan = plan_of(
            read_records(downloads.lines, downloads.layouts, DEFAULTS.scope)
        )
    for plan in (hash_plan, parse_plan):
        assert (
            len(re.findall(r"\) Exchange\nInput .*(content|record_text)#", plan)) == 1
        )
    assert "SortMergeJoin" not in hash_plan


def test_download_folder_is_hashed_without_shuffle(spark, tmp_path, plan_of):
    (tmp_path / "downloads").mkdir()
    (tmp_path / "downloads" / "7.csv").write_text("a\r\nb")
    inputs = Tables(spark, str(tmp_path), source_files=make_df("source_files", []))
    digests_df = Downloads.of(inputs, DEFAULTS).digests(inputs["source_files"])
    assert count_shuffles(plan_of(digests_df)) == 0
    assert values(digests_df) == [(7, 4, hashlib.sha256(b"a\r\nb").hexdigest())]


def test_turnover_shuffles_fact_by_well_once_then_only_aggregates(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["well_turnover"](spark, sample_dir))
    assert len(re.findall(r"\) Exchange\nInput .*well_id#", plan)) == 2


def test_turnover_scales_partitions_with_fact_size_and_avoids_per_well_aggregation(
    plan_of,
):
    inputs = tables(declarations=[make_declaration()])
    args = Models(inputs).fact, inputs["company_groups"], DEFAULTS.window
    assert not re.search(
        r"Keys \[\d+\]: \[well_id#", plan_of(count_well_movements(*args))
    )
    for fact_count, num_partitions in ((10**8, 400), (10**9, 4000)):
        plan = plan_of(count_well_movements(*args, most_facts=fact_count))
        assert re.search(
            rf"hashpartitioning\(well_id#\w+, {num_partitions}\), REPARTITION_BY_NUM",
            plan,
        )


def test_plain_numeric_price_cells_skip_html_entity_decoding():
    original_decode = price_html.decode_plain_references

    def decode_or_fail_on_plain_number(cell):
        return when(cell == "80.00", raise_error("decoded in vain")).otherwise(
            original_decode(cell)
        )

    price_page = page(1, "oil", [])
    cells = ["2025", *["80.00"] * 10, " 81.00 ", "&#56;2.00"]
    price_page["html"] += f"<table><tr><td>{'<td>'.join(cells)}</table>"
    with patch.object(
        price_html, "decode_plain_references", decode_or_fail_on_plain_number
    ):
        quotes_df = price_html.parse_price_pages(
            make_df("price_pages", [price_page])
        ).select(inline("quotes"))
    assert values(quotes_df, "price") == [*[80] * 10, 81, 82]
