"""Tests for the generic operators, compared with brute-force results on skewed data."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tests.support import make_df, month, options, values
from wellbook.errors import CheckFailed
from wellbook.operators import checks
from wellbook.operators.components import connected_components
from wellbook.operators.diff import keyed_diff, have_same_rows
from wellbook.operators.intervals import point_in_time_join
from wellbook.operators.joins import lookup
from wellbook.operators.ordered import (
    OrderedGroups,
    find_oversized_groups,
    with_row_number,
    top_n_per_group,
)
from wellbook.operators.skipping import near_keys
from wellbook.operators.timeline import Timeline, fill_missing_months
from wellbook.session import MAX_GROUP_ROWS
from wellbook.settings import MonthWindow
from wellbook.storage.scratch import materialize

random = Random(7)
SKEWED_ROWS = [
    (
        step,
        random.choice(["hot"] * 6 + ["a", "b", None, None]),
        random.choice([None, *range(9)]),
    )
    for step in range(400)
]


def make_skewed_df():
    return make_df(
        "step int, key string, amount bigint",
        random.sample(SKEWED_ROWS, len(SKEWED_ROWS)),
    )


@pytest.mark.parametrize("longest", [None, 0], ids=["in ranges", "in one window"])
def test_rows_are_numbered_within_groups(as_if_huge, longest):
    expected, key_counts = [], Counter()
    for step, key, _ in sorted(
        SKEWED_ROWS, key=lambda row: (row[2] is None, -(row[2] or 0), row[0])
    ):
        key_counts[key] += 1
        expected.append((step, key_counts[key]))
    numbered_df = with_row_number(
        make_skewed_df(), ["key"], [desc("amount"), "step"], "place", longest
    )
    assert values(numbered_df, "step", "place") == sorted(expected)


@pytest.mark.parametrize(
    "limit", [None, 60, 1000], ids=["all split", "some split", "none split"]
)
def test_running_aggregates_include_all_preceding_rows(as_if_huge, limit):
    expected = []
    for step, key, _ in SKEWED_ROWS:
        preceding = [
            row[2] for row in SKEWED_ROWS[:step] if row[1] == key and row[2] is not None
        ]
        expected.append(
            (step, *[agg(preceding) if preceding else None for agg in (sum, max, min)])
        )
    with options({MAX_GROUP_ROWS: str(limit)}):
        oversized_groups = limit and find_oversized_groups(make_skewed_df(), ["key"])
    groups = OrderedGroups(make_skewed_df(), ["key"], ["step"], oversized_groups)
    amount = col("amount")
    aggregates = {
        "total": (F.sum, amount),
        "most": (F.max, amount),
        "least": (F.min, amount),
    }
    assert (
        values(groups.with_earlier(groups.rows, **aggregates), "step", *aggregates)
        == expected
    )


def test_skewed_group_is_spread_across_partitions(as_if_huge):
    df = OrderedGroups(make_skewed_df(), ["key"], ["step"]).rows
    assert (
        max(values(df.groupBy(spark_partition_id()).count(), "count"))
        < len(SKEWED_ROWS) / 4
    )


def test_top_n_per_group_keeps_first_row_of_each_group():
    latest_step_by_key = {key: step for step, key, _ in SKEWED_ROWS}
    assert values(
        top_n_per_group(make_skewed_df(), ["key"], [desc("step")]), "step"
    ) == sorted(latest_step_by_key.values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(as_if_huge, how):
    df = make_skewed_df()
    lookup_df = make_df("key string, label int", [("hot", 1), ("a", 2), ("unused", 3)])
    assert values(lookup(df, lookup_df, ["key"], how)) == values(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("key", ["hot", None])
def test_skewed_join_key_is_spread_across_partitions_even_if_null(
    spark, as_if_huge, key
):
    df = spark.range(400, numPartitions=16).select(lit(key).cast("string").alias("key"))
    joined_df = lookup(
        materialize(df), make_df("key string, label int", [("a", 1)]), ["key"], "left"
    )
    assert max(values(joined_df.groupBy(spark_partition_id()).count(), "count")) < 200


def test_connected_components_handles_long_chains_cycles_and_hubs(as_if_huge):
    chain = random.sample(range(100, 140), 40)
    edges = [*zip(chain, chain[1:]), (3, 2), (2, 1), (1, 3), (1, 2), (7, 7), (8, None)]
    edges += [(999, spoke) for spoke in range(500, 560)]
    expected = [(node, 1) for node in (1, 2, 3)] + [
        (node, 100) for node in sorted(chain)
    ]
    expected += [(node, 500) for node in [*range(500, 560), 999]]
    assert (
        values(connected_components(make_df("a int, b int", edges), "a", "b"))
        == expected
    )


def test_connected_components_converges_on_chain_needing_over_twelve_iterations(spark):
    edges_df = spark.range(20_000).select("id", (col("id") + 1).alias("next"))
    with options({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        components_df = connected_components(edges_df, "id", "next")
    assert values(components_df.groupBy("component").count()) == [(0, 20_001)]


@pytest.mark.parametrize("route", ["spark", "as_if_huge"])
def test_point_in_time_join_matches_brute_force(request, route):
    request.getfixturevalue(route)
    valid_intervals = [(1, 0, 2, "a"), (1, 3, 3, "b"), (1, 7, 9, "c"), (2, 2, 7, "d")]
    invalid_intervals = [(1, 5, 1, "backward"), (1, None, 9, "unbounded")]
    rows = [(key, at) for key in (1, 1, 1, 2, 3, None) for at in (None, *range(11))]
    intervals_df = make_df(
        "k int, low int, high int, v string", valid_intervals + invalid_intervals
    )
    joined_df = point_in_time_join(
        make_df("k int, at int", rows), intervals_df, ["k"], "at", "low", "high"
    )
    value_by_point = {
        (key, at): v
        for key, low, high, v in valid_intervals
        for at in range(low, high + 1)
    }
    assert Counter(values(joined_df)) == Counter(
        (*row, value_by_point.get(row)) for row in rows
    )


@pytest.mark.parametrize("other", [(9, 12), (4, 5), (0, 9)])
def test_point_in_time_join_rejects_overlapping_intervals(other):
    intervals_df = make_df(
        "k int, low int, high int", [(1, 0, 9), (1, *other), (2, 0, 9)]
    )
    with pytest.raises(CheckFailed, match=f"overlap for 1 from {other[0]}"):
        point_in_time_join(
            make_df("k int, at int", []), intervals_df, ["k"], "at", "low", "high"
        )


def test_key_range_filter_isolates_clusters_despite_outlier(spark):
    keys = [*range(100, 400), *range(70_000, 70_050), 33_333, 2**60 + 1]
    range_filter = near_keys(make_df("id bigint", zip(keys)), ranges=8)
    df = spark.range(100_000).union(spark.range(2**60, 2**60 + 3))
    assert values(df.filter(range_filter)) == sorted(keys)


@pytest.mark.parametrize("columns", [("name", "period"), ("period", "name")])
@pytest.mark.parametrize("count", [0, 1, 12])
def test_key_range_filter_retains_string_date_and_null_keys(columns, count):
    names = [None, "", "a", "same start 1", "same start 2", "ñ", "\uffff", "😀"]
    rows = [
        (name, period)
        for name in names
        for period in (None, month("0001-01"), month("2026-08"))
    ]
    keys = Random(count).sample(rows, count)
    range_filter = near_keys(
        make_df("name string, period date", keys).select(*columns), ranges=3
    )
    actual = values(make_df("name string, period date", rows).filter(range_filter))
    assert set(keys) <= set(actual) and (count > 1 or actual == keys)


def test_missing_month_yields_null_lag_and_year_to_date():
    amounts = {"2025-03": 5, "2026-01": 80, "2026-03": 90, "2026-04": 1}
    df = make_df(
        "id int, period date, v bigint", [(1, month(m), v) for m, v in amounts.items()]
    )
    timeline = Timeline("id")
    comparison_df = timeline.with_year_to_date(df, ytd="v").select(
        "v",
        "ytd",
        timeline.earlier("v", 1).alias("mom"),
        timeline.earlier("v", 12).alias("yoy"),
    )
    assert values(comparison_df) == [
        (1, None, 90, None),
        (5, None, None, None),
        (80, 80, None, None),
        (90, None, None, 5),
    ]


def test_fill_missing_months_fills_leading_inner_and_trailing_gaps():
    df = make_df(
        "id int, period date, v int",
        [(1, month("2025-12"), 1), (1, month("2026-02"), 2)],
    )
    filled_df = fill_missing_months(
        df, ["id"], MonthWindow(month("2025-11"), month("2026-03"))
    )
    assert [v for _, v in values(filled_df, "period", "v")] == [None, 1, None, 2, None]


def test_diff_uses_null_safe_equality():
    before_df = make_df("id int, v int", [(1, None), (2, None), (3, 1)])
    after_df = make_df("id int, v int", [(1, None), (2, 0), (4, None)])
    classifications = dict(
        values(keyed_diff(before_df, after_df, ["id"], ["v"]), "id", "classification")
    )
    assert classifications == {1: "identical", 2: "modified", 3: "removed", 4: "added"}
    assert have_same_rows(before_df, before_df)
    assert not have_same_rows(before_df, before_df.union(before_df))


def test_rules_differ_in_null_handling():
    df = make_df("v int", [(1,), (1,), (-1,), (None,)])
    is_positive = col("v") > 0
    rules = [
        checks.all_rows_rule("a", is_positive),
        checks.no_rows_rule("b", ~is_positive, severity="warn"),
        checks.unique_rule("c", "v"),
        checks.no_rows_rule("d", col("v") > 1),
    ]
    assert values(checks.check_rules(df, rules), "rule", "failures", "status") == [
        ("a", 2, "fail"),
        ("b", 1, "warn"),
        ("c", 1, "fail"),
        ("d", 0, "pass"),
    ]
    with pytest.raises(CheckFailed):
        checks.require_unique(df, ["v"])
