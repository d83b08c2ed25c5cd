"""Tests for the prefix trie against brute-force prefix enumeration. All conversations are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, split

from tests.llm.support import make_df
from tests.test_resilience import inject_task_failures
from wellbook.llm import prefix_trie, queries
from wellbook.llm.corpus import read_table
from wellbook.llm.prefix_trie import build_prefix_trie
from wellbook.llm.range_minima import SparseTable
from wellbook.llm.turn_bands import split_into_bands


def make_turns(rows):
    df = make_df(rows, "conv_id long, turn int, role string, text string")
    conflicting_columns = ["depth", "path", "step", "first", "band", "row"]
    return df.withColumns(dict.fromkeys(conflicting_columns, lit("extra")))


def brute_force_trie_nodes(rows, empty_conv_ids=()):
    paths = defaultdict(tuple, dict.fromkeys(empty_conv_ids, ()))
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is not None, row[1] or 0)
    ):
        if conv_id is not None:
            paths[conv_id] += ((role or "", text or ""),)
    members = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    parents = [prefix[:-1] for prefix in members if prefix]
    leaves = members.keys() - set(parents)

    def build_node_row(prefix, conv_ids):
        subtree = [other for other in members if other[: len(prefix)] == prefix]
        saved_tokens = sum(
            (len(members[node]) - 1) * len(node[-1][1]) for node in subtree if node
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if paths[conv_id] == prefix
        )
        position = conv_ids[0], len(prefix), members[prefix[:-1]][0] if prefix else None
        counts = len(conv_ids), parents.count(prefix), len(leaves.intersection(subtree))
        return (
            *position,
            *counts,
            saved_tokens,
            sha256(terminal_ids.encode()).hexdigest(),
        )

    return sorted(build_node_row(*node) for node in members.items())


@given(st.lists(st.integers(-1, 4), min_size=1, max_size=40), st.integers(-1, 5))
def test_sparse_table_matches_linear_scan(values, threshold):
    table = SparseTable(np.array(values))
    count = len(values)
    positions = np.arange(count + 1)
    indices_below = [i for i, value in enumerate(values) if value < threshold]
    assert table.next_below(positions, threshold).tolist() == [
        min([i for i in indices_below if i >= position], default=count)
        for position in positions
    ]
    assert table.last_below(positions, threshold).tolist() == [
        max([i for i in indices_below if i < position], default=-1)
        for position in positions
    ]
    starts, ends = np.triu_indices(count + 1, 1)
    assert table.minimum(starts, ends).tolist() == [
        min(values[i:j]) for i, j in zip(starts, ends)
    ]


def make_branching_rows():
    rng, rows = random.Random(0), []
    for conv_id in rng.sample(range(-50, 1000), 150):
        is_duplicate = rng.random() < 0.4
        for turn in range(3 if is_duplicate else rng.randint(1, 6)):
            text = (
                "hi"
                if is_duplicate
                else rng.choice(["hi", "hi", "hi", "é😀", "", None])
            )
            rows.append((conv_id, turn or None, ["user", None][turn % 2], text))
    rows += [(2000, 1, "ab", "c"), (2001, 1, "a", "bc"), (None, 1, "user", "hi")]
    rows += [(conv_id, 1, "user", "long " * 200_000) for conv_id in (2002, 2002, 2003)]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize("block_rows", [1, 5, 1000])
def test_nodes_are_independent_of_block_size(block_rows):
    rows = make_branching_rows()
    conv_ids_df = make_df([(3000,), (-99,), (2000,), (None,)], "conv_id long")
    trie = build_prefix_trie(make_turns(rows), conv_ids_df, block_rows=block_rows)
    assert sorted(trie.report().collect()) == brute_force_trie_nodes(rows, [3000, -99])


@pytest.mark.parametrize(("band_turns", "block_rows"), [(1, 1000), (2, 3), (3, 1000)])
def test_nodes_are_independent_of_band_depth(band_turns, block_rows):
    rows = make_branching_rows()
    conv_ids_df = make_df([(3000,), (2000,)], "conv_id long")
    trie = build_prefix_trie(
        make_turns(rows), conv_ids_df, block_rows=block_rows, band_turns=band_turns
    )
    assert sorted(trie.report().collect()) == brute_force_trie_nodes(rows, [3000])


def test_skewed_conversation_is_split_into_bounded_bands(as_if_huge):
    texts = {
        1: "a" * 90,
        2: "a" * 8,
        3: "a" * 9 + "bb",
        4: "b" + "a" * 15,
        5: "a" * 16 + "b",
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id in texts
        for turn, text in enumerate(texts[conv_id])
    ]
    segments = split_into_bands(make_turns(rows), None, None, band_turns=8)
    assert max(len(row.tokens) for row in segments.collect()) == 10
    trie = build_prefix_trie(make_turns(rows), band_turns=8)
    assert sorted(trie.report().collect()) == brute_force_trie_nodes(rows)


def test_nodes_are_unchanged_by_task_retries_and_salted_joins(as_if_huge):
    rows = make_branching_rows()[:120]
    assert sorted(
        build_prefix_trie(inject_task_failures(make_turns(rows))).report().collect()
    ) == brute_force_trie_nodes(rows)


def test_duplicate_conversations_are_distributed_across_blocks():
    duplicates = make_turns((conv_id, 0, "user", "hi") for conv_id in range(100))
    paths = split_into_bands(duplicates, None, None, band_turns=64)
    block_sizes = prefix_trie._partition_into_blocks(paths, 10).groupBy("block").count()
    assert max(size for _, size in block_sizes.collect()) == 11


def test_tied_turns_end_at_same_node_and_token_count_is_configurable():
    rows = [(1, 0, "a", "x y"), (1, 0, "b", "z"), (2, 7, "b", "z"), (2, 7, "a", "x y")]
    trie = build_prefix_trie(make_turns(rows), tokens=F.size(split("text", " ")))
    terminal_nodes = trie.ends.select(explode("conv_ids"), "first", "depth")
    assert sorted(terminal_nodes.collect()) == [(1, 0, 2), (2, 0, 2)]
    assert trie.nodes.filter("depth = 0").first().saved_tokens == 3


def test_handles_long_conversations_and_empty_input():
    rows = [
        (num_turns, turn, "user", "ab")
        for num_turns in (5000, 3000)
        for turn in range(num_turns)
    ]
    nodes = {
        row.depth: row for row in build_prefix_trie(make_turns(rows)).nodes.collect()
    }
    assert (len(nodes), nodes[0].saved_tokens, nodes[0].n_leaves) == (5001, 6000, 1)
    assert build_prefix_trie(make_turns([])).report().collect() == []


def test_sample_conversations_match_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "conversations").collect()
    assert sorted(
        queries.shared_openings(spark, sample_dir).collect()
    ) == brute_force_trie_nodes(rows)
