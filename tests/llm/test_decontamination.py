"""Decontamination tests using synthetic benchmark items, inserted verbatim or reparameterised."""

import random
import re
from collections import defaultdict
from itertools import groupby
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    VOCABULARY,
    collect_by_id,
    make_documents,
    make_df,
    prose,
)
from wellbook.llm import decontamination, queries
from wellbook.llm.bloom import BloomFilter
from wellbook.llm.corpus import read_table
from wellbook.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    flag_contaminated,
)

QUESTION_TEMPLATE = "{} rides {} in {} and gives {} a lift. How far does {} ride with {} if they keep that pace?"
QUESTION = QUESTION_TEMPLATE.format("Mia", "12 km", "3 hours", "Noah", "Mia", "Noah")
SERIES_QUESTION = "Continue 2, 3, 5, 7, 11, 13, 17, 19, 23, 29"


def benchmark(
    texts=(
        QUESTION,
        QUESTION,
        SERIES_QUESTION,
        "why is the sky blue",
        "yes",
        None,
        prose(60, 7),
    )
):
    return make_df(
        [(texts.index(text), text) for text in texts], "item_id long, text string"
    )


CASES = {
    "verbatim": (QUESTION, (0, False)),
    "shouted and reflowed": (QUESTION.upper().replace(" ", "!!\n"), (0, False)),
    "other numbers and units": (
        QUESTION_TEMPLATE.format(
            "mia", "1,200.5 miles", "twenty-two days", "noah", "mia", "noah"
        ),
        (0, True),
    ),
    "other names too": (
        QUESTION_TEMPLATE.format("Tom Lee", "9m", "4 min", "Zoé", "Tom Lee", "Zoé"),
        (0, True),
    ),
    "inconsistent slots": (
        QUESTION_TEMPLATE.format("Ann", "5 km", "6 hours", "Bo", "Cy", "Di"),
        None,
    ),
    "a few shared words": ("Mia rides 12 km in 3 hours and gives up.", None),
    "mostly numbers": (SERIES_QUESTION, (2, False)),
    "any other numbers": ("Continue 1, 2, 3, 4, 5, 6, 7, 8, 9, 10", None),
    "a short item": ("Why is the sky blue?", (3, False)),
    "a tiny item": ("yes", None),
    "part of a long item": (" ".join(prose(60, 7).split()[20:40]), (6, False)),
}


@pytest.fixture(scope="module")
def flagged():
    texts = [f"{prose(30, 1)}\n{text}\n{prose(30, 2)}" for text, _ in CASES.values()]
    return collect_by_id(
        flag_contaminated(make_documents(enumerate(texts)), benchmark())
    )


@pytest.mark.parametrize("doc, case", list(enumerate(CASES)))
def test_contamination_flags_match_expected(flagged, doc, case):
    row, expected = flagged[doc], CASES[case][1]
    assert (row.contaminated, row.n_items) == (bool(expected), int(bool(expected)))
    assert (row.item_id, row.reparameterised) == (expected or (None, None))


def test_handles_edge_case_rows_and_match_at_end_of_long_text():
    rows = [
        (1, None),
        (2, ""),
        (3, QUESTION),
        (3, QUESTION),
        (None, QUESTION),
        (None, "clean"),
    ]
    rows += [(4, f"{prose(200_000, 3)} {QUESTION}"), (5, "why is the"), (6, "sky blue")]
    clean_df = drop_contaminated(make_documents(rows), benchmark())
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert {row[:2] for row in clean_df.collect()} == {*rows[:2], rows[5], *rows[7:]}


def test_passage_shared_by_many_items_and_documents_is_checked_once():
    shared_prefix = "read the question below with care and then pick the one answer that fits it best"
    items = benchmark([f"{shared_prefix} {prose(20, seed)}" for seed in range(30)])
    rows = [
        (doc_id, f"{prose(doc_id, 100 + doc_id)} so {shared_prefix} now")
        for doc_id in range(200)
    ]

    def count_checked_windows(docs):
        original = decontamination._matched_items
        with patch.object(decontamination, "_matched_items", wraps=original) as spy:
            assert {
                row.n_items for row in flag_contaminated(docs, items).collect()
            } == {30}
        return spy.call_args.args[0].count()

    assert count_checked_windows(make_documents(rows)) == count_checked_windows(
        make_documents(rows[:1])
    )


def test_finds_all_items_per_document_with_salted_joins(as_if_huge):
    reparameterised = CASES["other names too"][0]
    rows = [
        (1, f"{QUESTION} {prose(9, 1)} {SERIES_QUESTION}"),
        (2, reparameterised),
        (3, prose(40, 2)),
    ]
    rows += [(doc_id, QUESTION) for doc_id in (4, 4, 5, 6, 7)]
    matches = (
        find_benchmark_items(make_documents(rows), benchmark())
        .drop("version")
        .collect()
    )
    verbatim = [(doc_id, 0, 1, 1.0, False) for doc_id in (1, 4, 5, 6, 7)]
    assert sorted(matches) == sorted(
        [*verbatim, (1, 2, 1, 1.0, False), (2, 0, 1, 1.0, True)]
    )


def test_matches_short_and_value_heavy_items():
    # Each case is (benchmark item, matching text, similar text that must not match).
    cases = [
        ("What is 15% of $80?", "so what is 7% of €120", "What is left of $80?"),
        (
            "Mia has $12, Tom has $7, Ann has $9. Who has most?",
            "Lea has $3, Bob has $40, Kim has $8. Who has most?",
            "Lea has $3, Bob has $40, Kim has $8.",
        ),
        (
            "Mia ran 12 km in 3 hours. Tom ran 9 km in 2 hours. Who was faster?",
            "Jo ran 5 miles in 40 minutes. Al ran 6 miles in 50 minutes. Who was faster?",
            "Jo ran 5 miles in 40 minutes.",
        ),
        (
            "name the largest ocean",
            "now name the largest ocean there is",
            "name the largest lake",
        ),
        (
            "地球上最大的海洋是什么？",
            "请问地球上最大的海洋是什么呢",
            "地球上最大的湖是什么？",
        ),
        ("Define entropy.", "Task: define entropy!", "we define entropy as"),
    ]
    texts = [
        f"{prose(20, 1)} {text} {prose(20, 2)}" for case in cases for text in case[1:]
    ]
    items = benchmark([*(case[0] for case in cases), "Yes", "?!", None])
    flagged_df = flag_contaminated(
        make_documents(enumerate([*texts, "yes.", "Oh. Yes."])), items
    )
    assert {
        doc_id: row.item_id
        for doc_id, row in collect_by_id(flagged_df).items()
        if row.contaminated
    } == {2 * item_id: item_id for item_id in range(7)}
    assert [
        row.found for row in decontamination.item_reach(items).sort("item_id").collect()
    ] == [
        *["anywhere"] * 5,
        "only as a sentence",
        "only as a whole text",
        "nowhere",
        "nowhere",
    ]


def generate_template_variants(count, seed):
    rng = random.Random(seed)
    for _ in range(count):
        rider, passenger = map(str.capitalize, rng.sample(VOCABULARY, 2))
        distance, time = rng.sample(range(2, 99), 2)
        yield QUESTION_TEMPLATE.format(
            rider, f"{distance} km", f"{time} hours", passenger, rider, passenger
        )


def test_items_sharing_a_template_do_not_fan_out_the_join():
    lookup, join_counts = decontamination.lookup, []

    def counting_lookup(rows, table, on):
        if "item_slots" in table.columns:
            join_counts.append((rows.count(), lookup(rows, table, on).count()))
        return lookup(rows, table, on)

    docs = make_documents(enumerate(generate_template_variants(1000, 1)))
    items = benchmark(list(generate_template_variants(200, 2)))
    with patch.object(decontamination, "lookup", counting_lookup):
        results = {row[1:] for row in flag_contaminated(docs, items).collect()}
    ((window_count, pair_count),) = join_counts
    assert (
        results == {(True, 200, 0, 1.0, True)}
        and pair_count == window_count < 40 * 1000
    )


def reference_template(text, slot_types):
    """Return a text's template symbols and slot values.

    Assumes the text has no units, spelled-out numbers or sentence openers.
    """

    def get_slot_type(word):
        slot_type = (
            "number" if word.isdigit() else "name" if word[0].isupper() else None
        )
        return slot_type if slot_type in slot_types else None

    tokens = []
    for slot, group in groupby(re.findall(r"\w+", text), get_slot_type):
        group = [word.lower() for word in group]
        tokens += (
            [(slot, (slot, *sorted(group)))]
            if slot
            else [(word, None) for word in group]
        )
    return [symbol for symbol, _ in tokens], [value for _, value in tokens]


def reference_coverage(doc, item, slot_types):
    """Compute coverage by brute force, comparing every item window at every document position."""
    (doc_symbols, doc_values), (item_symbols, item_values) = reference_template(
        doc, slot_types
    ), reference_template(item, slot_types)
    positions_by_offset = defaultdict(set)
    for start in range(max(len(item_symbols) - 7, 1)):
        end = min(start + 8, len(item_symbols))
        while item_values[start:end].count(None) < 4 and end - start < len(
            item_symbols
        ):
            start, end = (
                (start, end + 1) if end < len(item_symbols) else (start - 1, end)
            )
        for position in range(len(doc_symbols)):
            if (
                doc_symbols[position : position + end - start]
                == item_symbols[start:end]
            ):
                positions_by_offset[position - start].update(range(start, end))

    def is_consistent(substitutions, min_distinct_ratio):
        return all(
            len(set(side)) >= min_distinct_ratio * len(substitutions)
            for side in zip(*substitutions)
        )

    matched = set()
    for offset, positions in positions_by_offset.items():
        substitutions = {
            (item_values[p], doc_values[p + offset])
            for p in positions
            if item_values[p]
        }
        if is_consistent(substitutions, 0.8) and is_consistent(
            {s for s in substitutions if s[0][0] == "name"}, 1
        ):
            matched |= positions
    return (
        len(matched) / len(item_symbols)
        if len(matched) >= min(13, len(item_symbols))
        else 0
    )


def test_random_variants_match_reference_template_matcher():
    rng = random.Random(0)
    word_pools = [
        VOCABULARY[:6],
        VOCABULARY[:6],
        ["Ana", "Bo", "Cy", "Di"],
        list("123456"),
    ]

    def mutate(word):
        pool = next(pool for pool in word_pools if word in pool)
        return rng.choice(
            rng.choices([[word], pool, rng.choice(word_pools)], [30, 3, 1])[0]
        )

    items = [
        [
            rng.choice(word_pools[0] if position % 3 == 1 else rng.choice(word_pools))
            for position in range(length)
        ]
        for length in (8, 9, 12, 15, 20, 30)
    ]
    value_swaps = dict(zip(["Ana", "Bo", "1", "2"], ["Bo", "Ana", "2", "1"]))
    docs = [
        [mutate(swaps.get(w, w)) for w in rng.choice(items)]
        for swaps in [{}, value_swaps] * 150
    ]
    items, docs = ([" ".join(words) for words in texts] for texts in (items, docs))
    slot_type_sets = [(), ("number",), ("number", "name")]
    expected = {
        (doc_id, item_id): coverage
        for doc_id, doc_text in enumerate(docs)
        for item_id, item_text in enumerate(items)
        if (
            coverage := max(
                reference_coverage(doc_text, item_text, slot_types)
                for slot_types in slot_type_sets
            )
        )
    }
    matches = find_benchmark_items(
        make_documents(enumerate(docs)), benchmark(items)
    ).collect()
    assert {(row.doc_id, row.item_id): row.coverage for row in matches} == expected
    assert 100 < len(expected) < 250


def test_breaks_coverage_ties_by_smallest_item_id():
    (row,) = flag_contaminated(
        make_documents([(1, f"{SERIES_QUESTION}. {QUESTION}")]), benchmark()
    ).collect()
    assert (row.n_items, row.item_id, row.coverage) == (2, 0, 1.0)


def test_empty_tables():
    assert flag_contaminated(make_documents([]), benchmark()).collect() == []
    assert (
        drop_contaminated(
            make_documents([(1, QUESTION), (2, "")]), benchmark(())
        ).count()
        == 2
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)
    bloom_filter = BloomFilter.of(
        make_df(zip(hashes[:1000].tolist()), "key long"), "key"
    )
    hit_indices = bloom_filter.passing(hashes.view(np.uint64))
    assert hit_indices[:1000].tolist() == list(range(1000)) and len(hit_indices) < 1020


def test_sample_corpus_is_consistent_with_substring_search(spark, sample_dir):
    def normalise(text):
        return "".join(filter(str.isalpha, text.lower()))

    items = [
        normalise(row.text)
        for row in read_table(spark, sample_dir, "benchmark").collect()
    ]
    docs = {
        r.doc_id: normalise(r.text)
        for r in read_table(spark, sample_dir, "documents").collect()
    }
    full_match_ids = {
        doc_id for doc_id, text in docs.items() if any(item in text for item in items)
    }
    shingles = [
        item[start : start + 30]
        for item in items
        for start in range(0, len(item) - 30, 10)
    ]
    partial_match_ids = {
        doc_id
        for doc_id, text in docs.items()
        if any(shingle in text for shingle in shingles)
    }
    contaminated = collect_by_id(
        queries.benchmark_contamination(spark, sample_dir).filter("contaminated")
    )
    assert full_match_ids and full_match_ids <= set(contaminated) <= partial_match_ids
