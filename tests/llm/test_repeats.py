"""Test byte-level and word-level deduplication against a brute-force reference."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_by_id, make_documents, prose, words
from wellbook.llm import queries
from wellbook.llm.corpus import select_id_and_text, read_table, text_version
from wellbook.llm.passages import PartitioningConfig, find_skewed_anchors
from wellbook.llm.substring_dedup import LempelZivMatcher, remove_repeated_words
from wellbook.llm.suffix_dedup import compute_bucket_pointers, remove_repeated_bytes
from wellbook.llm.text import to_bytes

# Tiny buckets force multiple shuffles, skewed anchors and multi-block buckets.
ROUTINGS = [
    PartitioningConfig(waves=1),
    PartitioningConfig(bucket_bytes=4096, fan_out=8, waves=2),
]


def byte_units(text):
    return tuple((text or "").encode())


def word_units(text):
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def brute_force_repeats(rows, tokenize, window_size):
    """Yield each row's ID, token count, removed spans and remaining tokens."""
    first_doc_by_hash = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        tokens = tokenize(text)
        for start in range(len(tokens) - window_size + 1):
            first_doc_by_hash.setdefault(
                hash(tokens[start : start + window_size]), doc_id
            )
    for doc_id, text in rows:
        tokens = tokenize(text)
        mask = bytearray(len(tokens))
        for start in range(len(tokens) - window_size + 1 if doc_id is not None else 0):
            if first_doc_by_hash[hash(tokens[start : start + window_size])] < doc_id:
                mask[start : start + window_size] = b"x" * window_size
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        yield doc_id, len(tokens), spans, [
            token for token, masked in zip(tokens, mask) if not masked
        ]


def make_edge_case_corpus():
    rng = random.Random(1)
    base_texts = [prose(40, seed) for seed in range(6)]
    rows = []
    for doc_id in rng.sample(range(-60, 60), 90):
        fragments = [
            rng.choice(base_texts)[rng.randrange(150) :][: rng.randrange(250)]
            for _ in "abc"
        ]
        rows.append(
            (
                doc_id,
                rng.choice([" ", "\t\n", ""]).join(
                    [*fragments, prose(9, doc_id + 100)]
                ),
            )
        )
    rows += [(100 + i, base_texts[0]) for i in range(40)]
    rows += [
        (200, None),
        (201, ""),
        (202, " \n"),
        (None, base_texts[1]),
        (2**62, base_texts[2] + "😀\0"),
    ]
    rows += [
        (203, "la " * 500),
        (204, "la " * 90),
        (205, "a" * 900),
        (206, "b" + "a" * 70),
    ]
    return [
        *rows,
        rows[0],
        (207, base_texts[3]),
        (207, prose(70, 7) + " " + base_texts[4]),
    ]


def count_result_rows(result):
    return Counter(
        (row[0], row[1], tuple(map(tuple, row.spans)), row.kept) for row in result
    )


@pytest.mark.parametrize("routing", ROUTINGS)
def test_byte_dedup_matches_brute_force(routing):
    rows = make_edge_case_corpus()
    expected = Counter(
        (*row[:3], bytes(row[3])) for row in brute_force_repeats(rows, byte_units, 50)
    )
    assert (
        count_result_rows(
            remove_repeated_bytes(make_documents(rows), 50, routing).collect()
        )
        == expected
    )


@pytest.mark.parametrize("routing", ROUTINGS)
def test_word_dedup_matches_brute_force(routing):
    rows = make_edge_case_corpus()
    expected = Counter(
        (*row[:3], " ".join(row[3]))
        for row in brute_force_repeats(rows, word_units, 13)
    )
    assert (
        count_result_rows(
            remove_repeated_words(make_documents(rows), 13, routing).collect()
        )
        == expected
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0é", max_size=40), min_size=1, max_size=6), st.integers(8, 21)
)
def test_bucket_pointers_order_suffixes_by_prefix(texts, depth):
    data, offsets = to_bytes(pa.array([*texts, texts[0][1:], "a" * 30]))
    pointers = compute_bucket_pointers(data, offsets, depth)
    starts = [
        i
        for low, high in zip(offsets, offsets[1:])
        for i in range(low, high - depth + 1)
    ]
    prefixes = [data[start : start + depth].tobytes() for start in starts]
    ranks = {prefix: rank for rank, prefix in enumerate(sorted(set(prefixes)))}
    actual_ranks = np.unique(pointers[starts], return_inverse=True)[1]
    assert actual_ranks.tolist() == [ranks[prefix] for prefix in prefixes]


def test_detects_duplicate_window_across_lz_factor_boundary():
    rows = [(1, "a b c d x"), (2, "y c d e z"), (3, "q a b c d e r"), (4, "a b q d e")]
    result = collect_by_id(remove_repeated_words(make_documents(rows), 3))
    assert [result[doc_id].kept for doc_id in (1, 2, 3, 4)] == [
        rows[0][1],
        rows[1][1],
        "q r",
        rows[3][1],
    ]


def test_matches_require_min_length_and_do_not_span_documents():
    text = "".join(map(chr, range(33, 123)))
    rows = [
        (1, text[:60]),
        (2, text[60:]),
        (3, text[:49]),
        (4, text[10:]),
        (5, text[:60] * 2),
    ]
    result = collect_by_id(remove_repeated_bytes(make_documents(rows)))
    assert [result[doc_id].spans for doc_id in range(1, 6)] == [
        [],
        [],
        [],
        [(0, 50)],
        [(0, 120)],
    ]


def test_detects_duplicates_at_end_of_very_long_texts():
    long_text = " ".join(words(300_000, 1))
    suffix = " ".join(words(20, 2))
    docs = make_documents(
        [(1, f"{long_text} {suffix}"), (2, f"{'x' * 1_000_000}!\n{suffix}")]
    )
    assert collect_by_id(remove_repeated_words(docs))[2].spans == [(1, 21)]
    assert (
        collect_by_id(remove_repeated_bytes(docs))[2].kept == b"x" * 1_000_000 + b"!\n"
    )


def test_phrase_in_distinct_contexts_is_skewed_but_exact_duplicates_are_not():
    def count_skewed_anchors(texts):
        docs = select_id_and_text(make_documents(enumerate(texts))).withColumn(
            "version", text_version()
        )
        return len(
            find_skewed_anchors(
                docs, LempelZivMatcher(13), PartitioningConfig(bucket_bytes=8192)
            )
        )

    phrase = " ".join(words(12, 0))
    assert count_skewed_anchors(
        f"{prose(10, seed)} {phrase} {prose(10, -seed)}" for seed in range(1, 200)
    )
    assert not count_skewed_anchors([prose(50, 1)] * 200)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(remove):
    assert remove(make_documents([])).collect() == []


def test_sample_corpus_reports_match_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert sorted(
        map(tuple, queries.repeated_bytes(spark, sample_dir).collect())
    ) == sorted(
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            sha256(bytes(remaining)).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_repeats(
            rows, lambda text: text.encode(), 50
        )
    )
    assert sorted(
        map(tuple, queries.repeated_words(spark, sample_dir).collect())
    ) == sorted(
        (
            doc_id,
            size,
            size - len(remaining),
            sha256(" ".join(remaining).encode()).hexdigest(),
        )
        for doc_id, size, _, remaining in brute_force_repeats(rows, word_units, 13)
    )
