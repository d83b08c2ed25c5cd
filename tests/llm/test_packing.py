"""Tests for tokenization and sequence packing against reference tokenizer and best-fit results."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import make_documents, make_df, prose
from tests.test_resilience import inject_task_failures
from wellbook.llm import packing, queries
from wellbook.llm.corpus import read_table
from wellbook.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit,
    pack_pieces,
)
from wellbook.llm.queries import VOCABULARY_FILE
from wellbook.llm.tokenization import (
    TOKEN_ID_DTYPE,
    CachingEncoder,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)

SMALL_PACKING_CONFIG = PackingConfig(capacity=100, group_items=16, fan_in=4)


@cache
def tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def forgetful_encoder(name):
    return CachingEncoder(
        Path(resolve_tokenizer_path(name)).read_text("utf-8"), known_words=30
    )


def reference_token_ids(text, name=VOCABULARY_FILE):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def reference_best_fit(lengths, capacity):
    loads, bins = [], []
    for length in lengths:
        candidate_bins = [
            index for index, load in enumerate(loads) if load + length <= capacity
        ]
        bins.append(max(candidate_bins, key=loads.__getitem__, default=len(loads)))
        loads += [0] * (bins[-1] == len(loads))
        loads[bins[-1]] += length
    return bins


def make_pieces(lengths):
    rows = [(length, index % 50, "x") for index, length in enumerate(lengths)]
    return make_df(rows, "length long, row long, bin string")


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length or 0))
    for offsets, lengths in (zip(*sorted(pieces)) for pieces in sequences.values()):
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= capacity
    return len(sequences)


FRAGMENTS = [
    *" \t\n\r\v\f\x1c\x85\xa0\u3000\u0301ΣİAe1'.",
    "'s",
    "the",
    "<|endoftext|>",
    "😀",
]
TEXTS = st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join))


@pytest.mark.parametrize(
    "name, splits_words", [(VOCABULARY_FILE, True), ("byte_bpe_50k.json", False)]
)
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_caching_encoder_matches_reference_tokenizer(name, splits_words, texts):
    ids, counts = forgetful_encoder(name).encode(pa.array(texts))
    expected = [reference_token_ids(text, name) for text in texts]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected
    assert forgetful_encoder(name).splits_words == splits_words


@given(st.lists(st.integers(0, 10), max_size=30))
def test_best_fit_picks_first_fullest_bin_that_fits(lengths):
    assert best_fit(lengths, 10)[0].tolist() == reference_best_fit(lengths, 10)


def test_packed_sequences_round_trip_every_document():
    rows = [(doc_id, prose(doc_id, doc_id)) for doc_id in range(40)] + [
        (40, None),
        (None, "no id"),
    ]
    rows += [(41, prose(30_000, 1)), (42, "a " * 511), (43, "a " * 512), rows[7]]
    pieces = tokenize_into_pieces(
        make_documents(rows), resolve_tokenizer_path(VOCABULARY_FILE), 512, end_id=1
    )
    actual = Counter()
    for row in assemble_sequences(
        pack_pieces(pieces, PackingConfig(512, group_items=64))
    ).collect():
        ids = np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()
        assert len(ids) == row.length <= 512
        actual.update(
            (p.doc_id, p.piece, *ids[p.offset :][: p.length]) for p in row.pieces
        )
    encoded = [(doc_id, [*reference_token_ids(text), 1]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, start // 512, *ids[start : start + 512])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 512)
    )


def test_tree_packing_merges_underfilled_bins_across_groups():
    assert (
        validate_and_count_sequences(
            pack_pieces(make_pieces([1] * 96), SMALL_PACKING_CONFIG).collect(), 100
        )
        == 1
    )
    lengths = [
        min(100, 1 + int(x)) for x in np.random.default_rng(0).exponential(25, 3000)
    ]
    packed = pack_pieces(
        make_pieces(lengths), PackingConfig(100, group_items=200, fan_in=4)
    ).collect()
    reference_bin_count = len(
        set(reference_best_fit(sorted(lengths, reverse=True), 100))
    )
    assert sorted(row.length for row in packed) == sorted(lengths)
    assert validate_and_count_sequences(packed, 100) <= 1.005 * reference_bin_count


def test_group_size_stays_bounded_when_bins_cannot_be_merged():
    with patch.object(packing, "_pack_groups", wraps=packing._pack_groups) as pack_spy:
        assert (
            validate_and_count_sequences(
                pack_pieces(make_pieces([60] * 250), SMALL_PACKING_CONFIG).collect(),
                100,
            )
            == 250
        )
    sizes_per_level = [
        call.args[0].groupBy("group").count().collect()
        for call in pack_spy.call_args_list
    ]
    assert [
        (len(groups), max(size for _, size in groups)) for groups in sizes_per_level
    ] == [(16, 16), (4, 16), (1, 16)]


def test_packing_is_deterministic_under_task_retries_and_repartitioning(as_if_huge):
    pieces = make_pieces(random.Random(0).choices([None, 0, 7, 30, 30, 55, 100], k=60))
    flaky_pieces = inject_task_failures(pieces.repartition(3, "length"))
    baseline, retried = (
        pack_pieces(df, SMALL_PACKING_CONFIG).collect() for df in (pieces, flaky_pieces)
    )
    assert Counter(baseline) == Counter(retried) and validate_and_count_sequences(
        baseline, 100
    )
    assert Counter(row[:3] for row in baseline) == Counter(pieces.collect())


def test_empty_input_returns_no_rows_and_oversized_piece_raises():
    empty_df = tokenize_into_pieces(
        make_documents([]), resolve_tokenizer_path(VOCABULARY_FILE), 100, end_id=1
    )
    assert pack_pieces(empty_df, SMALL_PACKING_CONFIG).collect() == []
    with pytest.raises(Exception, match="from 0 to 100"):
        pack_pieces(make_pieces([101]), SMALL_PACKING_CONFIG)


def test_sample_corpus_packs_into_minimum_number_of_sequences(spark, sample_dir):
    expected = []
    for doc in read_table(spark, sample_dir, "documents").collect():
        ids = np.array([*reference_token_ids(doc.text), 1], "<u4")
        for piece, piece_ids in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            expected.append(
                (doc.doc_id, piece, 4096 * piece, len(piece_ids), zlib.crc32(piece_ids))
            )
    packed = queries.packed_pieces(spark, sample_dir).collect()
    assert sorted(row[:5] for row in packed) == sorted(expected)
    assert validate_and_count_sequences(packed, 4096) == -(
        -sum(row.length for row in packed) // 4096
    )
