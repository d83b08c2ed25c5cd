"""Test maximal segments against brute force, and toxic passage detection on synthetic texts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import collect_by_id, make_documents, make_df, prose, words
from wellbook.llm import queries, toxicity
from wellbook.llm.corpus import read_table, sample_training_data
from wellbook.llm.segments import ExtremeValues, find_maximal_segments
from wellbook.llm.toxicity import fit_toxicity_model, score_toxicity

# Nonsense words that stand in for insults.
TOXIC_WORDS = ["grobnik", "grobnak", "snarfle", "grobnul"]


def scan(scores):
    prefix_sums = np.cumsum(scores)
    positive_indices = np.flatnonzero(np.array(scores) > 0)
    segments = find_maximal_segments(
        (prefix_sums - scores)[positive_indices], prefix_sums[positive_indices]
    )
    return [
        (positive_indices[first], positive_indices[last] + 1)
        for first, last in segments
    ]


def brute_force_segments(scores, low, high):
    """Find the shortest maximum-sum segment, then recurse on its left and right sides."""
    spans = [(i, j) for i in range(low, high) for j in range(i + 1, high + 1)]
    best = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=None
    )
    if best is None or sum(scores[best[0] : best[1]]) <= 0:
        return []
    return [
        *brute_force_segments(scores, low, best[0]),
        best,
        *brute_force_segments(scores, best[1], high),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_scan_finds_all_maximal_segments(scores):
    assert scan(scores) == brute_force_segments(scores, 0, len(scores))


def test_p_values_of_random_sequences_are_calibrated():
    sequences = np.random.default_rng(0).normal(-0.5, 1, (1000, 300))
    segment_sums = [
        [scores[i:j].sum() for i, j in scan(scores)] for scores in sequences
    ]
    null_distribution = ExtremeValues.fit(
        np.concatenate(segment_sums), sequences.size, floor=2.0
    )
    p_values = null_distribution.p_values(np.array(list(map(max, segment_sums))), 300)
    assert null_distribution.decay == pytest.approx(1, abs=0.1)
    assert np.mean(p_values < 0.1) == pytest.approx(0.1, abs=0.03)


def make_labelled_corpus():
    docs, labels = [], []
    for doc_id in range(300):
        tokens = words(100, doc_id)
        if doc_id % 5 == 0:
            tokens[20:60:10] = [TOXIC_WORDS[(doc_id + i) % 4] for i in range(4)]
        docs.append((doc_id, " ".join(tokens)))
        labels.append((doc_id, int(doc_id % 5 == 0)))
    return [*docs, (300, None), docs[0]], [*labels, (300, 0), (301, None)]


def fit(docs, labels):
    return fit_toxicity_model(
        make_documents(docs), make_df(labels, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model():
    return fit(*make_labelled_corpus())


def test_locates_all_toxic_passages_in_long_text(model):
    first = "Grobnik, snarfle ba grobnak"
    second = "SNARFLE grobnul ke grobnox"
    text = f"😀 {prose(3000, 1)} {first}. {prose(200_000, 2)} {second}"
    (row,) = score_toxicity(make_documents([(1, text)]), model).collect()
    assert row.score > 0.5
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first,
        second,
    ]


def test_clean_null_and_empty_texts_score_low(model):
    rows = [(1, prose(500, 1001)), (2, None), (3, ""), (None, "?!"), (3, "")]
    scored = score_toxicity(make_documents(rows), model).collect()
    assert len(scored) == 5 and all(
        0 < row.score < 0.1 and not row.passages for row in scored
    )
    assert score_toxicity(make_documents([]), model).collect() == []


def test_held_out_labels_do_not_affect_model(model):
    docs, labels = make_labelled_corpus()
    refit_model = fit(
        docs, [(d, 1 if zlib.crc32(str(d).encode()) % 5 == 0 else t) for d, t in labels]
    )
    assert (refit_model.intercept, refit_model.slope) == pytest.approx(
        (model.intercept, model.slope)
    )


def test_score_is_one_half_without_training_examples():
    assert (
        collect_by_id(score_toxicity(make_documents([(1, "snarfle")]), fit([], [])))[
            1
        ].score
        == 0.5
    )


def fit_reference_scorer(examples):
    """Count the examples' words in memory and return a function mapping a word to its log-odds."""
    counts = Counter()
    for label, _, text in examples:
        for word in set(re.findall(r"[^\W_]+", text.lower())):
            counts.update([("word", word, label), ("stem", word[:5], label), label])
    base_rate = (counts[1] + 1) / (counts[0] + counts[1] + 2)

    def compute_token_stats(kind, token, prior):
        clean = counts[kind, token, 0]
        toxic = counts[kind, token, 1]
        toxic_rate = (toxic + 2 * prior) / (clean + toxic + 2)
        cells = [(clean, 1 - base_rate), (toxic, base_rate)]
        g_statistic = 2 * sum(
            n * math.log(n / (clean + toxic) / expected) for n, expected in cells if n
        )
        return (
            toxic_rate,
            math.log(toxic_rate / (1 - toxic_rate) * (1 - base_rate) / base_rate),
            g_statistic >= 20,
        )

    def get_significant_log_odds(word):
        stem_rate, log_odds, is_significant = compute_token_stats(
            "stem", word[:5], base_rate
        )
        use_stem_prior = log_odds >= 2 and is_significant
        _, log_odds, is_significant = compute_token_stats(
            "word", word, stem_rate if use_stem_prior else base_rate
        )
        return (
            log_odds if log_odds >= 2 and (use_stem_prior or is_significant) else None
        )

    background_counts = [counts[label] + 1 for label in (0, 1)]
    for key, count in counts.items():
        if key not in (0, 1) and key[0] == "word" and get_significant_log_odds(key[1]):
            background_counts[key[2]] -= count
    default_log_odds = min(
        math.log(
            background_counts[1] / background_counts[0] * (1 - base_rate) / base_rate
        ),
        -1e-3,
    )
    return lambda word: get_significant_log_odds(word) or default_log_odds


def reference_segment_sums(scores):
    """Find the maximum segment sum with Kadane's algorithm, then recurse on both sides."""
    best, total, start = (0, 0, 0), 0, 0
    for end, score in enumerate(scores, start=1):
        total, start = (total + score, start) if total > 0 else (score, end - 1)
        best = max(best, (total, start, end), key=lambda segment: segment[0])
    max_sum, start, end = best
    return (
        [
            *reference_segment_sums(scores[:start]),
            max_sum,
            *reference_segment_sums(scores[end:]),
        ]
        if max_sum > 0
        else []
    )


def test_sample_corpus_scores_match_reference_scorer(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    examples = toxicity._deduplicate_examples(
        sample_training_data(docs, labels, "toxic", 40_000)
    )
    log_odds = fit_reference_scorer(examples.collect())
    model = fit_toxicity_model(docs, labels)
    scored = collect_by_id(queries.toxicity_scores(spark, sample_dir))
    for doc in docs.collect():
        scores = list(map(log_odds, re.findall(r"[^\W_]+", doc.text.lower())))
        surprisal = sum(
            max(model.chance.surprise(total, len(scores)), 0)
            for total in reference_segment_sums(scores)
        )
        expected = 1 / (
            1 + math.exp(-model.intercept - model.slope * math.log1p(surprisal))
        )
        assert scored[doc.doc_id].score == pytest.approx(expected)


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    scores = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    labelled_rows = scores.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted for row in labelled_rows if row.toxic]) > 0.8
    assert np.mean([row.predicted for row in labelled_rows if not row.toxic]) < 0.03
