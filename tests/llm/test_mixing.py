"""Tests for domain posteriors and the sampling rates that match a target mixture."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    make_documents,
    make_df,
)
from wellbook.llm import queries
from wellbook.llm.corpus import read_table
from wellbook.llm.mixing import (
    predict_domain_memberships,
    fit_domains,
    fit_mixture,
    resample,
)
from wellbook.llm.stages import LANGUAGE_WEIGHTS


def make_examples(rows):
    return make_df(rows, "text string, domain string")


@pytest.fixture(scope="module")
def model():
    rows = [("def def def tale", "code"), ("tale tale tale def", "story"), ("x", None)]
    return fit_domains(make_examples(rows))


def make_corpus():
    """Build an imbalanced corpus of many stories, some code, and short ambiguous texts."""
    texts = ["tale " * 100] * 300 + ["def " * 100] * 60 + ["def tale def", "tale"] * 200
    return make_documents(enumerate(texts))


def expected_tokens(mixture):
    totals = Counter()
    for row in mixture.rates.collect():
        totals.update(
            {k: row.rate * row.n_tokens * p for k, p in row.posteriors.items()}
        )
    return totals


def test_posteriors_match_hand_computed_values(model):
    rows = [
        (1, "def"),
        (1, "def"),
        (2, "def tale\ndef  def"),
        (3, "new"),
        (4, None),
        (None, ""),
    ]
    memberships = collect_by_id(predict_domain_memberships(make_documents(rows), model))
    assert all(
        memberships[doc_id].posteriors == pytest.approx([3.1 / 4.2, 1.1 / 4.2])
        for doc_id in (1, 2)
    )
    assert all(memberships[doc_id].posteriors == [0.5, 0.5] for doc_id in (3, 4, None))
    assert [memberships[doc_id][2:4] for doc_id in (1, 2, 3, 4)] == [
        (2, 1),
        (1, 4),
        (1, 1),
        (1, 0),
    ]


def test_expected_tokens_match_targets(model):
    weights = {"code": 3, "story": 2, "absent": 9}
    mixture = fit_mixture(make_corpus(), model, weights, total_tokens=20_000)
    assert mixture.target_tokens == pytest.approx({"code": 12_000, "story": 8_000})
    assert expected_tokens(mixture) == pytest.approx(mixture.target_tokens, rel=1e-3)
    assert mixture.missed == ["absent"]


def test_soft_membership_rates_match_least_squares_solution(model):
    docs = make_documents([(1, "def"), (2, "tale")])
    rates = collect_by_id(fit_mixture(docs, model, {"code": 0.6, "story": 0.4}).rates)
    expected = np.linalg.solve(np.array([[3.1, 1.1], [1.1, 3.1]]) / 4.2, [1.2, 0.8])
    assert [rates[1].rate, rates[2].rate] == pytest.approx(expected, abs=2e-3)


def test_rates_are_clipped_to_bounds_when_target_is_infeasible(model):
    mixture = fit_mixture(make_corpus(), model, {"code": 1, "story": 0}, max_rate=2)
    rates = collect_by_id(mixture.rates)
    assert (rates[0].rate, rates[0].copies, rates[300].rate, rates[300].copies) == (
        0,
        0,
        2,
        2,
    )
    assert mixture.expected_tokens["code"] < 0.4 * mixture.target_tokens["code"]


def test_active_bounds_give_bounded_least_squares_optimum_and_report_missed_targets(
    model,
):
    texts = [
        "def " * 9,
        "def tale def " * 3,
        "def tale " * 8,
        "tale tale def " * 3,
        "tale " * 30,
    ]
    mixture = fit_mixture(
        make_documents(enumerate(texts)), model, {"code": 3, "story": 1}, max_rate=2
    )
    rows = mixture.rates.sort("doc_id").collect()
    tokens = np.array(
        [[row.n_tokens * row.posteriors[d] for row in rows] for d in model.domains]
    )
    scale = tokens.sum(axis=1, keepdims=True) ** -0.5
    matrix = scale * tokens
    targets = scale[:, 0] * list(mixture.target_tokens.values())
    candidates = []
    for active_bounds in product([0, 2, np.nan], repeat=len(rows)):
        is_free, rates = np.isnan(active_bounds), np.nan_to_num(
            np.array(active_bounds, float)
        )
        rates[is_free] = np.linalg.lstsq(matrix[:, is_free], targets - matrix @ rates)[
            0
        ]
        candidates.append(rates.clip(0, 2))
    best_rates = min(
        candidates, key=lambda rates: np.linalg.norm(matrix @ rates - targets)
    )
    assert {0, 2} < set(best_rates) and [row.rate for row in rows] == pytest.approx(
        best_rates, abs=0.01
    )
    assert mixture.missed == ["code", "story"]


def test_long_text_is_not_truncated_and_existing_copy_column_is_preserved(model):
    docs = make_documents([(1, "tale " * 300_000)]).withColumn("copy", lit("mine"))
    mixture = fit_mixture(docs, model, {})
    assert mixture.rates.first()[2:5] == (
        300_000,
        {"code": pytest.approx(0), "story": 1},
        1,
    )
    assert resample(docs, mixture).select("copy", "_copy").collect() == [("mine", 1)]


def test_domain_column_is_configurable_and_ties_resolve_to_first_domain(
    spark, tmp_path
):
    rows = [(1, "def", "web"), (2, "tale", "books"), (3, "unknown", None)]
    docs = make_df(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id").write.parquet(f"{tmp_path}/labels.parquet")
    weights = {"web": 1, "books": 1, "news": 1}
    tied_row = collect_by_id(
        queries.mixing_rates(spark, str(tmp_path), weights, "source")
    )[3]
    assert (tied_row.domain, tied_row.posterior, tied_row.missed_domains) == (
        "books",
        0.5,
        "news",
    )
    assert [tied_row.target_tokens, tied_row.expected_tokens] == pytest.approx(
        [1.5, 1.5]
    )


def test_resample_replicates_rows_and_preserves_columns(model):
    docs = make_corpus().union(make_documents([(None, "def " * 100), (1000, None)]))
    mixture = fit_mixture(docs, model, {"code": 1, "story": 1})
    resampled_df = resample(docs, mixture)
    assert resampled_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "copy"]
    rows = resampled_df.collect()
    assert Counter((row.doc_id, row.copy) for row in rows) == Counter(
        (row.doc_id, copy + 1)
        for row in mixture.rates.collect()
        for copy in range(row.copies)
    )
    token_counts = Counter(word for row in rows for word in (row.text or "").split())
    assert token_counts["def"] / token_counts.total() == pytest.approx(0.5, abs=0.04)


def test_mixing_is_noop_without_domains_or_documents(model):
    docs = make_documents([(1, "def"), (2, None)])
    weights = {"code": 1}
    assert (
        resample(
            docs, fit_mixture(docs, fit_domains(make_examples([])), weights)
        ).count()
        == 2
    )
    assert fit_mixture(make_documents([]), model, weights).rates.collect() == []


def test_too_many_domains_raises():
    with pytest.raises(ValueError, match="more than 2 domains"):
        fit_domains(make_examples([("a", "x"), ("b", "y"), ("c", "z")]), max_domains=2)


def test_sample_corpus_true_language_shares_match_target_weights(spark, sample_dir):
    rates = collect_by_id(queries.mixing_rates(spark, sample_dir))
    totals = Counter()
    for doc in read_table(spark, sample_dir, "documents").collect():
        totals[doc.lang] += rates[doc.doc_id].rate * len(doc.text.split())
    shares = {lang: tokens / totals.total() for lang, tokens in totals.items()}
    assert shares == pytest.approx(LANGUAGE_WEIGHTS, abs=0.01)
