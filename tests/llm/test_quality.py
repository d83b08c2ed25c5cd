"""Tests for text statistics, the rule ensemble classifier and the outlier rules."""

import math
import re
import zlib
from collections import Counter
from importlib.resources import files
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    make_documents,
    make_df,
    prose,
    words,
)
from wellbook.llm import queries
from wellbook.llm.corpus import read_table, sample_training_data
from wellbook.llm.logistic import fit_lasso, sigmoid
from wellbook.llm.quality_classifier import (
    Condition,
    RuleEnsemble,
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from wellbook.llm.quality_rules import evaluate_quality_rules
from wellbook.llm.robust_covariance import (
    chi_square_quantile,
    fit_raw_mcd,
    fit_robust_covariance,
    shrink_to_parents,
)
from wellbook.llm.statistics import text_counts


def make_spam_text(seed):
    return " ".join(f"{word}$$$" for word in words(80, seed))


def make_labelled_corpus():
    docs = [
        (doc_id, prose(80, doc_id) if doc_id % 4 else make_spam_text(doc_id))
        for doc_id in range(120)
    ]
    return docs, [(doc_id, int(doc_id % 4 > 0)) for doc_id, _ in docs]


def make_labels(rows):
    return make_df(rows, "doc_id long, quality int")


def test_text_counts_match_hand_computed_values():
    text = "a b c é😀\n\na b c é😀\n \nNo #1 <b>.\na b c é😀\r\na b"
    docs = make_documents([(1, text), (2, None), (3, "c a b"), (4, "x " * 400_000)])
    counts = collect_by_id(
        docs.select("doc_id", text_counts(col("text")).alias("counts"))
    )
    assert counts[1].counts.asDict() == {
        **dict(
            n_words=16,
            word_chars=26,
            n_short_words=14,
            n_distinct_words=6,
            n_repeat_words=14,
        ),
        **dict(
            n_lines=5, n_dup_lines=1, n_symbols=3, n_letters=17, n_upper=1, n_digits=1
        ),
        "n_full_stops": 1,
    }
    assert set(counts[2].counts) == {0}
    assert (counts[3].counts.n_repeat_words, counts[4].counts.n_repeat_words) == (
        0,
        400_000,
    )


def test_polynomial_hash_collisions_are_not_counted_as_duplicates():
    first, second = (
        "".join(alphabet[n.bit_count() % 2] for n in range(2048))
        for alphabet in ("ab", "ba")
    )
    docs = make_documents([(1, f"{first}\n{second}"), (2, f"x y {first} x y {second}")])
    for (counts,) in docs.select(text_counts(col("text"))).collect():
        assert (counts.n_dup_lines, counts.n_repeat_words) == (0, 0)


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, 8))
    labels = (
        rng.random(500) < sigmoid(1 + 2 * features[:, 0] - features[:, 1])
    ).astype(float)
    intercept, weights = fit_lasso(features, labels, penalty=20)
    residuals = labels - sigmoid(intercept + features @ weights)
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert residuals @ features[:, :2] == pytest.approx([20, -20], abs=0.1)
    assert abs(residuals.sum()) < 0.1 and np.abs(residuals @ features[:, 2:]).max() < 20


def test_rule_ensemble_sums_weights_of_matching_rules():
    mostly_upper = Condition("upper_share", True, 0.5)
    long_words = Condition("word_length", True, 3.0)
    model = RuleEnsemble(1.0, {(mostly_upper,): -2.0, (mostly_upper, long_words): -1.5})
    scores = collect_by_id(
        score_quality(
            make_documents([(1, "ab"), (2, "AB"), (3, "ABCD"), (4, None)]), model
        )
    )
    margins = np.array([1, -1, -2.5, 1])
    assert [scores[doc_id].score for doc_id in (1, 2, 3, 4)] == pytest.approx(
        sigmoid(margins)
    )
    assert (
        str(model).splitlines()[2] == "-1.50 if upper_share > 0.5 and word_length > 3"
    )


def test_classifier_drops_spam_and_preserves_columns():
    docs, labels = make_labelled_corpus()
    model = fit_quality_model(make_documents(docs), make_labels(labels))
    unseen_rows = [
        (1, prose(200, 901)),
        (1, prose(200, 901)),
        (2, make_spam_text(902)),
        (None, prose(60, 903)),
    ]
    filtered_df = filter_by_quality(
        make_documents(unseen_rows).withColumn("counts", lit(7)), model
    )
    assert 0 < len(model.weights) < 20
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "counts"]
    assert [
        row.doc_id for row in filtered_df.filter("counts = 7").sort("doc_id").collect()
    ] == [None, 1, 1]


def test_held_out_labels_do_not_affect_training():
    docs, labels = make_labelled_corpus()
    flipped = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, label in labels
    ]
    model, flipped_model = (
        fit_quality_model(make_documents(docs), make_labels(rows))
        for rows in (labels, flipped)
    )
    assert flipped != labels and model == flipped_model


def test_training_sample_is_bounded_and_skips_null_and_conflicting_labels():
    docs = make_documents([(doc_id, "text") for doc_id in [*range(100), 1]])
    labels = make_labels(
        [(1, 1), (1, 1), (2, None), (3, 0), (3, 1), (None, 1), (500, 1)]
    )
    assert sample_training_data(docs, labels, "quality", 10).collect() == [
        (1, "text", 1)
    ]
    labels = make_labels((doc_id, 1) for doc_id in range(100))
    assert sample_training_data(docs, labels, "quality", 10).count() == 10


def test_score_defaults_to_one_half_without_training_data():
    model = fit_quality_model(make_documents([]), make_labels([]))
    assert score_quality(make_documents([(1, "")]), model).collect() == [(1, 0.5)]
    assert score_quality(make_documents([]), model).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir).filter("held_out")
    predictions = scores.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted == row.quality for row in predictions]) > 0.97


def reference_features(text):
    tokens = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    characters = "".join(tokens)
    repeated = {
        i + offset
        for i, gram in enumerate(trigrams)
        if trigram_counts[gram] > 1
        for offset in range(3)
    }
    word_totals = {
        "word_length": len(characters),
        "short_word_share": sum(len(word) <= 3 for word in tokens),
        "distinct_word_share": len(set(tokens)),
        "repeat_word_share": len(repeated),
        "full_stop_share": sum(word.endswith(".") for word in tokens),
    }
    char_predicates = {
        "symbol_share": "#*$%&|<>".__contains__,
        "upper_share": str.isupper,
        "digit_share": str.isdecimal,
        "mark_share": lambda character: not (
            character.isalpha() or character.isdecimal()
        ),
    }
    return {
        "log_words": math.log1p(len(tokens)),
        "dup_line_share": (len(lines) - len(set(lines))) / max(len(lines), 1),
        **{name: count / max(len(tokens), 1) for name, count in word_totals.items()},
        **{
            name: sum(map(char_predicates[name], characters)) / max(len(characters), 1)
            for name in char_predicates
        },
    }


def test_scores_match_rules_applied_to_reference_features(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels)
    edge_cases = [(-1, None), (-2, prose(200_000, 1))]
    scores = collect_by_id(queries.quality_scores(spark, sample_dir))
    scores |= collect_by_id(score_quality(make_documents(edge_cases), model))
    for doc_id, text in [*docs.select("doc_id", "text").collect(), *edge_cases]:
        features = reference_features(text)
        matched_weights = [
            w
            for rule, w in model.weights.items()
            if all(c.holds(features) for c in rule)
        ]
        assert scores[doc_id].score == pytest.approx(
            sigmoid(model.intercept + sum(matched_weights))
        )


def test_chi_square_quantiles_match_tabulated_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)


def test_covariance_is_robust_to_twenty_percent_outliers():
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([1, 2], [[1, 0.8], [0.8, 1]], 4000)
    points = np.vstack([inliers, rng.normal([4, -2], 0.3, (1000, 2))]).tolist()
    rows = [("mixed", x, y) for x, y in points] + [("constant", 3.0, 3.0)] * 3
    models_df = fit_robust_covariance(
        make_df(rows, "group string, x double, y double"), ["x", "y"]
    )
    models = collect_by_id(models_df, "group")
    whitening = np.reshape(models["mixed"].whitening, (2, 2))
    assert models["mixed"].center == pytest.approx(inliers.mean(axis=0), abs=0.03)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
        np.cov(inliers.T), abs=0.1
    )
    assert (models["constant"].size, models["constant"].center) == (3, [3, 3])


def test_mcd_finds_minimum_determinant_subset_for_small_groups():
    def covariance_determinant(subset):
        return np.linalg.det(np.cov(np.transpose(subset)))

    rng = np.random.default_rng(0)
    groups = {
        str(group): np.vstack(
            [rng.normal(size=(7, 2)), rng.normal(0, 40, (3, 2))]
        ).tolist()
        for group in range(8)
    }
    rows = [(group, *point) for group, points in groups.items() for point in points]
    models_df = fit_raw_mcd(
        make_df(rows, "group string, x double, y double"), ["x", "y"], 0.7, 1e-3
    )
    for group, model in collect_by_id(models_df, "group").items():
        best_subset = min(
            combinations(groups.pop(group), 7), key=covariance_determinant
        )
        assert model.center == pytest.approx(np.mean(best_subset, axis=0))
    assert not groups


def test_shrinkage_toward_parent_decreases_smoothly_with_group_size():
    schema = "group string, parent string, size long, center array<double>, whitening array<double>"
    sizes = [1, 12, 59, 60, 10_000]
    groups = make_df([(str(size), "all", size, [1.0], [2.0]) for size in sizes], schema)
    shrunk = collect_by_id(
        shrink_to_parents(
            groups, make_df([("all", None, 0, [0.0], [2.0])], schema), 12
        ),
        "group",
    )
    assert [shrunk[str(n)].center[0] for n in sizes] == pytest.approx(
        [n / (n + 12) for n in sizes]
    )


def test_quality_rules_detect_outliers_per_source_and_handle_edge_cases():
    rows = [(doc_id, prose(120, doc_id), "en", "books") for doc_id in range(80)]
    rows += [
        (doc_id, prose(120, doc_id).upper(), "en", "telegrams")
        for doc_id in range(100, 170)
    ]
    rows += [(doc_id, prose(120, doc_id), None, None) for doc_id in range(200, 300)]
    rows += [
        (900, prose(120, 900).upper(), "en", "books"),
        (901, prose(120, 9), "en", "telegrams"),
    ]
    rows += [
        (902, make_spam_text(1), "xx", "rare"),
        (903, prose(120, 903), "xx", "rare"),
        rows[0],
    ]
    rows += [(904, None, "en", "books"), (905, prose(49, 1), "en", None)]
    rows += [(906, "a b " * 50, "", ""), (907, prose(200_000, 907), "en", "books")]
    docs = make_df(rows, "doc_id long, text string, lang string, source string")
    results = evaluate_quality_rules(
        docs.withColumns({"kept": lit(1), "group": lit(2)})
    ).collect()
    assert len(results) == len(rows)
    assert {row.doc_id for row in results if row.base_failed} == {904, 905, 906}
    assert {row.doc_id for row in results if row.kept is not True} == {
        900,
        901,
        902,
        904,
        905,
        906,
    }
    assert evaluate_quality_rules(docs.limit(0)).collect() == []


def test_sample_corpus_outlier_report_matches_sql_counts_and_quality_labels(
    spark, sample_dir
):
    results = collect_by_id(queries.quality_outliers(spark, sample_dir))
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(
        files("wellbook.llm").joinpath("sql/text_counts.sql").read_text()
    )
    assert sorted(row[:7] for row in results.values()) == sorted(expected.fetchall())
    labels = read_table(spark, sample_dir, "labels").collect()
    passed_base_rules = [row for row in labels if not results[row.doc_id].base_failed]
    assert (
        np.mean([results[row.doc_id].kept == row.quality for row in passed_base_rules])
        > 0.97
    )
