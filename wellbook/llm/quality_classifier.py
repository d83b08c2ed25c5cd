"""Score document quality with a sparse rule ensemble.

Implements RuleFit (Friedman and Popescu, "Predictive learning via rule ensembles", 2008). Every
path in a small set of boosted trees is a candidate rule over text statistics, and a lasso selects
the useful ones. The model is a short, readable rule list, applied as one Spark column expression.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, when

from wellbook.llm.corpus import (
    doc_id,
    sample_training_data,
    unique_column_name,
    text_or_empty,
)
from wellbook.llm.logistic import fit_lasso, prior_log_odds, sigmoid
from wellbook.llm.statistics import text_counts, text_features

MIN_QUALITY = 0.3


class Condition(NamedTuple):
    """A single split condition on a decision tree path."""

    feature: str
    is_above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _rule_applies(rule: Rule, features: Mapping):
    return reduce(and_, (condition.holds(features) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as an intercept plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def score(self, features: Mapping[str, Column]) -> Column:
        """Compile the model into a column expression for the predicted probability."""
        terms = [
            when(_rule_applies(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    n_trees: int = 30,
    max_depth: int = 3,
    sparsity: float = 0.05,
) -> RuleEnsemble:
    """Fit a model of ``labels.quality`` on up to ``max_rows`` documents outside the held-out set.

    Only the sampled rows' statistics are collected to the driver. The L1 penalty is ``sparsity``
    times the square root of the sample size. Unless both classes are present, the model has no
    rules and scores every text with the smoothed positive rate.
    """
    counts_df = sample_training_data(docs, labels, "quality", max_rows).select(
        "doc_id", "label", text_counts(col("text")).alias("counts")
    )
    feature_columns = text_features(col("counts"))
    sample = (
        counts_df.withColumns(feature_columns)
        .drop("counts")
        .toArrow()
        .sort_by("doc_id")
    )
    features = {name: sample[name].to_numpy() for name in feature_columns}
    targets = (sample["label"].to_numpy() == 1).astype(float)

    rules = sorted(
        set(_generate_tree_rules(features, targets, n_trees, max_depth)),
        key=lambda r: (len(r), r),
    )
    rule_matrix = np.zeros((len(targets), len(rules)), bool)
    for i, rule in enumerate(rules):
        rule_matrix[:, i] = _rule_applies(rule, features)
    intercept, weights = fit_lasso(
        rule_matrix, targets, sparsity * np.sqrt(len(targets))
    )
    return RuleEnsemble(
        intercept, {r: float(w) for r, w in zip(rules, weights) if abs(w) > 1e-6}
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id`` and a quality ``score`` between 0 and 1.

    Null text is scored as an empty string, and a feature equal to a rule's threshold is not
    considered above it. Duplicate rows are preserved, and empty input returns no rows.
    """
    counts_df = docs.select(doc_id(), text_counts(text_or_empty()).alias("counts"))
    return counts_df.select(
        "doc_id", model.score(text_features(col("counts"))).alias("score")
    )


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_QUALITY
) -> DataFrame:
    """Keep rows that score at least ``min_score``. Preserves all columns and does not shuffle."""
    counts_column = unique_column_name(docs, "counts")
    counts_df = docs.withColumn(counts_column, text_counts(text_or_empty()))
    return counts_df.filter(
        model.score(text_features(col(counts_column))) >= min_score
    ).drop(counts_column)


def _generate_tree_rules(
    features: Mapping[str, np.ndarray], labels: np.ndarray, n_trees: int, max_depth: int
) -> Iterator[Rule]:
    """Fit boosted trees on 50% row and feature subsamples, and yield each node's path as a rule."""
    rng = np.random.default_rng(0)
    margins = np.full(len(labels), prior_log_odds(labels))
    for _ in range(n_trees):
        residuals = labels - sigmoid(margins)
        feature_names = rng.choice(
            list(features), (len(features) + 1) // 2, replace=False
        ).tolist()
        stack = [((), np.flatnonzero(rng.random(len(labels)) < 0.5))]
        while stack:
            path, rows = stack.pop()
            split = (
                _find_best_split(features, feature_names, residuals, rows)
                if len(path) < max_depth
                else None
            )
            if split:
                for condition in (split, split._replace(is_above=False)):
                    stack.append(
                        ((*path, condition), rows[condition.holds(features)[rows]])
                    )
                    yield tuple(sorted(stack[-1][0]))
            elif path:
                margins[_rule_applies(path, features)] += residuals[rows].mean()


def _find_best_split(
    features: Mapping[str, np.ndarray],
    feature_names: Sequence[str],
    residuals: np.ndarray,
    rows: np.ndarray,
) -> Condition | None:
    """Find the split, midway between adjacent values, that most reduces residual variance."""
    best_split = None
    best_gain = 1e-9
    n_left = np.arange(1, len(rows))
    for name in feature_names if len(rows) > 1 else ():
        order = rows[np.argsort(features[name][rows])]
        values = features[name][order]
        left_sums = np.cumsum(residuals[order] - residuals[rows].mean())[:-1]
        gains = (
            left_sums**2
            * len(rows)
            / (n_left * (len(rows) - n_left))
            * (values[:-1] < values[1:])
        )
        index = gains.argmax()
        if gains[index] > best_gain:
            best_split = Condition(name, True, float(values[index : index + 2].mean()))
            best_gain = gains[index]
    return best_split
