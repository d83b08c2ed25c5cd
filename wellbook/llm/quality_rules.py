"""Reject documents whose statistics are outliers for their language and source.

Requires no labels or per-feature thresholds. The baseline distribution is estimated robustly from
the corpus itself, so a source of tables or code is compared against its own peer group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    explode,
    from_json,
    log1p,
    size,
    sqrt,
    to_json,
    when,
)

from wellbook.llm.corpus import doc_id, checkpoint_to_storage, text_or_empty
from wellbook.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    shrink_to_parents,
    squared_mahalanobis_distance,
)
from wellbook.llm.statistics import text_counts, text_features
from wellbook.operators.joins import lookup
from wellbook.sources.tables import ensure_parallelism

# The grouping hierarchy, from coarsest to finest.
_PEER_GROUP_COLUMNS = ("lang", "source")
_RATIO_FEATURES = (
    "short_word_share",
    "repeat_word_share",
    "symbol_share",
    "upper_share",
    "mark_share",
)


def evaluate_quality_rules(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    tail_probability: float = 1e-6,
    prior_rows: float = 12,
) -> DataFrame:
    """Return each document's text counts, squared Mahalanobis ``distance`` and ``kept`` flag.

    ``base_failed`` is true if a document has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated trigrams. Such documents, including null and
    empty texts, get a null distance and are rejected. All others are used to fit the estimates, and
    are kept unless their distance is in the upper ``tail_probability`` of the chi-square
    distribution.

    Each (language, source) group gets its own estimate, regardless of size. It is shrunk towards
    the language estimate with a prior weight of ``prior_rows`` documents, and the language estimate
    is likewise shrunk towards the corpus estimate. A null language or source forms its own group.
    Duplicate rows are each counted, and rows with tied distances are weighted equally. Empty input
    returns no rows.
    """
    base_failed = (col("counts.n_words") < min_words) | (
        100 * col("counts.n_repeat_words") > max_repeat_percent * col("counts.n_words")
    )
    features = _stabilize_variance(text_features(col("counts")))
    texts = ensure_parallelism(docs.select(doc_id(), "lang", "source", text_or_empty()))
    features_df = checkpoint_to_storage(
        texts.withColumn("counts", text_counts(col("text")))
        .drop("text")
        .withColumns({"base_failed": base_failed, **features})
    )
    group_values = array([col(name).cast("string") for name in _PEER_GROUP_COLUMNS])
    group_keys = [
        to_json(F.slice(group_values, 1, depth))
        for depth in range(len(_PEER_GROUP_COLUMNS) + 1)
    ]
    points = features_df.filter("not base_failed").withColumn(
        "group", explode(array(group_keys))
    )
    fitted = fit_robust_covariance(points, list(features))
    group_path = from_json("group", "array<string>")
    models = fitted.filter(size(group_path) == 0)
    for depth in range(len(_PEER_GROUP_COLUMNS)):
        children = fitted.withColumn("parent", to_json(F.slice(group_path, 1, depth)))
        models = shrink_to_parents(
            children.filter(size(group_path) == depth + 1), models, prior_rows
        )

    distance = when(~col("base_failed"), squared_mahalanobis_distance(list(features)))
    scored = lookup(
        features_df.withColumn("group", group_keys[-1]), models, ["group"], "left"
    )
    scored = scored.withColumn("distance", distance)
    is_inlier = col("distance") <= chi_square_quantile(
        1 - tail_probability, len(features)
    )
    is_kept = (~col("base_failed") & is_inlier).alias("kept")
    return scored.select("doc_id", "counts.*", "base_failed", "distance", is_kept)


def _stabilize_variance(features: dict[str, Column]) -> dict[str, Column]:
    """Apply variance-stabilizing transforms: arcsine square root to ratios, log1p to length."""
    ratios = {name: asin(sqrt(features[name])) for name in _RATIO_FEATURES}
    return {"word_length": log1p(features["word_length"]), **ratios}
