"""Queries that run each corpus operator with production settings on the tables in a directory."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    from_json,
    length,
    lit,
    map_filter,
    map_keys,
    map_values,
    sha2,
    size,
    transform,
)

from wellbook.llm import stages
from wellbook.llm.clustering import cluster_embeddings
from wellbook.llm.corpus import is_held_out, read_table
from wellbook.llm.decontamination import flag_contaminated
from wellbook.llm.html_extraction import extract_main_text, fit_block_labeller
from wellbook.llm.near_dedup import near_duplicate_classes
from wellbook.llm.packing import PackingConfig, pack_pieces
from wellbook.llm.pii import BASE_RECOGNIZERS, find_personal_data
from wellbook.llm.prefix_trie import build_prefix_trie
from wellbook.llm.quality_classifier import (
    MIN_QUALITY,
    fit_quality_model,
    score_quality,
)
from wellbook.llm.quality_rules import evaluate_quality_rules
from wellbook.llm.substring_dedup import remove_repeated_words
from wellbook.llm.suffix_dedup import remove_repeated_bytes
from wellbook.llm.tokenization import tokenize_into_pieces, resolve_tokenizer_path
from wellbook.llm.toxicity import MIN_TOXICITY, fit_toxicity_model, score_toxicity
from wellbook.operators.joins import lookup

# The tokenizer vocabulary, and the end-of-sequence token id appended to each document.
VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, including re-parameterised variants."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and count its significant toxic passages."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = score_toxicity(docs, fit_toxicity_model(docs, labels))
    return scores.select(
        *_prediction_columns(MIN_TOXICITY), size("passages").alias("n_passages")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bytes removed by deduplicating 50-byte substrings; the first document keeps them."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words removed by deduplicating word 13-grams; the first document keeps them."""
    return remove_repeated_words(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the length, repetition and per-source outlier checks."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality_rules(read_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base PII kinds."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def mixing_rates(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = stages.LANGUAGE_WEIGHTS,
    domain: str = "lang",
) -> DataFrame:
    """Return each document's sampling rate, copy count, and top domain with its token target."""
    docs = read_table(spark, data_dir, "documents")
    mixture = stages.fit_target_mixture(spark, docs, data_dir, weights, domain)
    max_posterior = array_max(map_values("posteriors")).alias("posterior")
    # Ties between equally likely domains are broken by name.
    top_domains = map_keys(
        map_filter("posteriors", lambda _, prob: prob == max_posterior)
    )
    doc_columns = [
        "doc_id",
        "n_tokens",
        array_min(top_domains).alias("domain"),
        max_posterior,
    ]
    token_totals = {
        "target_tokens": mixture.target_tokens,
        "expected_tokens": mixture.expected_tokens,
    }
    domain_columns = {
        name: from_json(lit(json.dumps(by_domain)), "map<string, double>")[
            col("domain")
        ]
        for name, by_domain in token_totals.items()
    }
    domain_columns["missed_domains"] = lit(",".join(mixture.missed))
    return mixture.rates.select(*doc_columns, "rate", "copies").withColumns(
        domain_columns
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained on the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, fit_quality_model(docs, labels)).select(
        *_prediction_columns(MIN_QUALITY)
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_block_labeller(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id among its exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).drop(
        "version"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's k-means cluster, with the inertia and a digest of the centroid."""
    clustering = cluster_embeddings(read_table(spark, data_dir, "embeddings"))
    (inertia,) = clustering.clusters.agg(F.sum("inertia")).first()
    clusters = clustering.clusters.select(
        "cluster",
        col("inertia").cast("long").alias("cluster_inertia"),
        lit(inertia).cast("long").alias("inertia"),
        sha2(array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    joined = lookup(clustering.members, clusters, ["cluster"])
    return joined.select("vec_id", "cluster", "distance", *clusters.columns[1:])


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with the tokens saved by sharing it."""
    return build_prefix_trie(read_table(spark, data_dir, "conversations")).report()


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack documents into 4,096-token sequences, splitting only those that are longer."""
    docs = read_table(spark, data_dir, "documents")
    config = PackingConfig()
    pieces = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(VOCABULARY_FILE, tokenizer_dir),
        config.capacity,
        EOS_TOKEN_ID,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), config)


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", is_held_out().alias("held_out"), "score", predicted]


def _total_span_length(spans: str) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
