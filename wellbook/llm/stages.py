"""Pipeline stages that turn raw documents into a training corpus.

Each stage takes a SparkSession, the output of the previous stage, and the input data directory.
Models are trained on that directory's ``documents`` table, since ``labels`` refers to those texts.
All input columns are preserved regardless of name, and empty input produces empty output.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, length

from wellbook.llm.corpus import (
    bounded_sample,
    doc_id,
    add_to_worker_pythonpath,
    read_table,
)
from wellbook.llm.decontamination import drop_contaminated
from wellbook.llm.mixing import Mixture, fit_domains, fit_mixture, resample
from wellbook.llm.near_dedup import drop_near_duplicates
from wellbook.llm.pii import mask_personal_data
from wellbook.llm.quality_classifier import fit_quality_model, filter_by_quality

# Target fraction of training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Null text is treated as empty."""
    return filter_by_quality(
        docs, fit_quality_model(*_read_documents_and_labels(spark, data_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first row of each near-duplicate group. Repeated rows and blank texts count too."""
    add_to_worker_pythonpath(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars`` if present. No rows are dropped; nulls are preserved."""
    masked_df = mask_personal_data(docs)
    length_cols = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return masked_df.withColumns(length_cols)


def mix(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    weights: Mapping[str, float] = LANGUAGE_WEIGHTS,
    domain: str = "lang",
) -> DataFrame:
    """Downsample and upsample documents to match the target mixture; ``copy`` indexes the copies.

    Null text has no tokens and is sampled at an average rate. Duplicate rows get the same sampling
    decision.
    """
    return resample(docs, fit_target_mixture(spark, docs, data_dir, weights, domain))


def fit_target_mixture(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    weights: Mapping[str, float],
    domain: str,
    max_examples: int = 20_000,
) -> Mixture:
    """Fit sampling rates that give each ``domain`` value its target weight, preserving corpus size.

    The column should be predictable from the text, such as language or possibly source. It is
    trusted only for reviewed documents (those in ``labels``); up to ``max_examples`` of them train
    the classifier that assigns a domain to every document.
    """
    raw_docs, labels = _read_documents_and_labels(spark, data_dir)
    sampled_ids = broadcast(
        bounded_sample(labels.select(doc_id()), "doc_id", max_examples)
    )
    examples = raw_docs.join(sampled_ids, "doc_id").select(
        "text", col(domain).alias("domain")
    )
    return fit_mixture(docs, fit_domains(examples), weights)


def _read_documents_and_labels(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in ("documents", "labels")]
