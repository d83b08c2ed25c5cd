"""Shared Spark helpers for the corpus operators: inputs, train/test splits and checkpoints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    struct,
    xxhash64,
)

from wellbook.session import (
    SHUFFLE_CLEANUP_OPTION,
    add_to_worker_pythonpath,
    max_broadcast_rows,
)
from wellbook.storage.scratch import materialize_to_parquet


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` from a directory and configure the session for the corpus operators.

    The operators materialize each step, so retained shuffle files would only waste disk space.
    Shuffle cleanup is enabled here so that it also applies to sessions created outside the library.
    """
    add_to_worker_pythonpath(spark)
    spark.conf.set(SHUFFLE_CLEANUP_OPTION, "true")
    return spark.read.parquet(f"{directory}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid column name collisions."""
    return docs.select(doc_id(), text_or_empty())


def text_version() -> Column:
    """Hash the text to distinguish rows that have the same ``doc_id`` but different text."""
    return F.hash(text_or_empty()).alias("version")


def is_held_out() -> Column:
    """Flag the 20% of documents in the holdout set, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def sample_training_data(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` labelled documents.

    Excludes held-out documents, null labels and documents with conflicting labels, and
    deduplicates by id. Sampling is based on a hash of the id, so it is deterministic.
    """
    train_labels = (
        labels.select(doc_id(), col(label_col).alias("label"))
        .filter(~is_held_out())
        .dropna()
    )
    consistent_labels = (
        train_labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .filter("label = other")
    )
    matched_labels = consistent_labels.join(
        docs.select(doc_id()), "doc_id", "left_semi"
    ).drop("other")
    sampled_labels = broadcast(
        bounded_sample(checkpoint_to_storage(matched_labels), "doc_id", max_rows)
    )
    examples = (
        select_id_and_text(docs)
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
    )
    return examples.agg(F.min("text").alias("text")).select("doc_id", "text", "label")


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, taking the smallest hashes of ``key_col``."""
    uniform_hash = pmod(xxhash64(key_col), lit(1 << 52)) / (1 << 52)
    # Prefilter so that the final task doesn't have to read the top rows of every partition.
    candidates = df.filter(uniform_hash < (4 * max_rows + 100) / max(df.count(), 1))
    return candidates.distinct().orderBy(uniform_hash).limit(max_rows)


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back to truncate its lineage."""
    return materialize_to_parquet(df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it doesn't collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str = "inner"
) -> tuple[DataFrame, str]:
    """Join documents to a materialized table with one row per ``doc_id`` and ``version``.

    Returns the joined DataFrame and the name of the decision struct column. All document columns
    are preserved; semi and anti joins don't add the decision column. The join is null-safe.
    """
    key_col = unique_column_name(docs, "key")
    decision_col = unique_column_name(docs, "decision")
    keyed_docs = docs.withColumn(key_col, struct(doc_id(), text_version()))
    keyed_decisions = decisions.select(
        struct("doc_id", "version").alias(key_col), struct("*").alias(decision_col)
    )
    if keyed_decisions.count() <= max_broadcast_rows(docs.sparkSession):
        keyed_decisions = broadcast(keyed_decisions)
    return keyed_docs.join(keyed_decisions, key_col, how).drop(key_col), decision_col


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join documents with ``rejected`` on ``doc_id`` and ``version``, keeping all columns."""
    return join_decisions(
        docs, checkpoint_to_storage(rejected.select("doc_id", "version")), "left_anti"
    )[0]
