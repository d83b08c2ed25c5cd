"""Turn raw documents into a training corpus: filter, deduplicate, decontaminate, mask and mix."""

from pyspark.sql import DataFrame, SparkSession

from wellbook.llm import stages
from wellbook.llm.corpus import read_table, checkpoint_to_storage

STAGES = [
    ("quality_classifier", stages.filter_quality),
    ("near_dedup", stages.deduplicate),
    ("decontamination", stages.decontaminate),
    ("pii", stages.mask),
    ("mixing", stages.mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the mixed corpus.

    Each stage's output is checkpointed to shared storage as Parquet and read back by the next
    stage, so losing an executor never triggers recomputation of an earlier stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs
