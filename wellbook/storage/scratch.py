"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_OPTION = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_OPTION, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_OPTION} to a folder shared by all executors"
            )
        folder = tempfile.mkdtemp(prefix="wellbook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder, without creating it."""
    return f"{get_shared_folder(spark).rstrip('/')}/wellbook/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame for reuse, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet, for DataFrames used in iterative joins.

    A checkpoint inherits its plan's size estimate. Joins multiply these estimates, so after a dozen
    iterations the estimate has millions of digits and planning stalls. A Parquet table reports its
    actual size.
    """
    path = make_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
