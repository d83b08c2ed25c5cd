"""Tests that jobs tolerate task failures and do not depend on executor-local storage."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark import TaskContext

from tests.compare import assert_tables_equal, run_sql
from wellbook.catalog import load_sql
from wellbook.plans.ingest.landing import describe_partitions, load_raw_table
from wellbook.sources.tables import Tables
from wellbook.storage.scratch import materialize
from wellbook.storage.table import Table


def inject_task_failures(df):
    """Make each task that reads ``df`` fail on its first attempt, after emitting all its rows."""

    def fail_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up outage")

    return df.mapInArrow(fail_after_last_batch, df.schema)


def test_retried_write_stores_each_row_exactly_once(spark, sample_dir, tmp_path):
    declarations_df = Tables(spark, sample_dir)["declarations"]
    copied_df = Table(spark, str(tmp_path / "copy")).replace(
        inject_task_failures(declarations_df)
    )
    raw_df = load_raw_table(
        inject_task_failures(copied_df), Table(spark, str(tmp_path / "raw"))
    )
    assert_tables_equal(
        describe_partitions(raw_df).toArrow(),
        run_sql(load_sql("raw_table_load"), sample_dir),
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialize(spark.range(1))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.iterdir())
    materialized_df = materialize(spark.range(10))
    assert set(checkpoint_dir.iterdir()) - existing_paths
    assert not materialized_df.storageLevel.useMemory
