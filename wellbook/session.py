"""Spark session setup, library tuning options, and concurrent execution of actions."""

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These thresholds only choose between two exact execution strategies; none changes a result.
MAX_GROUP_ROWS = "spark.wellbook.maxGroupRows"
MAX_BROADCAST_ROWS = "spark.wellbook.maxBroadcastRows"
MAX_BLOCK_BYTES = "spark.wellbook.maxBlockBytes"

# Spark option to delete an action's shuffle files when it ends instead of at garbage collection.
SHUFFLE_CLEANUP_OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

RECOMMENDED_OPTIONS = {
    SHUFFLE_CLEANUP_OPTION: "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended options, overridden by ``options``.

    Jobs give the same results on any session; these options only affect performance.
    """
    builder = SparkSession.builder.appName("wellbook")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_OPTIONS, **(options or {})}).getOrCreate()


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which an ordered group is split across several tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the row count above which a lookup table is salted instead of broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "200000"))


def max_block_bytes(spark: SparkSession) -> int:
    """Return the size in bytes above which a file is streamed instead of read as a single value."""
    return int(spark.conf.get(MAX_BLOCK_BYTES, str(16 << 20)))


def add_to_worker_pythonpath(spark: SparkSession) -> None:
    """Add the library's root directory to the Python workers' ``PYTHONPATH``.

    This lets a plain checkout run from any directory. Executors that can't access the path need
    the library installed or shipped with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    existing_paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    root = str(Path(__file__).resolve().parents[1])
    if root not in existing_paths:
        environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*existing_paths, root])
        )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
