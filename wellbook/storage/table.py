"""Parquet tables with atomic commits.

Each write goes to a new subfolder (a part) and is committed by publishing a numbered manifest (a
receipt) under ``_receipts``. The latest receipt lists the parts that make up the table. A job that
fails mid-write therefore leaves the table unchanged, and readers never see a partial load.
"""

import logging
from collections.abc import Callable, Sequence
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, monotonically_increasing_id

from wellbook.operators.ordered import top_n_per_group
from wellbook.operators.skipping import near_keys, prefilter_by_keys
from wellbook.storage import files

_log = logging.getLogger(__name__)

VerifyCallback = Callable[[DataFrame], dict | None]

_CHANGE_FIELDS = "_version int, _deleted boolean"
# Cap the file size so downstream jobs can read in parallel, even if few tasks write the table.
_ROWS_PER_FILE = 1_000_000
# A Parquet page is the smallest unit that a reader can skip.
_DATA_SKIPPING_OPTIONS = {"parquet.page.row.count.limit": 1000}
# With only a few rows per requested key, a full scan is faster than data skipping.
_BYTES_PER_KEY = 256


class Table:
    """A stored table that supports overwrites, appends and, given a ``key``, upserts.

    Upserts are merge-on-read: only changed rows are written, and readers take the latest row per
    key. Once the table has ``max_parts`` parts, the next append or upsert first compacts the newer
    parts into one.

    If ``order`` is set, every write is sorted by it, so readers can use Parquet statistics for
    data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        max_parts: int = 32,
        order: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.max_parts = max_parts
        self.order = list(order)

    @cached_property
    def receipt(self) -> dict:
        """The latest commit manifest, or an empty dict if nothing has been committed."""
        folder = f"{self.path}/_receipts"
        names = [
            name
            for name in files.list_folder(self.spark, folder)
            if name.endswith(".json")
        ]
        return files.read_json(self.spark, f"{folder}/{names[-1]}") if names else {}

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return bool(self.receipt)

    @property
    def folders(self) -> list[str]:
        """The active Parquet folders; any other version folder is obsolete and may be expired."""
        return [f"{self.path}/{part}" for part in self.receipt.get("parts", [])]

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether a micro-batch has already been committed."""
        last_batch_id = self.receipt.get("batch_id")
        return (
            batch_id is not None
            and last_batch_id is not None
            and batch_id <= last_batch_id
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``matching``."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return self._current_rows(self.receipt, matching)

    def changes_near(self, keys_df: DataFrame, key_count: int) -> DataFrame:
        """Scan all stored versions of the ``key_count`` keys in ``keys_df``, without a shuffle.

        The result may include other keys. If ``keys_df`` can be broadcast, these false positives
        are limited to a few rows per requested key.
        """
        if not self._outweighs(key_count):
            return self._changes(self.receipt, None)
        return prefilter_by_keys(
            self._changes(self.receipt, keys_df), keys_df, key_count
        )

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        verify: VerifyCallback | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows as stored.

        ``verify`` receives the written rows before the commit. It can raise to abort and keep the
        previous content, or return metrics to record in the receipt.
        """
        receipt = self._next_receipt(df, [self._write(df, partition_by)])
        written_df = self._current_rows(receipt)
        self._commit(receipt, verify(written_df) if verify else None)
        return written_df

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, unless ``batch_id`` has already been committed."""
        if not self.has_batch(batch_id):
            self._commit(self._next_receipt(df, self._parts_with(df), batch_id))

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        delete_where: Column | None = None,
        verify: VerifyCallback | None = None,
    ) -> None:
        """Insert or update one row per key, unless ``batch_id`` has already been committed.

        Rows matching ``delete_where`` delete their key instead. Columns not in the table's schema
        are dropped. ``verify`` receives the full table as it would be after the commit.
        """
        if not self.key:
            raise ValueError(f"the table at {self.path} needs a key for upserts")
        if self.has_batch(batch_id):
            return
        columns = self.receipt.get("columns", df.columns)
        changes_df = df.select(
            *columns,
            lit(self._next_version).alias("_version"),
            lit(False if delete_where is None else delete_where).alias("_deleted"),
        )
        receipt = self._next_receipt(
            df.select(*columns), self._parts_with(changes_df), batch_id
        )
        self._commit(receipt, verify(self._current_rows(receipt)) if verify else None)

    @property
    def _next_version(self) -> int:
        return self.receipt.get("version", 0) + 1

    def _current_rows(
        self, receipt: dict, matching: DataFrame | None = None
    ) -> DataFrame:
        df = self._last_changes(receipt, matching)
        if receipt["key"]:
            df = df.filter(~col("_deleted").eqNullSafe(True))
        return df.select(*receipt["columns"])

    def _changes(self, receipt: dict, keys_df: DataFrame | None) -> DataFrame:
        reader = self.spark.read.schema(f"{receipt['schema']}, {_CHANGE_FIELDS}")
        df = reader.parquet(*[f"{self.path}/{part}" for part in receipt["parts"]])
        if keys_df is not None and self.order:
            df = df.filter(near_keys(keys_df.select(*self.order)))
        return df

    def _outweighs(self, key_count: int) -> bool:
        return sum(self._sizes()) > _BYTES_PER_KEY * key_count

    def _last_changes(
        self, receipt: dict, matching: DataFrame | None = None
    ) -> DataFrame:
        use_data_skipping = (
            matching is not None and self.order and self._outweighs(matching.count())
        )
        df = self._changes(receipt, matching if use_data_skipping else None)
        if matching is not None:
            df = df.join(matching.distinct(), matching.columns, "left_semi")
        if receipt["key"] and len(receipt["parts"]) > 1:
            df = top_n_per_group(df, receipt["key"], [desc("_version")])
        return df

    def _sizes(self) -> list[int]:
        return [
            files.get_folder_size(self.spark, folder).bytes for folder in self.folders
        ]

    def _parts_with(self, df: DataFrame) -> list[str]:
        """Write ``df`` as a new part and return the updated part list, compacting first if needed.

        Compaction skips leading parts that are larger than all later parts combined, but always
        includes the last two.
        """
        parts = self.receipt.get("parts", [])
        if len(parts) >= self.max_parts:
            sizes = self._sizes()
            small_part_indices = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            num_kept = next(small_part_indices, len(parts) - 2)
            # Tombstones must survive compaction while an older part may still contain their keys.
            merge_parts = self._last_changes if num_kept else self._current_rows
            parts = [
                *parts[:num_kept],
                self._write(merge_parts({**self.receipt, "parts": parts[num_kept:]})),
            ]
        return [*parts, self._write(df)]

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        part = f"v{self._next_version:08d}-{uuid4().hex[:8]}"
        writer = df.write
        if self.order:
            writer = df.orderBy(*self.order).write.options(**_DATA_SKIPPING_OPTIONS)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer = writer.option("maxRecordsPerFile", _ROWS_PER_FILE)
        writer.parquet(f"{self.path}/{part}", compression="zstd")
        return part

    def _next_receipt(
        self, df: DataFrame, parts: list[str], batch_id: int | None = None
    ) -> dict:
        return {
            "version": self._next_version,
            "parts": parts,
            "key": self.key,
            "columns": df.columns,
            "schema": df.schema.toNullable().toDDL(),
            "batch_id": self.receipt.get("batch_id") if batch_id is None else batch_id,
        }

    def _commit(self, receipt: dict, metrics: dict | None = None) -> None:
        path = f"{self.path}/_receipts/{receipt['version']:08d}.json"
        self.receipt = files.write_json(
            self.spark, path, {**receipt, "verified": metrics}
        )
        _log.info("%s is now at version %d", self.path, receipt["version"])


def cluster_by_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition and sort rows by ``columns`` to enable data skipping on them.

    Each row's input position is appended to the range key to avoid skew, so rows with identical
    values are still spread across tasks. If such ties exist, the input must be a stored table, so
    that its row order is deterministic across retries.
    """
    indexed_df = df.withColumn("_place", monotonically_increasing_id())
    partitioned_df = indexed_df.repartitionByRange(*columns, "_place").drop("_place")
    return partitioned_df.sortWithinPartitions(*columns)
