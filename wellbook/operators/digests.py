"""SHA-256 digests of downloads, of stored files and folders, and of groups of rows.

Every digest can be recomputed without this library. A file digest is its plain SHA-256. A folder
digest is the Merkle root of its files' hashes and relative paths, which for up to 4,096 files is

    find . -type f -size +0 ! -name '[._]*' -printf '%P\\n' | xargs sha256sum | sort | sha256sum

in the C locale. Like Spark's readers, it ignores empty files and those named with a leading dot or
underscore.
"""

import hashlib
from codecs import BOM_UTF8
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wellbook.functions.numbers import zero_if_null
from wellbook.operators.joins import lookup
from wellbook.session import add_to_worker_pythonpath, max_block_bytes
from wellbook.storage import files
from wellbook.storage.scratch import materialize

EMPTY_SHA256 = hashlib.sha256().hexdigest()

# Levels are added to a Merkle tree until its bottom nodes hold at most about this many leaves.
_NODE_LEAVES = 4096
_BRANCH_DIGITS = 2
_EXTENSION_PATTERN = r"\.[a-z]+\d?$"
# An Arrow batch holds thousands of rows, so the chunks of a split file have to be small.
_CHUNK_BYTES = 2048
_CHUNK_SCHEMA = "path string, byte_count bigint, offset bigint, number int, content binary, sha256 string"


def compute_line_digests(
    lines: DataFrame, should_hash: Column | bool = True
) -> DataFrame:
    """Compute the ``byte_count`` and ``sha256`` of each file that is stored as numbered lines.

    Lines end in a line feed, or in ``line_end`` if the table has that column. SHA-256 is
    sequential, so one shuffle sorts each file's lines, which are then hashed incrementally.
    Lines for which ``should_hash`` is false only add to the size, and their text isn't shuffled.
    """

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for file_id, runs in _group_consecutive(batches, "file_id"):
            size, hasher = 0, hashlib.sha256()
            for run in runs:
                size += run["size"].sum().as_py()
                hasher.update(_concat_binary(run["content"]))
            yield {"file_id": file_id, "byte_count": size, "sha256": hasher.hexdigest()}

    line_end = col("line_end") if "line_end" in lines.columns else lit("\n")
    line = concat("record_text", line_end).cast("binary")
    content = when(lit(should_hash), line).otherwise(lit(b"")).alias("content")
    sized_lines = lines.select(
        "file_id", "line_no", length(line).alias("size"), content
    )
    sorted_lines = sized_lines.repartition("file_id").sortWithinPartitions(
        "file_id", "line_no"
    )
    return _map_to_rows(
        sorted_lines, hash_files, "file_id bigint, byte_count bigint, sha256 string"
    )


def compute_merkle_digests(
    rows: DataFrame,
    keys: Sequence[str],
    leaf: Column,
    sum_cols: Sequence[str] = (),
    largest: int | None = None,
) -> DataFrame:
    """Compute the ``sha256`` of each group's multiset of ``leaf`` strings, and sum ``sum_cols``.

    A node's digest is the SHA-256 of its sorted lines, each ending in a line feed. A group of up to
    4,096 rows is one node, whose lines are ``LEAF``, or ``LEAF *N`` for a leaf that occurs N times.
    Every factor of 256 beyond that adds a level, on which lines branch by two more hex digits of
    their own SHA-256, and a branch appears in its parent as ``DIGITS DIGEST``. The digest is
    therefore independent of row order, and a large group is never collected into one task.

    Materialize ``rows`` first, unless the ``largest`` group size is known to fit in one node.
    """
    group_key = struct(lit(0), *keys).alias("_group")
    line = col("line")
    branch = col("branch")
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    sorted_lines = sort_array(collect_list(concat(line, lit("\n"))))
    node_hash = sha2(array_join(sorted_lines, ""), 256)
    leaves = rows.groupBy(*keys, leaf.alias("line")).agg(
        count("*").alias("copies"), *sum_exprs
    )
    multiplicity = when(col("copies") > 1, col("copies"))
    lines = leaves.select(
        *keys, concat_ws(" *", line, multiplicity).alias("line"), *sum_cols
    )

    max_digits = 0
    if largest is None or largest > _NODE_LEAVES:
        limits = [_NODE_LEAVES << 4 * _BRANCH_DIGITS * level for level in range(6)]
        digits = _BRANCH_DIGITS * sum(
            (count("*") > limit).cast("int") for limit in limits
        )
        large_groups = materialize(
            rows.groupBy(group_key).agg(digits.alias("digits")).where("digits > 0")
        )
        max_digits = large_groups.agg(zero_if_null(F.max("digits"))).first()[0]
    if max_digits:
        lines = lookup(
            lines.select("*", group_key), large_groups, ["_group"], "left"
        ).select(
            *lines.columns,
            left(sha2(line, 256), zero_if_null("digits")).alias("branch"),
        )
    for digits in range(max_digits, 0, -_BRANCH_DIGITS):
        nodes = lines.where(length(branch) == digits).groupBy(*keys, "branch")
        nodes = nodes.agg(concat_ws(" ", branch, node_hash).alias("line"), *sum_exprs)
        parent_lines = nodes.withColumn(
            "branch", branch.substr(1, digits - _BRANCH_DIGITS)
        )
        lines = lines.where(length(branch) < digits).unionByName(parent_lines)
    return lines.groupBy(*keys).agg(*sum_exprs, node_hash.alias("sha256"))


def compute_file_digests(
    spark: SparkSession, folder: str, parts: Sequence[str] = (), lenient: bool = False
) -> DataFrame:
    """Return the ``path``, size and ``sha256`` of each file in a folder, or in its given ``parts``.

    Files are read only through Spark's readers. A file that fits in a block is hashed as one value.
    A larger one, compressed or not, is hashed incrementally in the task that reads it. Only a file
    without an extension can't be kept in one task, and is shuffled as small chunks keyed by path
    and offset. If ``lenient``, an unreadable file gets a null hash.
    """
    paths = [f"{folder}/{part}" for part in parts] or [folder]
    options = {"recursiveFileLookup": True, "ignoreCorruptFiles": lenient}
    size = col("_metadata.file_size")
    metadata_cols = [
        files.relative_path(spark, folder).alias("path"),
        size.alias("byte_count"),
    ]
    fits_in_block = size <= max_block_bytes(spark)
    binary_files = spark.read.options(**options).load(paths, format="binaryFile")
    digests = binary_files.where(fits_in_block).select(
        *metadata_cols, sha2("content", 256).alias("sha256")
    )

    if sum(
        files.get_folder_size(spark, path).bytes for path in paths
    ) > max_block_bytes(spark):
        extension = regexp_extract(lower("_metadata.file_name"), _EXTENSION_PATTERN, 0)
        path = files.relative_path(spark, folder, "path")
        for (suffix,) in (
            binary_files.where(~fits_in_block).select(extension).distinct().collect()
        ):
            lines = spark.read.options(**options, **raw_read_options(suffix)).text(
                paths, lineSep="\n"
            )
            large_file_digests = _hash_text_scan(
                lines.where(~fits_in_block & (extension == suffix))
            )
            digests = digests.union(large_file_digests.withColumn("path", path))
    return (
        binary_files.select(*metadata_cols).join(
            digests, ["path", "byte_count"], "left"
        )
        if lenient
        else digests
    )


def compute_folder_digests(
    listed: DataFrame, keys: Sequence[str] = (), largest: int | None = None
) -> DataFrame:
    """Aggregate :func:`compute_file_digests` rows to a ``byte_count`` and ``sha256`` per group."""
    leaf = concat_ws("  ", "sha256", "path")
    return compute_merkle_digests(listed, keys, leaf, ["byte_count"], largest).fillna(
        0, "byte_count"
    )


def collect_folder_digest(
    spark: SparkSession, folder: str, parts: Sequence[str] = ()
) -> dict:
    """Collect :func:`compute_folder_digests` for a folder or its given parts, for a manifest."""
    file_digests = compute_file_digests(spark, folder, parts)
    file_count = sum(
        files.get_folder_size(spark, f"{folder}/{part}").files for part in parts or [""]
    )
    file_digests = (
        materialize(file_digests) if file_count > _NODE_LEAVES else file_digests
    )
    return compute_folder_digests(file_digests, largest=file_count).first().asDict()


def raw_read_options(extension: str) -> dict[str, str]:
    """Return reader options that disable splitting and decompression for this file extension."""
    options = {
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        "io.compress.passthrough.extension": extension,
        # Hadoop's shaded client, which Spark ships with, reads the option under this name.
        "org.apache.hadoop.shaded.io.compress.passthrough.extension": extension,
    }
    return options if extension else {}


def _hash_text_scan(lines: DataFrame) -> DataFrame:
    """Hash the files of a text scan. Binary files also contain line feeds and are split on them."""

    def hash_or_chunk_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, runs in _group_consecutive(batches, "split"):
            first_run = next(runs)
            split = first_run.drop_columns("content")[:1].to_pylist()[0]
            buffers = (
                _concat_binary(run["content"]) for run in chain([first_run], runs)
            )
            if split["is_whole"]:
                yield {**split, "sha256": _hash_lines(buffers, split["byte_count"])}
                continue
            for index, chunk in enumerate(
                chain.from_iterable(map(_split_into_chunks, buffers))
            ):
                yield {**split, "number": index, "content": chunk}

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, runs in _group_consecutive(batches, "path"):
            first_run = next(runs)
            file_info = first_run.drop_columns("content")[:1].to_pylist()[0]
            buffers = (
                _concat_binary(run["content"]) for run in chain([first_run], runs)
            )
            if file_info["number"] is not None:
                file_info["sha256"] = _hash_lines(buffers, file_info["byte_count"])
            yield file_info

    scanned = lines.selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_block_start) as split",
        "_metadata.file_path as path",
        "_metadata.file_size as byte_count",
        "_metadata.file_block_start as offset",
        "_metadata.file_block_length = _metadata.file_size as is_whole",
        "binary(concat(value, '\\n')) as content",
    )
    chunks = _map_to_rows(scanned, hash_or_chunk_splits, _CHUNK_SCHEMA)
    sorted_chunks = chunks.repartition("path").sortWithinPartitions(
        "path", "offset", "number"
    )
    return _map_to_rows(
        sorted_chunks, hash_chunks, "path string, byte_count bigint, sha256 string"
    )


def _split_into_chunks(content: pa.Buffer) -> Iterator[bytes]:
    for start in range(0, len(content), _CHUNK_BYTES):
        yield content[start : start + _CHUNK_BYTES].to_pybytes()


def _hash_lines(buffers: Iterable[pa.Buffer], size: int) -> str | None:
    """Hash a file from its lines, each terminated by a line feed.

    The line reader strips a leading BOM and doesn't report whether the file had a trailing newline.
    Both are inferred from the difference between the file's ``size`` and the bytes read. Any other
    difference means that the reader failed partway through the file, so the result is None.
    """
    plain_hasher = hashlib.sha256()
    bom_hasher = hashlib.sha256(BOM_UTF8)
    pending_newline = b""
    for content in buffers:
        for hasher in (plain_hasher, bom_hasher):
            hasher.update(pending_newline)
            hasher.update(content[:-1])
        pending_newline, size = b"\n", size - len(content)
    if size not in (-1, 0, len(BOM_UTF8) - 1, len(BOM_UTF8)):
        return None
    hasher = bom_hasher if size > 0 else plain_hasher
    hasher.update(pending_newline if size in (0, len(BOM_UTF8)) else b"")
    return hasher.hexdigest()


def _group_consecutive(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[object, Iterator]]:
    """Group consecutive rows by ``key``, yielding each value with its rows as batch slices."""

    def iter_runs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = pc.run_end_encode(batch[key]).run_ends.to_pylist()
            yield from (batch[start:end] for start, end in zip([0, *ends], ends))

    return groupby(iter_runs(), lambda run: run[key][0].as_py())


def _concat_binary(values: pa.Array) -> pa.Buffer:
    list_array = pa.ListArray.from_arrays([0, len(values)], values)
    return pc.binary_join(list_array, pa.scalar(b"", values.type))[0].as_buffer()


def _map_to_rows(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
    rows_per_batch: int = 1000,
) -> DataFrame:
    """Map each partition's Arrow batches to rows, which ``work`` yields as dicts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = work(batches)
        while records := list(islice(results, rows_per_batch)):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    add_to_worker_pythonpath(rows.sparkSession)
    return rows.mapInArrow(map_partition, schema)
