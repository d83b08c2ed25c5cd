"""Helpers for folders and small JSON documents on any Hadoop-compatible file system.

Nothing here deletes or overwrites data. Output is written to a staging path and published with a
single rename.
"""

import json
from datetime import datetime, timezone
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode


class FolderSize(NamedTuple):
    """File count and total size of a folder, including its subfolders."""

    files: int
    bytes: int


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def raise_if_exists(spark: SparkSession, path: str) -> None:
    """Raise :class:`FileExistsError` if ``path`` already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists and is never overwritten")


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or ``[]`` if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_folder_size(spark: SparkSession, folder: str) -> FolderSize:
    """Return a folder's file count and size in bytes, without reading the files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return FolderSize(summary.getFileCount(), summary.getLength())


def relative_path(
    spark: SparkSession, folder: str, uri: str = "_metadata.file_path"
) -> Column:
    """Convert a scanned file's URI to a path relative to ``folder``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    prefix_regex = (
        f"^[^/]*(//[^/]*)?(/[^/]+){{{fs.makeQualified(hadoop_path).depth()}}}/"
    )
    # Escape literal plus signs, since url_decode uses form decoding and would turn them into spaces.
    return url_decode(
        replace(regexp_replace(uri, prefix_regex, ""), lit("+"), lit("%2B"))
    )


def unique_folder_path(parent: str) -> str:
    """Return a unique path under ``parent``, for output that is retained across runs."""
    return f"{parent}/{uuid4().hex}"


def make_staging_path(path: str) -> str:
    """Return a unique sibling path for staging the content of ``path``."""
    return f"{path.rstrip('/')}.draft-{uuid4().hex}"


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged output at ``draft`` to ``path``, which must not exist yet."""
    raise_if_exists(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path.getParent()):
        fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, draft)[1], hadoop_path):
        raise OSError(f"could not rename {draft} to {path}")


def to_json_compatible(document: Any) -> Any:
    """Round-trip a document through JSON, converting dates and timestamps (in UTC) to strings."""

    def serialize(value: Any) -> str:
        is_datetime = isinstance(value, datetime)
        return value.astimezone(timezone.utc).isoformat() if is_datetime else str(value)

    return json.loads(json.dumps(document, default=serialize))


def write_json(spark: SparkSession, path: str, document: dict) -> dict:
    """Atomically write a new JSON document and return it as stored."""
    document = to_json_compatible(document)
    staging_path = make_staging_path(path)
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write((json.dumps(document, indent=2, sort_keys=True) + "\n").encode())
    finally:
        stream.close()
    publish(spark, staging_path, path)
    return document


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a document written by :func:`write_json`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
