"""CSV and JSON Lines readers and writers that round-trip data losslessly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json
from pyspark.sql.types import StructType

from wellbook.session import max_block_bytes
from wellbook.sources.schemas import SCHEMAS
from wellbook.storage import files

# Gzip and multi-line CSV aren't splittable, so they are written as many small files.
_ROWS_PER_FILE = 100_000

_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_JSON_OPTIONS = {"timestampFormat": _INSTANT_FORMAT, "timeZone": "UTC"}
_CSV_OPTIONS = {
    **_JSON_OPTIONS,
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_json_lines(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str = "none",
    row_bytes: int | None = None,
) -> DataFrame:
    """Write JSON Lines with explicit nulls to a new folder, and return the rows as read back."""
    files.raise_if_exists(rows.sparkSession, path)
    append_json_lines(rows, path, partition_by, compression, row_bytes)
    return read_json_lines(rows.sparkSession, path, rows.schema).select(*rows.columns)


def append_json_lines(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str = "none",
    row_bytes: int | None = None,
) -> None:
    """Append JSON Lines files with explicit nulls to a folder. Not safe for concurrent writers.

    Given ``row_bytes``, an approximate upper bound on stored row size, files are sized to fit a block.
    """
    rows_per_file = (
        -(-max_block_bytes(rows.sparkSession) // row_bytes)
        if row_bytes
        else _ROWS_PER_FILE
    )
    writer = rows.write.options(**_JSON_OPTIONS, maxRecordsPerFile=rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path, mode="append", compression=compression, ignoreNullFields=False)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str, **options: object
) -> DataFrame:
    """Read JSON Lines with an explicit schema; any malformed record fails the job."""
    return (
        spark.read.schema(schema)
        .options(**_JSON_OPTIONS, **options)
        .json(path, mode="FAILFAST")
    )


def parse_json_line(line: Column, schema: str) -> Column:
    """Parse a JSON line into a struct, with a corrupt record's text in an extra ``malformed`` field."""
    options = {**_JSON_OPTIONS, "columnNameOfCorruptRecord": "malformed"}
    return from_json(line, f"{schema}, malformed string", options)


def write_csv(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write RFC 4180 files to a new folder, and return the rows as read back.

    Nulls are written as empty fields, and empty strings as quoted empty fields.
    """
    files.raise_if_exists(rows.sparkSession, path)
    writer = rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path, nullValue="", emptyValue='""')
    # Use a sentinel nullValue: with the default (""), empty strings would also be read as null.
    reader = rows.sparkSession.read.schema(rows.schema).options(
        **_CSV_OPTIONS, nullValue="\0null\0"
    )
    return reader.csv(path, multiLine=True, emptyValue="", mode="FAILFAST").select(
        *rows.columns
    )


def read_group_seed(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained company groups CSV as strings, so ids keep their leading zeros."""
    reader = spark.read.schema(SCHEMAS["company_groups"])
    return reader.csv(
        path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
