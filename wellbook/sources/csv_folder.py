"""Read line-numbered CSV records from a folder of downloaded files of any size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
)

from wellbook.functions.numbers import zero_if_null
from wellbook.functions.parsing import has_unclosed_quote
from wellbook.operators.joins import lookup
from wellbook.operators.ordered import OrderedGroups
from wellbook.sources.documents import parse_file_number
from wellbook.storage.scratch import materialize

_BOM = "\ufeff"
_BOM_BYTES = len(_BOM.encode())


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read files named ``FILE_ID.csv`` into the ``source_lines`` schema.

    ``line_no`` is the zero-based line on which a record starts. An extra ``line_end`` column keeps
    each record's terminator, so the file's exact bytes can be hashed.

    An unclosed quoted field produces one malformed record that holds only its first line. The
    file's remaining lines are returned as separate rows, flagged with ``is_remainder``.
    """
    lines_df = materialize(_read_numbered_lines(spark, folder))
    final_row = F.max(struct("line", "ends_inside", "opening"))
    file_stats_df = lines_df.groupBy("file_id").agg(
        (F.max("file_size") - F.sum(octet_length("value") + 1)).alias("spare"),
        final_row.line.alias("final_line"),
        when(final_row.ends_inside, final_row.opening).alias("unclosed"),
    )
    line = col("line")
    record_start = col("opening")
    line_no = (
        when(record_start == col("unclosed"), line)
        .otherwise(record_start)
        .alias("line_no")
    )
    sorted_lines = sort_array(collect_list(struct("line", "value")))["value"]
    records_df = (
        lookup(lines_df, materialize(file_stats_df), ["file_id"])
        .groupBy(*file_stats_df.columns, line_no)
        .agg(
            array_join(sorted_lines, "\n").alias("text"),
            F.max("line").alias("last_line"),
        )
    )
    return materialize(_restore_bom_and_final_newline(records_df))


def _read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Number each physical ``line`` and add ``opening``, the line on which its record starts.

    Spark's multi-line CSV reader uses one task per file, so files are read as splittable text.
    Whether a line ends inside a quoted field is evaluated for both possible starting states. If the
    results agree, the line resets the quote state. Otherwise it preserves or flips the incoming
    state, so any line's state follows from the last reset and a running count of flips.
    """
    text = col("value")
    physical_lines_df = spark.read.text(
        folder, lineSep="\n", pathGlobFilter="*.csv"
    ).select(
        parse_file_number().alias("file_id"),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        has_unclosed_quote(text).alias("opens"),
        has_unclosed_quote(concat(lit('"'), text)).alias("stays_open"),
        text,
    )
    opens_quote = col("opens")
    stays_open = col("stays_open")
    file_groups = OrderedGroups(physical_lines_df, ["file_id"], ["split", "place"])
    numbered_df = file_groups.with_earlier(
        file_groups.rows,
        line=(F.sum, lit(1)),
        flips=(F.sum, (opens_quote & ~stays_open).cast("int")),
    ).fillna(0, ["line", "flips"])

    reset_state = struct(
        "line", (opens_quote.cast("int") + col("flips")).alias("parity")
    )
    state_df = file_groups.with_earlier(
        numbered_df, settled=(F.max, when(opens_quote == stays_open, reset_state))
    )
    starts_unquoted = (zero_if_null("settled.parity") + col("flips")) % 2 == 0
    record_start = when(starts_unquoted, col("line"))
    return file_groups.with_earlier(
        state_df, last_opening=(F.max, record_start)
    ).select(
        "file_id",
        "file_size",
        "line",
        coalesce(record_start, "last_opening").alias("opening"),
        when(starts_unquoted, opens_quote).otherwise(stays_open).alias("ends_inside"),
        text,
    )


def _restore_bom_and_final_newline(records_df: DataFrame) -> DataFrame:
    """Restore the leading BOM and the final line terminator, which the text reader strips.

    Both are inferred from ``spare``, the file size minus the bytes of its lines with one line feed
    each. A BOM adds three bytes, and an unterminated last line subtracts one.
    """
    has_bom = (col("line_no") == 0) & (col("spare") > 0)
    is_unterminated = (col("last_line") == col("final_line")) & ~col("spare").isin(
        0, _BOM_BYTES
    )
    line_end = (
        when(is_unterminated, "")
        .when(col("text").endswith("\r"), "\r\n")
        .otherwise("\n")
    )
    body = when(line_end == "\r\n", left("text", length("text") - 1)).otherwise(
        col("text")
    )
    return records_df.select(
        "file_id",
        "line_no",
        concat_ws("", when(has_bom, _BOM), body).alias("record_text"),
        line_end.alias("line_end"),
        (col("line_no") > col("unclosed")).eqNullSafe(True).alias("is_remainder"),
    )
