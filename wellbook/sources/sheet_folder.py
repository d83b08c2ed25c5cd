"""Read features from a folder of GeoJSON files (map sheets) of any size.

Spark's multi-line JSON reader uses one task per file, so files are read as splittable text, in
pieces delimited by closing braces. A running count of quotes identifies the pieces that start inside
a string, and the brace and bracket depths outside strings identify those that end an element of a
top-level array. The file is split at these boundaries. Closing the array before each boundary and
reopening it afterwards makes every *chunk* a standalone JSON object, and a file is valid if all of
its chunks are.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_size,
    bool_and,
    col,
    collect_list,
    concat_ws,
    isnotnull,
    json_object_keys,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    struct,
    try_element_at,
    when,
)

from wellbook.functions.calendar import utc_date
from wellbook.functions.numbers import zero_if_null
from wellbook.functions.rules import is_not_true, holds
from wellbook.operators.digests import compute_file_digests
from wellbook.operators.joins import lookup, union_by_name
from wellbook.operators.ordered import OrderedGroups
from wellbook.sources.documents import parse_file_number
from wellbook.sources.geojson import parse_json_arrays
from wellbook.storage import files
from wellbook.storage.scratch import materialize

# Synthetic key under which a chunk continues the open array. Its first element is a placeholder.
_CONTINUATION_KEY = "__continued__"


def read_sheet_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read files named ``LAYER_ID.geojson`` as a ``map_layers`` table already exploded by feature.

    Each feature is a row of ``layer_id``, ``feature_no`` and ``text``. Each file also has a metadata
    row with its ``sha256``, its modification date as ``retrieved_on``, and ``is_invalid``.
    """
    pieces_df = spark.read.text(
        folder, lineSep="}", pathGlobFilter="*.geojson", recursiveFileLookup=True
    ).select(
        parse_file_number().alias("layer_id"),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        "value",
    )
    chunks_df = materialize(
        _with_features(_assemble_chunks(materialize(_with_chunk_boundaries(pieces_df))))
    )

    # If the "features" key is duplicated, use the last occurrence, as JSON parsers do.
    features_start = struct("chunk", "before", isnotnull("features").alias("is_array"))
    features_start = F.max(when(col("opens"), features_start))
    is_invalid = is_not_true(bool_and("is_sound") & features_start.is_array).alias(
        "is_invalid"
    )
    layer_status_df = materialize(
        chunks_df.groupBy("layer_id").agg(features_start.alias("opening"), is_invalid)
    )
    features_df = (
        lookup(chunks_df, layer_status_df, ["layer_id"])
        .filter("not is_invalid and chunk >= opening.chunk")
        .selectExpr(
            "layer_id", "before - opening.before as first", "posexplode(features)"
        )
        .selectExpr("layer_id", "int(first + pos) as feature_no", "col as text")
    )
    return union_by_name(
        [
            _list_sheet_files(spark, folder).join(
                layer_status_df.drop("opening"), "layer_id"
            ),
            features_df,
        ]
    )


def _list_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    reader = spark.read.options(pathGlobFilter="*.geojson", recursiveFileLookup=True)
    files_df = reader.load(folder, format="binaryFile").select(
        parse_file_number().alias("layer_id"),
        utc_date("_metadata.file_modification_time").alias("retrieved_on"),
        files.relative_path(spark, folder).alias("path"),
    )
    return files_df.join(compute_file_digests(spark, folder), "path").drop(
        "path", "byte_count"
    )


def _with_chunk_boundaries(pieces_df: DataFrame) -> DataFrame:
    """Number the pieces and their chunks, and flag pieces that end a chunk with ``is_cut``."""

    def count_char(text: Column, char: str) -> Column:
        return length(text) - length(replace(text, lit(char)))

    delimiters = regexp_replace("value", r'(?s)\\.?|[^"{\[\]\\]++', "")
    layer_groups = OrderedGroups(
        pieces_df.withColumn("marks", delimiters), ["layer_id"], ["split", "place"]
    )
    quote_count = count_char(col("marks"), '"')
    df = layer_groups.with_earlier(
        layer_groups.rows, piece=(F.sum, lit(1)), quotes=(F.sum, quote_count)
    )

    requoted = concat_ws("", when(col("quotes") % 2 == 1, '"'), "marks")
    df = df.withColumn("outside", regexp_replace(requoted, '"[^"]*+"?', ""))
    unquoted = col("outside")
    closes_object = (zero_if_null("quotes") + quote_count) % 2 == 0
    brace_delta = count_char(unquoted, "{") - closes_object.cast("int")
    bracket_delta = count_char(unquoted, "[") - count_char(unquoted, "]")
    df = layer_groups.with_earlier(
        df, braces=(F.sum, brace_delta), brackets=(F.sum, bracket_delta)
    )

    is_boundary = (
        closes_object
        & (zero_if_null("braces") + brace_delta == 1)
        & (zero_if_null("brackets") + bracket_delta == 1)
    )
    df = layer_groups.with_earlier(
        df.withColumn("is_cut", is_boundary), chunk=(F.sum, is_boundary.cast("int"))
    )
    return df.select(
        "layer_id", "file_size", "chunk", "piece", "is_cut", "value"
    ).fillna(0)


def _assemble_chunks(pieces_df: DataFrame) -> DataFrame:
    """Concatenate the pieces of each chunk into a ``json`` object.

    The text reader strips a leading BOM and the last piece's closing brace, if any. Both are
    inferred from ``spare``, the file size minus the bytes of its pieces with one brace each.
    """
    extra_bytes = (F.max("file_size") - F.sum(octet_length("value") + 1)).alias("spare")
    file_stats_df = materialize(
        pieces_df.groupBy("layer_id").agg(
            extra_bytes, F.max("piece").alias("last_piece")
        )
    )
    is_last = col("piece") == col("last_piece")
    text = concat_ws(
        "",
        when((col("piece") == 0) & (col("spare") > 0), "\ufeff"),
        "value",
        when(~is_last | col("spare").isin(0, 3), "}"),
        when(~is_last & col("is_cut"), "]}"),
    )
    chunk_text = array_join(
        sort_array(collect_list(struct("piece", text.alias("t"))))["t"], ""
    )
    json = concat_ws(
        "", when(col("chunk") > 0, f'{{"{_CONTINUATION_KEY}":[{{}}'), chunk_text
    )
    return (
        lookup(pieces_df, file_stats_df, ["layer_id"])
        .groupBy("layer_id", "chunk")
        .agg(json.alias("json"))
    )


def _with_features(chunks_df: DataFrame) -> DataFrame:
    """Add each chunk's ``features``, their offset (``before``), and whether it ``opens`` the array."""
    members = parse_json_arrays(col("json"), ["features", _CONTINUATION_KEY]).alias(
        "members"
    )
    parsed_df = chunks_df.select(
        "layer_id", "chunk", members, json_object_keys("json").alias("names")
    )
    layer_groups = OrderedGroups(materialize(parsed_df), ["layer_id"], ["chunk"])
    last_key = try_element_at("names", lit(-1))
    open_member = when(
        last_key != _CONTINUATION_KEY, struct("chunk", last_key.alias("name"))
    )
    df = layer_groups.with_earlier(layer_groups.rows, open_member=(F.max, open_member))

    has_features_key = holds(array_contains("names", "features"))
    continuation = col("members")[_CONTINUATION_KEY]
    features = when(has_features_key, col("members.features")).when(
        col("open_member.name") == "features",
        F.slice(continuation, 2, array_size(continuation)),
    )
    is_valid_json = isnotnull("members") & isnotnull("names")
    df = df.withColumns(
        {"features": features, "opens": has_features_key, "is_sound": is_valid_json}
    )
    df = layer_groups.with_earlier(df, before=(F.sum, array_size("features"))).fillna(
        0, "before"
    )
    return df.select("layer_id", "chunk", "features", "before", "opens", "is_sound")
