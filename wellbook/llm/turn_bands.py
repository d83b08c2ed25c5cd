"""Split conversations of any length into rows of bounded size.

Trie depths are divided into *bands* with a fixed number of turns. A conversation has one *segment*
(one row) for each band that it reaches. A segment starts with an *anchor*, a single digest of all
earlier turns, so two segments share a prefix only as far as their conversations do. It ends with
the first turn of the next band, which shows how its last prefix branches.
"""

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from wellbook.llm.corpus import checkpoint_to_storage, text_or_empty
from wellbook.operators.ordered import with_row_number

# Turns are compared by their SHA-256, truncated to this many bytes.
DIGEST_BYTES = 16
BAND_KEY = ["conv_id", "band"]

_EMPTY_PREFIX_DIGEST = bytes(DIGEST_BYTES)


def split_into_bands(
    turns: DataFrame,
    conversations: DataFrame | None,
    token_count: Column | None,
    band_turns: int,
) -> DataFrame:
    """Return the ``path`` of digests and their ``tokens`` per ``conv_id`` and ``band``.

    The result is checkpointed to storage. The anchor has a token count of zero. A conversation that
    ends on a band boundary gets an anchor-only row in the next band, and a conversation without
    turns gets one in the first band.
    """
    hashed = checkpoint_to_storage(
        _hash_turns(turns, token_count).withColumn("row", monotonically_increasing_id())
    )
    numbered = number_turns(hashed, ["turn", "digest", "row"], "depth")
    band_ids = expr(
        f"sequence(greatest(depth - 2, 0) div {band_turns}, depth div {band_turns})"
    )
    is_after_anchor = col("depth") > col("band") * band_turns
    step = when(is_after_anchor, struct("depth", "digest", "tokens"))
    rows = numbered.withColumn("band", explode(band_ids)).select(
        *BAND_KEY, step.alias("step")
    )
    if conversations is not None:
        placeholders = conversations.select(
            col("conv_id").cast("long"), lit(0).alias("band")
        )
        rows = rows.unionByName(placeholders.dropna(), allowMissingColumns=True)
    hashed = sort_array(collect_list("step"))
    path = unhex(array_join(transform(hashed["digest"], F.hex), ""))
    segments = checkpoint_to_storage(
        rows.groupBy(*BAND_KEY).agg(
            path.alias("path"), hashed["tokens"].alias("tokens")
        )
    )

    first_band = _prepend_anchor(segments.filter("band = 0"), lit(_EMPTY_PREFIX_DIGEST))
    later_bands = segments.filter("band > 0")
    if later_bands.isEmpty():
        return first_band
    later_bands = later_bands.join(
        _compute_anchors(segments, band_turns).hint("merge"), BAND_KEY
    )
    return first_band.union(
        checkpoint_to_storage(_prepend_anchor(later_bands, col("anchor")))
    )


def number_turns(
    turns: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each conversation's turns from 1, using range partitioning if one is very long."""
    max_turns = turns.groupBy("conv_id").count().agg(F.max("count")).first()[0]
    return with_row_number(turns, ["conv_id"], order_by, output_col, max_turns or 0)


def _hash_turns(turns: DataFrame, token_count: Column | None) -> DataFrame:
    role = text_or_empty("role")
    text = text_or_empty()
    content = concat_ws(":", octet_length(role), role, text)
    digest = unhex(left(sha2(content, 256), lit(2 * DIGEST_BYTES)))
    size = length(text) if token_count is None else coalesce(token_count, lit(0))
    derived_cols = [digest.alias("digest"), size.cast("long").alias("tokens")]
    return turns.select(col("conv_id").cast("long"), "turn", *derived_cols).dropna(
        subset="conv_id"
    )


def _prepend_anchor(segments: DataFrame, anchor: Column) -> DataFrame:
    tokens = array_prepend("tokens", lit(0).cast("long")).alias("tokens")
    return segments.select(*BAND_KEY, concat(anchor, "path").alias("path"), tokens)


def _compute_anchors(segments: DataFrame, band_turns: int) -> DataFrame:
    """Compute anchors as a hash chain over a conversation's full bands, streaming one hash each."""

    def chain_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor = _EMPTY_PREFIX_DIGEST
        for batch in batches:
            anchors = []
            for band, band_hash in zip(
                batch["band"].to_pylist(), batch["link"].to_pylist()
            ):
                previous_anchor = anchor if band > 1 else _EMPTY_PREFIX_DIGEST
                anchor = sha256(previous_anchor + band_hash).digest()[:DIGEST_BYTES]
                anchors.append(anchor)
            yield batch.select(BAND_KEY).append_column(
                "anchor", pa.array(anchors, pa.binary())
            )

    band_hash = unhex(sha2(substring("path", 1, band_turns * DIGEST_BYTES), 256))
    full_bands = segments.filter(F.size("tokens") >= band_turns)
    band_hashes = full_bands.select(
        "conv_id", (col("band") + 1).alias("band"), band_hash.alias("link")
    )
    sorted_hashes = band_hashes.repartition("conv_id").sortWithinPartitions(*BAND_KEY)
    return sorted_hashes.mapInArrow(
        chain_hashes, "conv_id long, band long, anchor binary"
    )
