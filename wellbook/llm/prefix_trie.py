"""Build a trie of shared conversation prefixes and compute the tokens saved by prefix sharing.

Conversations are sorted by their turn digests, so no text is shuffled. The conversations sharing a
prefix of d turns then form a contiguous interval, in which adjacent rows have a longest common
prefix (LCP) of at least d turns. Both bounds of the interval are found by binary search in a sparse
table of LCP lengths. Prefixes are independent of each other, so no stack or trie traversal is
needed, and node statistics reduce to range minima and differences of cumulative sums.

The sorted rows are partitioned into equal-sized blocks, regardless of content. A search that
crosses a block boundary continues in a second sparse table of per-block minima. Each block
contributes one *fragment* (a partial aggregate) to a node that spans several blocks, so a prefix
is aggregated from one row per block, however many conversations share it.

The sorted rows are conversation segments of bounded length (see ``turn_bands``), which also bounds
the size of a block. All bands are processed together. If there is more than one, a preliminary pass
over the later bands computes each segment's descendant leaves and saved tokens, which are included
in the cumulative sums.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    explode,
    expr,
    get,
    least,
    lit,
    negative,
    sequence,
    sha2,
    size,
    struct,
    when,
)

from wellbook.llm import arrays
from wellbook.llm.corpus import get_shuffle_partitions, checkpoint_to_storage
from wellbook.llm.range_minima import SparseTable
from wellbook.llm.text import to_bytes
from wellbook.llm.turn_bands import DIGEST_BYTES, BAND_KEY, split_into_bands
from wellbook.operators.digests import compute_line_digests
from wellbook.operators.joins import lookup
from wellbook.operators.ordered import OrderedGroups, with_row_number

# The block size grows to stay within this limit, which caps the broadcast minima at 4 MiB.
_MAX_BLOCKS = 1 << 20

_SUM_COLUMNS = ["n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens"]
_DESCENDANT_COLUMNS = ["leaves_below", "saved_below"]
_FRAGMENT_SCHEMA = f"""
    block long, first long, depth long, conv_id long, {', '.join(f'{n} long' for n in _SUM_COLUMNS)},
    starts_earlier boolean, reaches_end boolean, parent_conv_id long,
    parent_starts_earlier boolean, ends array<long>, band long
"""


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as two tables. Each conversation has one zero-based sort position per band.

    Attributes:
        nodes: One row per distinct prefix, shared by the ``n_convs`` conversations starting at
            position ``first``. ``conv_id`` is their smallest id and ``depth`` is the prefix length
            in turns. Also includes ``parent_conv_id``, ``n_children`` and ``n_ends``, the number of
            conversations ending at the node. ``n_leaves`` and ``saved_tokens`` cover the node's
            subtree, including the node itself.
        ends: The sorted ``conv_ids`` that end at the node identified by ``first`` and ``depth``,
            starting at position ``place``. If ``is_whole`` is false, the list may be split across
            several rows.
    """

    nodes: DataFrame
    ends: DataFrame

    def report(self) -> DataFrame:
        """Return the nodes, each with a digest of the sorted, comma-separated ids that end there.

        Long lists are hashed incrementally, so there is no limit on the number of ids per node.
        """
        ids_csv = array_join("conv_ids", ",")
        separator = when(col("place") > col("first"), ",")
        chunks = self.ends.filter("not is_whole").select(
            col("first").alias("file_id"),
            col("place").alias("line_no"),
            concat_ws("", separator, ids_csv).alias("record_text"),
            lit("").alias("line_end"),
        )
        digests = self.ends.filter("is_whole").select(
            "first", sha2(ids_csv, 256).alias("sha256")
        )
        digests = digests.union(compute_line_digests(chunks).drop("byte_count"))
        digest = when(col("n_ends") > 0, col("sha256")).otherwise(sha2(lit(""), 256))
        joined = self.nodes.join(digests.hint("merge"), "first", "left")
        metric_columns = [name for name in _SUM_COLUMNS if name != "n_ends"]
        return joined.select(
            "conv_id",
            "depth",
            "parent_conv_id",
            *metric_columns,
            digest.alias("ends_sha256"),
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    block_rows: int = 1 << 15,
    band_turns: int = 64,
) -> PrefixTrie:
    """Build a prefix trie from a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    A node saves the ``tokens`` of its last turn once for each conversation after the first.
    ``tokens`` defaults to the text length in code points; a custom expression must depend only on
    role and text. Ids in ``conversations`` are included even if they have no turns. ``block_rows``
    and ``band_turns`` limit memory use per task and do not affect the result.

    - A null role or text is treated as empty, null turns sort first, and null ids are ignored.
    - Ties on turn number are broken by digest, so the order is consistent across conversations.
      A duplicate row counts as an additional turn.
    - There is no limit on text length or on the number of turns per conversation.
    - Other columns are ignored. With no conversations there are no nodes, not even a root.
    """
    if min(block_rows, band_turns) < 1:
        raise ValueError("block_rows and band_turns must be positive")
    segments = split_into_bands(turns, conversations, tokens, band_turns)
    band_trie = _build_band_trie(
        _with_descendant_totals(segments, band_turns, block_rows), block_rows
    )

    def to_absolute_depths(df: DataFrame) -> DataFrame:
        """Keep each band's own turns and the root (band 0's anchor), and make depths absolute."""
        band_depth = col("depth") - 1
        band = col("band")
        in_band = df.filter(band_depth.between(least(band, lit(1)), band_turns))
        return in_band.withColumn("depth", band * band_turns + band_depth).drop("band")

    parent_id = when(col("depth") > 0, col("parent_conv_id"))
    nodes = to_absolute_depths(band_trie.nodes).withColumn("parent_conv_id", parent_id)
    return PrefixTrie(nodes, to_absolute_depths(band_trie.ends))


def _with_descendant_totals(
    segments: DataFrame, band_turns: int, block_rows: int
) -> DataFrame:
    """Add the leaf count and saved tokens that later bands contribute to each segment's prefixes.

    Each subtree rooted at a band's first turn is attributed to its smallest ``conv_id``. The
    subtree's root is excluded, because the previous band already counts it as a leaf.
    """
    zero_filled = segments.withColumns(
        dict.fromkeys(_DESCENDANT_COLUMNS, lit(0).cast("long"))
    )
    later_bands = zero_filled.filter("band > 0")
    if later_bands.isEmpty():
        return zero_filled
    subtree_roots = (
        _build_band_trie(later_bands, block_rows)
        .nodes.filter("depth = 2")
        .hint("merge")
    )
    multi_band = segments.filter((col("band") > 0) | (size("tokens") > band_turns))
    root_saved_tokens = (col("n_convs") - 1) * get("tokens", 1)
    contributions = multi_band.join(subtree_roots, BAND_KEY, "left").select(
        *BAND_KEY,
        negative("band").alias("height"),
        (col("n_leaves") - 1).alias("leaves"),
        (col("saved_tokens") - root_saved_tokens).alias("saved"),
    )
    bottom_up = OrderedGroups(
        checkpoint_to_storage(contributions), ["conv_id"], ["height"]
    )
    totals = bottom_up.with_earlier(
        bottom_up.rows,
        leaves_below=(F.sum, col("leaves")),
        saved_below=(F.sum, col("saved")),
    )
    totals = totals.select(*BAND_KEY, *_DESCENDANT_COLUMNS).hint("merge")
    return checkpoint_to_storage(
        segments.join(totals, BAND_KEY, "left").fillna(0, _DESCENDANT_COLUMNS)
    )


def _build_band_trie(segments: DataFrame, block_rows: int) -> PrefixTrie:
    """Build a trie of band segments. Depths include the anchor, and rows keep their ``band``."""
    n_rows = segments.count()
    block_size = min(
        block_rows, n_rows // get_shuffle_partitions(segments.sparkSession)
    )
    block_size = max(block_size, n_rows // _MAX_BLOCKS + 1)
    n_blocks = -(-n_rows // block_size)
    sorted_paths = _partition_into_blocks(segments, block_size).filter(
        col("block") < n_blocks
    )
    fragments = checkpoint_to_storage(
        sorted_paths.groupBy("block").applyInArrow(_build_fragments, _FRAGMENT_SCHEMA)
    )
    is_open = col("starts_earlier") | col("reaches_end")
    open_fragments = checkpoint_to_storage(
        _with_origin_blocks(fragments.filter(is_open), n_blocks)
    )
    return _merge_fragments(fragments.filter(~is_open), open_fragments)


def _partition_into_blocks(paths: DataFrame, block_size: int) -> DataFrame:
    """Sort paths into blocks, copying each block's last row into the next for LCP comparison."""
    numbered = with_row_number(paths, [], ["path", "conv_id"], "number")
    own_block = expr(f"(number - 1) div {block_size}")
    next_row_block = expr(f"number div {block_size}")
    exploded = numbered.withColumn(
        "block", explode(sequence(own_block, next_row_block))
    )
    return exploded.withColumns(
        {"place": col("number") - 1, "is_own": col("block") == own_block}
    )


def common_prefix_lengths(paths: pa.Array) -> np.ndarray:
    """Return the number of leading turns each path shares with the previous; -1 for the first."""
    data, offsets = to_bytes(paths)
    digests = data.view(f"V{DIGEST_BYTES}")
    offsets = offsets // DIGEST_BYTES
    lengths = np.diff(offsets)
    lcp = np.minimum(lengths[:-1], lengths[1:])
    pair_ids = arrays.lengths_to_segment_ids(lcp)
    depths = arrays.concat_ranges(0, lcp)
    is_mismatch = (
        digests[offsets[pair_ids] + depths] != digests[offsets[pair_ids + 1] + depths]
    )
    np.minimum.at(lcp, pair_ids[is_mismatch], depths[is_mismatch])
    return np.concatenate([[-1], lcp])


def _build_fragments(block: pa.Table) -> pa.Table:
    """Build one fragment per prefix in a block, aggregating that prefix's rows within the block.

    A fragment is *open* if it starts before the block (``starts_earlier``) or extends to its last
    row (``reaches_end``). ``parent_conv_id`` is null when the parent fragment is open.
    """
    block = block.sort_by("place")
    is_own = block["is_own"].to_numpy()
    tokens = block["tokens"].combine_chunks()
    lengths = tokens.value_lengths().to_numpy()
    lcp = common_prefix_lengths(block["path"].combine_chunks())
    # At a branch, the previous path is not a prefix of this one, so it ends in a leaf.
    is_branch = (lcp < np.roll(lengths, 1))[is_own]
    cumulative_tokens = arrays.lengths_to_offsets(tokens.flatten().to_numpy())
    starts = arrays.lengths_to_offsets(lengths)[:-1][is_own]
    block, lengths, lcp = block.filter(is_own), lengths[is_own], lcp[is_own]

    def count_prefix_tokens(rows: np.ndarray | slice, depths: np.ndarray) -> np.ndarray:
        return (
            cumulative_tokens[starts[rows] + np.maximum(depths, 0)]
            - cumulative_tokens[starts[rows]]
        )

    # Each row emits the prefixes not shared with the previous row; the block's first row emits all.
    min_depths = np.where(np.arange(len(lcp)) > 0, lcp + 1, 0)
    n_prefixes = lengths + 1 - min_depths
    rows = arrays.lengths_to_segment_ids(n_prefixes)
    depths = arrays.concat_ranges(min_depths, n_prefixes)
    lcp_table = SparseTable(lcp)
    lefts = lcp_table.last_below(rows + 1, depths)
    rights = lcp_table.next_below(rows + 1, depths)
    parent_rows = np.maximum(lcp_table.last_below(rows + 1, depths - 1), 0)
    parents = (arrays.lengths_to_offsets(n_prefixes)[:-1] - min_depths)[
        parent_rows
    ] + np.maximum(depths - 1, 0)

    def sum_excluding_first(values: np.ndarray) -> np.ndarray:
        cumulative = arrays.lengths_to_offsets(values)
        return cumulative[rights] - cumulative[lefts + 1]

    def sum_over_interval(column: str) -> np.ndarray:
        cumulative = arrays.lengths_to_offsets(block[column].to_numpy())
        return cumulative[rights] - cumulative[rows]

    conv_ids = block["conv_id"].to_numpy()
    min_conv_ids = SparseTable(conv_ids).minimum(rows, rights)
    starts_earlier = lefts < 0
    reaches_end = rights == len(conv_ids)
    # Each row after the first saves the tokens shared with the previous row, minus ancestor turns.
    shared_tokens = sum_excluding_first(count_prefix_tokens(slice(None), lcp))
    ancestor_tokens = (rights - lefts - 1) * count_prefix_tokens(rows, depths - 1)
    n_ends = np.bincount(
        arrays.lengths_to_offsets(n_prefixes)[1:] - 1, minlength=len(rows)
    )
    edge_parents = parents[~starts_earlier & (depths > 0)]
    return pa.table(
        {
            "block": block["block"].take(rows),
            "first": block["place"].take(rows),
            "depth": depths,
            "conv_id": min_conv_ids,
            "n_convs": rights - rows,
            "n_ends": n_ends,
            "n_children": np.bincount(edge_parents, minlength=len(rows)),
            "n_leaves": sum_excluding_first(is_branch)
            + ~starts_earlier
            + sum_over_interval("leaves_below"),
            "saved_tokens": shared_tokens
            - ancestor_tokens
            + sum_over_interval("saved_below"),
            "starts_earlier": starts_earlier,
            "reaches_end": reaches_end,
            "parent_conv_id": pa.array(
                min_conv_ids, mask=starts_earlier | reaches_end
            ).take(parents),
            "parent_starts_earlier": starts_earlier[parents],
            "ends": pa.ListArray.from_arrays(
                arrays.lengths_to_offsets(n_ends).astype(np.int32), conv_ids
            ),
            "band": block["band"].take(rows),
        }
    )


def _with_origin_blocks(open_fragments: DataFrame, n_blocks: int) -> DataFrame:
    """Add an ``origin`` column with the block in which each fragment's node starts.

    A node spanning several blocks always includes the last row of its origin block, so
    ``(origin, depth)`` is a unique key for it.
    """
    full_block_fragments = open_fragments.filter("starts_earlier and reaches_end")
    block_ids, depths = (
        full_block_fragments.groupBy("block").agg(F.max("depth")).toArrow().columns
    )
    block_minima = np.full(n_blocks, -1, np.int32)
    block_minima[block_ids.to_numpy()] = depths.to_numpy()
    broadcast_minima = open_fragments.sparkSession.sparkContext.broadcast(block_minima)

    def find_origins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minima_table = SparseTable(broadcast_minima.value)
        for batch in batches:
            own_blocks = batch["block"].to_numpy()
            earlier_blocks = minima_table.last_below(
                own_blocks, batch["depth"].to_numpy()
            )
            origins = np.where(batch["starts_earlier"], earlier_blocks, own_blocks)
            yield batch.append_column("origin", pa.array(origins))

    return open_fragments.mapInArrow(find_origins, f"{_FRAGMENT_SCHEMA}, origin long")


def _merge_fragments(
    closed_fragments: DataFrame, open_fragments: DataFrame
) -> PrefixTrie:
    """Aggregate open fragments into nodes, then link children and id lists to those nodes."""
    node_key = ["origin", "depth"]
    min_aggs = [
        F.min(name).alias(name) for name in ("first", "conv_id", "block", "band")
    ]
    merged = checkpoint_to_storage(
        open_fragments.groupBy(*node_key).agg(
            *min_aggs, *[F.sum(n).alias(n) for n in _SUM_COLUMNS]
        )
    )
    node_ids = merged.select(*node_key, struct("first", "conv_id").alias("node"))
    open_fragments = lookup(open_fragments, node_ids, node_key)

    # A block has at most two open fragments per depth: one at its start and one at its end.
    parent_key = ["block", "depth", "parent_starts_earlier"]
    parents = open_fragments.select(
        "block", col("depth") + 1, "starts_earlier", "node.conv_id"
    )
    first_fragments = open_fragments.filter("not starts_earlier").select(
        *node_key, "parent_starts_earlier"
    )
    node_columns = ["band", "first", "depth", "conv_id", *_SUM_COLUMNS]
    unresolved = closed_fragments.filter("parent_conv_id is null").select(
        *node_columns, "block", parent_key[-1]
    )
    unresolved = unresolved.union(
        merged.join(first_fragments, node_key).select(*unresolved.columns)
    )
    resolved = lookup(
        unresolved,
        checkpoint_to_storage(parents.toDF(*parent_key, "parent_conv_id")),
        parent_key,
        "left",
    )
    node_dfs = [closed_fragments.dropna(subset="parent_conv_id"), resolved]

    def select_ends(
        fragments: DataFrame, first_column: str, is_whole: bool
    ) -> DataFrame:
        id_lists = fragments.filter("n_ends > 0").select(
            "band", first_column, "depth", "first", "ends"
        )
        id_lists = id_lists.toDF("band", "first", "depth", "place", "conv_ids")
        return id_lists.withColumn("is_whole", lit(is_whole))

    local_nodes, resolved_nodes = (
        df.select(*node_columns, "parent_conv_id") for df in node_dfs
    )
    ends = select_ends(closed_fragments, "first", True).union(
        select_ends(open_fragments, "node.first", False)
    )
    return PrefixTrie(local_nodes.union(resolved_nodes), ends)
