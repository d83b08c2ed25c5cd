"""Bin-pack document pieces into few training sequences without splitting them further.

Best-fit decreasing (Johnson, 1973; for training data, Ding et al., 2024) processes pieces by
descending length and assigns each to the fullest sequence with enough space. The algorithm is
sequential, so it is parallelised here as a tree:

1. Pieces are randomly partitioned into equal-sized groups, and each group is packed independently.
2. A group emits its nearly full bins and passes each underfull bin to its parent as a single item.
3. The parent packs its children's items in the same way, and the root emits all remaining bins.

No two bins from the same group fit together, so at most one is half empty, and a parent can fill
only as many bins as it has children. A group therefore passes up only its emptiest bins, which
bounds the size of every task without adding sequences. Only lengths are shuffled through the tree.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from wellbook.llm.corpus import checkpoint_to_storage, unique_column_name
from wellbook.operators.joins import lookup
from wellbook.operators.ordered import with_row_number


@dataclass(frozen=True)
class PackingConfig:
    """Settings for the sequence capacity and the packing tree.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        nearly_full: Fill ratio at which a bin is emitted immediately.
        group_items: Maximum number of items packed together at any level.
        fan_in: Number of child groups per parent.
    """

    capacity: int = 4096
    nearly_full: float = 0.995
    group_items: int = 8192
    fan_in: int = 32

    def __post_init__(self) -> None:
        if not 2 <= self.fan_in <= self.group_items:
            raise ValueError("fan_in must be from 2 to group_items")


def pack_pieces(
    pieces: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Existing columns with those names are overwritten, and all others are preserved. The sequences
    are deterministic regardless of how the input is partitioned.

    - Ties between pieces of equal length are broken by row hash. Ties between equally full
      sequences go to the one opened first.
    - Duplicate rows are separate pieces, even if they make up a third of the table or all of it.
    - A null length counts as 0. A length below 0 or above the capacity raises an error.
    - An empty input produces no rows.
    """
    row_id_col = unique_column_name(pieces, "row")
    pieces = pieces.drop("sequence_id", "offset")
    indexed = checkpoint_to_storage(
        pieces.withColumn(row_id_col, monotonically_increasing_id())
    )
    length = coalesce(col("length").cast("long"), lit(0))
    length_error = raise_error(f"a piece's length must be from 0 to {packing.capacity}")
    items = indexed.select(
        col(row_id_col).alias("row"),
        when(length.between(0, packing.capacity), length)
        .otherwise(length_error)
        .alias("length"),
        xxhash64(*[indexed[f"`{name}`"] for name in pieces.columns]).alias("draw"),
    )
    items = with_row_number(items, [], ["draw", "row"], "item")
    items = items.withColumn("group", expr(f"(item - 1) div {packing.group_items}"))
    num_groups = -(-indexed.count() // packing.group_items)
    assignments = _pack_tree(items.drop("draw"), num_groups, packing).select(
        "row", "bin", "offset"
    )
    return indexed.join(
        assignments.toDF(row_id_col, "sequence_id", "offset").hint("merge"), row_id_col
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the binary ``ids`` of packed pieces into one row per ``sequence_id``.

    ``pieces`` records each piece's position, so attention can be masked at document boundaries.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    token_ids = unhex(array_join(transform(sorted_pieces["ids"], F.hex), ""))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        token_ids.alias("ids"),
        transform(sorted_pieces, lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each length in order to the fullest bin it fits, returning bin indices and offsets."""
    open_bins, assignments = [], []
    for length in lengths:
        best_index = bisect_left(open_bins, (length, 0))
        free_space, bin_index = (
            open_bins.pop(best_index)
            if best_index < len(open_bins)
            else (capacity, len(open_bins))
        )
        insort(open_bins, (free_space - length, bin_index))
        assignments.append((bin_index, capacity - free_space))
    return tuple(np.array(assignments, np.int64).reshape(-1, 2).T)


def _pack_tree(items: DataFrame, groups: int, packing: PackingConfig) -> DataFrame:
    """Assign each ``item`` its final ``bin`` and ``offset``. A bin's id is its first item's id."""
    packed = checkpoint_to_storage(_pack_groups(items, packing))
    if groups <= 1:
        return packed
    underfull_bins = packed.filter("is_underfull and item = bin").select(
        "item",
        col("load").alias("length"),
        expr(f"group div {packing.fan_in}").alias("group"),
    )
    merged_bins = _pack_tree(underfull_bins, -(-groups // packing.fan_in), packing)
    reassignments = merged_bins.filter("item != bin").select(
        "item", struct("bin", "offset")
    )
    joined = lookup(
        packed,
        checkpoint_to_storage(reassignments.toDF("bin", "move")),
        ["bin"],
        "left",
    )
    base_offset = coalesce("move.offset", lit(0))
    updated_cols = {
        "bin": coalesce("move.bin", "bin"),
        "offset": col("offset") + base_offset,
    }
    return joined.withColumns(updated_cols).drop("move")


def _pack_groups(items: DataFrame, packing: PackingConfig) -> DataFrame:
    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        lengths = group["length"].to_numpy()
        bin_indices, offsets = best_fit(lengths.tolist(), packing.capacity)
        bin_ids = group["item"].to_numpy()[np.unique(bin_indices, return_index=True)[1]]
        loads = np.bincount(bin_indices, lengths).astype(np.int64)
        is_underfull = loads < packing.nearly_full * packing.capacity
        fullest_bins = np.argsort(loads, stable=True)[
            packing.group_items // packing.fan_in :
        ]
        is_underfull[fullest_bins] = False
        bin_cols = {"bin": bin_ids, "load": loads, "is_underfull": is_underfull}
        for name, values in bin_cols.items():
            group = group.append_column(name, pa.array(values[bin_indices]))
        return group.append_column("offset", pa.array(offsets))

    added_fields = "bin long, load long, is_underfull boolean, offset long"
    return items.groupBy("group").applyInArrow(
        pack_group, f"{items.schema.toDDL()}, {added_fields}"
    )
