"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Texts with identical shingle multisets are deduplicated first. The rest become candidates if their
BagMinHash signatures match in an entire LSH band, and every link is verified against the exact
multisets. One bucket can hold much of the corpus, so its candidate pairs are never materialised:

1. Each document is compared with its pivot, the most central document across all its buckets. This
   takes linear time and links most of the documents in a duplicate class.
2. If a bucket still has several classes, the documents outside its largest class (the probes) are
   compared with all members. No link is lost, and the largest class is never compared with itself.
3. Before step 2, skewed buckets caused by boilerplate are replaced with much smaller groups of
   documents that share a rare shingle. This prefix filter (Xiao et al., 2008) is exact.
4. Small groups with the same minimum document id are merged, so a text is shuffled once for all of
   them.

Comparisons run in tiles of bounded size, and each tile returns at most one link per document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from wellbook.functions.reshape import explode_variants
from wellbook.llm import arrays
from wellbook.llm.bag_minhash import Bags
from wellbook.llm.corpus import (
    select_id_and_text,
    join_decisions,
    checkpoint_to_storage,
    text_version,
    drop_rejected,
)
from wellbook.llm.text import Texts, iter_chunks, from_bytes
from wellbook.operators.components import connected_components
from wellbook.operators.joins import lookup
from wellbook.sources.tables import ensure_parallelism


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and partitioning settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of lower-cased, whitespace-separated words per shingle.
        threshold: Minimum weighted Jaccard similarity for two documents to be linked.
        bands, band_slots: Number of LSH bands and signature slots per band. With the defaults, the
            false negative probability is 5e-6 at a similarity of 0.8 and 6e-9 at 0.85.
        block_docs, block_bytes: Approximate block size; a tile is a pair of blocks. These do not
            affect results.
        small_group: Maximum size of the groups that are merged. Does not affect results.
        fan_out: Maximum tiles per salted join key (``relay``). A text needed by more tiles, such as
            a large group's pivot, is replicated across several keys. Does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_slots: int = 6
    block_docs: int = 256
    block_bytes: int = 1 << 20
    small_group: int = 32
    fan_out: int = 1024

    def bags(self, texts: pa.Array) -> Bags:
        """Build the shingle multiset of each text."""
        return Bags.of(Texts.of(texts), self.shingle_words)

    def is_reached(self, overlap, union):
        """Check whether ``overlap / union`` meets the threshold; the epsilon admits exact ties."""
        return overlap >= self.threshold * union - 1e-6


def near_duplicate_classes(
    docs: DataFrame, near: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``version`` and ``class_id``, the minimum id in the connected component.

    A text shorter than a shingle counts as one shingle. Null and blank texts are duplicates of each
    other. A row with a null id gets a null class. If different texts share an id, their classes are
    merged wherever that id is the smallest among the text's exact duplicates. Duplicate input rows
    produce duplicate output rows, the threshold is inclusive, and an empty input produces no rows.
    """
    texts = select_id_and_text(docs)
    signatures = checkpoint_to_storage(
        _compute_signatures(
            ensure_parallelism(texts).withColumn("version", text_version()), near
        )
    )
    representatives = checkpoint_to_storage(
        signatures.dropna(subset="doc_id")
        .groupBy("fingerprint")
        .agg(F.min(struct("doc_id", "version", "bytes", "bands")).alias("first"))
        .select("fingerprint", "first.*")
    )
    members = _bucket_members(representatives)
    candidates = checkpoint_to_storage(members.select("doc_id", "version").distinct())
    texts = checkpoint_to_storage(join_decisions(texts, candidates, "left_semi")[0])

    classes = _assign_duplicate_classes(
        _verify_candidate_links(_group_by_pivot(members), texts, near)
    )
    unresolved = _unresolved_members(
        _with_class_id(members, classes).withColumnRenamed("bucket", "group")
    )
    groups = _merge_groups(_split_skewed_buckets(unresolved, texts, near), near)
    classes = _assign_duplicate_classes(
        classes.union(_verify_candidate_links(groups, texts, near))
    )

    class_by_fingerprint = checkpoint_to_storage(
        _with_class_id(representatives, classes).select("fingerprint", "class_id")
    )
    classified = lookup(signatures, class_by_fingerprint, ["fingerprint"], "left")
    class_id = when(col("doc_id").isNotNull(), col("class_id")).alias("class_id")
    return classified.select("doc_id", "version", class_id)


def drop_near_duplicates(
    docs: DataFrame, near: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each duplicate class, preserving all columns.

    Ties between rows with the same id are broken by their other columns. All rows with a null id
    are kept.
    """
    duplicates = checkpoint_to_storage(
        near_duplicate_classes(docs, near)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "version")
        .agg(
            count("*").alias("rows"),
            (F.min("class_id") < col("doc_id")).alias("is_copy"),
        )
        .filter("is_copy or rows > 1")
    )
    unique_docs = drop_rejected(docs, duplicates)
    repeated_keys = duplicates.filter("not is_copy")
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_rows = join_decisions(docs, repeated_keys, "left_semi")[0].select(
        struct("*").alias("row")
    )
    deduplicated = repeated_rows.groupBy("row.doc_id").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _compute_signatures(texts: DataFrame, near: NearDedupConfig) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_slots = near.bands * near.band_slots
        for chunk in iter_chunks(batches):
            bags = near.bags(chunk["text"])
            row_offsets = np.arange(len(chunk) + 1, dtype=np.int32)
            slot_keys = bags.signatures(num_slots) * np.uint64(num_slots) + np.arange(
                num_slots, dtype=np.uint64
            )
            band_keys = (
                arrays.mix64(slot_keys)
                .reshape(-1, near.band_slots)
                .sum(axis=1)
                .view(np.int64)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "version": chunk["version"],
                    "fingerprint": from_bytes(
                        bags.fingerprints().ravel(), 16 * row_offsets
                    ),
                    "bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
                    "bands": pa.ListArray.from_arrays(
                        near.bands * row_offsets, band_keys
                    ),
                }
            )

    schema = (
        "doc_id long, version int, fingerprint binary, bytes long, bands array<long>"
    )
    return texts.mapInArrow(hash_batches, schema)


def _bucket_members(representatives: DataFrame) -> DataFrame:
    """Return the members of each LSH bucket that has more than one document.

    A document's ``centrality`` is the total size of its buckets. The source text of a set of
    near-duplicates matches most of them in most bands, so it has the highest centrality.
    """
    banded = representatives.select(
        "doc_id", "version", "bytes", explode("bands").alias("bucket")
    )
    bucket_sizes = checkpoint_to_storage(
        banded.groupBy("bucket").count().filter("count > 1")
    )
    centrality = F.sum("count").over(Window.partitionBy("doc_id", "version"))
    return checkpoint_to_storage(
        lookup(banded, bucket_sizes, ["bucket"]).withColumn("centrality", centrality)
    )


def _group_by_pivot(members: DataFrame) -> DataFrame:
    """Group each document with its pivot, the most central document in any of its buckets."""
    sort_key = struct(-col("centrality"), "doc_id", "bytes")
    bucket_pivots = checkpoint_to_storage(
        members.groupBy("bucket").agg(F.min(sort_key).alias("pivot"))
    )
    doc_pivots = lookup(members, bucket_pivots, ["bucket"]).groupBy("doc_id", "bytes")
    doc_pivots = doc_pivots.agg(F.min("pivot").alias("pivot")).filter(
        "doc_id != pivot.doc_id"
    )
    doc_and_pivot = explode_variants(
        {
            "doc_id": col(f"{prefix}doc_id"),
            "bytes": col(f"{prefix}bytes"),
            "is_probe": bool(prefix),
        }
        for prefix in ("", "pivot.")
    )
    return checkpoint_to_storage(
        doc_pivots.select(col("pivot.doc_id").alias("group"), doc_and_pivot).distinct()
    )


def _assign_duplicate_classes(links: DataFrame) -> DataFrame:
    components = connected_components(
        checkpoint_to_storage(links), "doc_id", "class_id"
    )
    return checkpoint_to_storage(
        components.select("node", "component").toDF("doc_id", "class_id")
    )


def _with_class_id(df: DataFrame, classes: DataFrame) -> DataFrame:
    joined = df.join(classes, "doc_id", "left")
    return joined.withColumn("class_id", coalesce("class_id", "doc_id"))


def _membership_hash() -> Column:
    """Return an order-independent hash of a group's document ids."""
    return F.sum(xxhash64("doc_id").cast("decimal(20)"))


def _unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of multi-class groups, flagging those outside the largest class as probes."""
    class_stats = members.groupBy("group", "class_id").agg(
        count("*").alias("n"),
        _membership_hash().alias("digest"),
        F.min("doc_id").alias("first"),
    )
    group_stats = class_stats.groupBy("group").agg(
        F.max(struct("n", "class_id")).class_id.alias("largest"),
        (F.sum("n") - F.max("n")).alias("probes"),
        F.sum("n").alias("size"),
        F.sum("digest").alias("digest"),
        F.min("first").alias("first"),
    )
    # Different bands or shingles often produce groups with identical members, so deduplicate them.
    by_membership = group_stats.filter("probes > 0").groupBy(*group_stats.columns[1:])
    unresolved = lookup(
        members,
        checkpoint_to_storage(by_membership.agg(F.min("group").alias("group"))),
        ["group"],
    )
    is_probe = (col("class_id") != col("largest")).alias("is_probe")
    group_cols = ["group", "probes", "size", "first"]
    return checkpoint_to_storage(
        unresolved.select(*group_cols, "doc_id", "bytes", "class_id", is_probe)
    )


def _split_skewed_buckets(
    members: DataFrame, texts: DataFrame, near: NearDedupConfig
) -> DataFrame:
    """Replace skewed buckets, and buckets containing only their probes, with rare-shingle groups.

    A bucket whose probes fit in one block is not considered skewed: its tiles read each non-probe
    text once, which is cheaper than exploding that text into shingles.
    """
    is_skewed = col("probes") > near.block_docs
    if members.filter(is_skewed).isEmpty():
        return members
    skewed_docs = members.filter(is_skewed).groupBy("doc_id", "bytes", "class_id")
    skewed_docs = checkpoint_to_storage(
        skewed_docs.agg(bool_or("is_probe").alias("is_probe"))
    )
    other_members = members.filter(~is_skewed).join(
        skewed_docs.filter("is_probe"), "doc_id", "left_anti"
    )
    shingle_groups = _group_by_rare_shingles(
        lookup(texts, skewed_docs, ["doc_id"]), near
    )
    regrouped = _unresolved_members(
        checkpoint_to_storage(lookup(shingle_groups, skewed_docs, ["doc_id"]))
    )
    retained = lookup(
        members,
        checkpoint_to_storage(other_members.select("group").distinct()),
        ["group"],
        "left_semi",
    )
    return retained.unionByName(regrouped)


def _group_by_rare_shingles(texts: DataFrame, near: NearDedupConfig) -> DataFrame:
    """Create a ``group`` for each shingle that could be the rarest one a probe shares with a match.

    The pair's overlap is bounded by ``rest``, the total count of that shingle and all more frequent
    ones. This bound must meet the threshold even against the smallest document with the shingle.
    Only probes are prefix-filtered; the large classes are just joined to the resulting groups.
    Shingles that occur in exactly the same documents, such as those of one passage, share a group.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            bags = near.bags(chunk["text"])
            doc_cols = {
                name: chunk[name].take(bags.owners)
                for name in ("doc_id", "class_id", "is_probe")
            }
            count_cols = {"n": bags.weights, "size": bags.sizes[bags.owners]}
            yield pa.record_batch(
                {**doc_cols, "shingle": bags.elements.view(np.int64), **count_cols}
            )

    schema = (
        "doc_id long, class_id long, is_probe boolean, shingle long, n long, size long"
    )
    shingles = checkpoint_to_storage(texts.mapInArrow(explode_shingles, schema))
    max_overlap = col("rest")
    doc_size = col("size")
    shingle_stats = shingles.groupBy("shingle").agg(
        xxhash64(_membership_hash()).alias("group"),
        count("*").alias("holders"),
        F.min(doc_size).alias("smallest"),
        (F.min("class_id") < F.max("class_id")).alias("spans_classes"),
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("holders"), "group", "shingle"
    )
    ranked = lookup(
        shingles.filter("is_probe"),
        checkpoint_to_storage(shingle_stats.filter("spans_classes")),
        ["shingle"],
    )
    ranked = ranked.withColumn("rest", F.sum("n").over(frequency_window))
    can_meet_threshold = near.is_reached(
        max_overlap, greatest(doc_size, doc_size + col("smallest") - max_overlap)
    )
    prefix_shingles = checkpoint_to_storage(
        ranked.filter(can_meet_threshold).select("group", "doc_id", "shingle")
    )
    group_shingles = checkpoint_to_storage(
        prefix_shingles.groupBy("group").agg(F.min("shingle").alias("shingle"))
    )
    non_probe_members = lookup(
        shingles.filter("not is_probe"), group_shingles, ["shingle"]
    )
    return (
        prefix_shingles.drop("shingle")
        .union(non_probe_members.select("group", "doc_id"))
        .distinct()
    )


def _merge_groups(members: DataFrame, near: NearDedupConfig) -> DataFrame:
    group_key = when(col("size") <= near.small_group, col("first")).otherwise(
        col("group")
    )
    merged = members.groupBy(group_key.alias("group"), "doc_id", "bytes")
    return checkpoint_to_storage(merged.agg(bool_or("is_probe").alias("is_probe")))


def _tiles(members: DataFrame, near: NearDedupConfig) -> DataFrame:
    """Hash-partition each group into blocks, and pair each probe block with every other block."""
    is_probe = col("is_probe")
    block_fraction = greatest(col("bytes") / near.block_bytes, lit(1 / near.block_docs))
    block_fraction = least(block_fraction, lit(1.0))
    block_counts = members.groupBy("group").agg(
        ceil(F.sum(when(is_probe, block_fraction))).alias("probe_blocks"),
        ceil(F.sum(when(is_probe, 0).otherwise(block_fraction))).alias("other_blocks"),
    )
    probe_blocks = col("probe_blocks")
    other_blocks = col("other_blocks")
    doc_hash = xxhash64("doc_id")
    block = when(is_probe, pmod(doc_hash, probe_blocks)).otherwise(
        probe_blocks + pmod(doc_hash, other_blocks)
    )
    num_partners = when(is_probe, probe_blocks + other_blocks).otherwise(probe_blocks)
    salts = sequence(lit(0), num_partners - 1, lit(near.fan_out))
    partners = sequence("relay", least(col("relay") + near.fan_out, num_partners) - 1)
    return (
        lookup(
            members,
            checkpoint_to_storage(block_counts.filter(probe_blocks > 0)),
            ["group"],
        )
        .withColumns({"block": block, "relay": explode(salts)})
        .withColumn("partner", explode(partners))
        # Every tile also compares within its blocks, so only single-block groups need a self-pair.
        .filter((col("block") != col("partner")) | (probe_blocks + other_blocks == 1))
        .select(
            "group",
            sort_array(array("block", "partner")).alias("tile"),
            "doc_id",
            "relay",
        )
    )


def _join_tile_texts(
    tiles: DataFrame, texts: DataFrame, near: NearDedupConfig
) -> DataFrame:
    """Join texts to tiles, replicating each text per salt (``relay``) to avoid join key skew."""
    tiles = checkpoint_to_storage(tiles)
    max_salts = (
        tiles.filter("relay > 0").groupBy("doc_id").agg(F.max("relay").alias("last"))
    )
    salts = sequence(lit(0), coalesce("last", lit(0)), lit(near.fan_out))
    salted_texts = lookup(
        texts, checkpoint_to_storage(max_salts), ["doc_id"], "left"
    ).select("doc_id", explode(salts).alias("relay"), "text")
    # Size estimates ignore exploded rows, so force a sort-merge join to prevent a broadcast.
    return tiles.join(salted_texts.hint("merge"), ["doc_id", "relay"])


def _verify_candidate_links(
    members: DataFrame, texts: DataFrame, near: NearDedupConfig
) -> DataFrame:
    """Link each document to the minimum id in its connected component within each tile."""

    def find_links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        bags = near.bags(tile["text"])
        doc_ids = tile["doc_id"].to_numpy()
        overlaps = bags.overlaps()
        unions = np.add.outer(bags.sizes, bags.sizes) - overlaps
        class_ids = doc_ids[_label_components(near.is_reached(overlaps, unions))]
        return pa.table(
            {
                "doc_id": doc_ids[class_ids < doc_ids],
                "class_id": class_ids[class_ids < doc_ids],
            }
        )

    tiles = _join_tile_texts(_tiles(members, near), texts, near).groupBy(
        "group", "tile"
    )
    return tiles.applyInArrow(find_links, "doc_id long, class_id long")


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with its component's minimum index, given a symmetric, reflexive matrix."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, len(labels)).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
