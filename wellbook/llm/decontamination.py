"""Detect benchmark items in a corpus, even when their numbers, names or units have been changed.

Documents and items are converted to templates (:mod:`wellbook.llm.templates`) and joined on the
hashes of their token windows. Aligned windows are then checked for consistent slot values: where
the item repeats a value, the document must repeat its replacement. This detects a question with
substituted names and numbers, but rejects text that only has the same stop words in the same order.

Documents are not compared with items pairwise. Items that differ only in their slot values form a
``family`` and share one set of windows. The benchmark windows matched in a document are hashed into
a fingerprint, its ``trace``, and each distinct fingerprint is checked once. This prevents frequent
templates and common instructions from causing a join explosion.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    flatten,
    get,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    struct,
    xxhash64,
)

from wellbook.llm import arrays
from wellbook.llm.bloom import BloomFilter
from wellbook.llm.corpus import (
    select_id_and_text,
    checkpoint_to_storage,
    text_version,
    text_or_empty,
    drop_rejected,
)
from wellbook.llm.templates import (
    NAME,
    TYPE_BITS,
    WHOLE_TEXT,
    Template,
    build_templates,
)
from wellbook.llm.text import Texts, iter_chunks
from wellbook.operators.joins import lookup
from wellbook.sources.tables import ensure_parallelism

_log = logging.getLogger(__name__)

_WINDOW_SCHEMA = "version int, window long, position long, slots array<long>"
_MATCH_SCOPES = ["anywhere", "only as a sentence", "only as a whole text"]


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds for flagging a document as contaminated.

    Attributes:
        window: Window size in tokens. A window is widened until it contains ``window // 2``
            literal (non-placeholder) words, up to the whole item if necessary.
        min_tokens: Minimum number of item tokens that must match. Shorter items must match in full.
        min_evidence: Number of literal words an item needs to match anywhere. With one fewer it
            must match a whole sentence or line, and with two fewer the whole document.
        min_consistency: Minimum fraction of substitutions that are one-to-one. Values below 1
            tolerate numbers that are equal by coincidence. Names must always be one-to-one.
    """

    window: int = 8
    min_tokens: int = 13
    min_evidence: int = 3
    min_consistency: float = 0.8


def item_reach(
    benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each ``item_id``'s match scope as ``found``; 'nowhere' if it has no word or number."""
    return _item_match_scopes(benchmark, _item_windows(benchmark, overlap))


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the items of ``benchmark`` (``item_id``, ``text``) that each document contains.

    The result has one row per ``doc_id``, ``version`` and family, with the family's first
    ``item_id``, its ``n_items``, its ``coverage`` from 0 to 1, and whether the best match is
    ``reparameterised``. Null and empty texts never match, duplicate documents and items count once,
    and the result is empty if either input is. Document windows are prefiltered with a Bloom filter
    of the benchmark before any shuffle, and document text is never shuffled.
    """
    candidates, matches = _match_documents(docs, benchmark, overlap)
    return lookup(candidates, checkpoint_to_storage(matches), ["trace"]).drop("trace")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each row's ``contaminated`` flag, number of matched items and highest-coverage item.

    Ties on coverage are broken by the smallest item id. Duplicate rows are preserved, null or empty
    text is never flagged, and empty input produces no rows.
    """
    candidates, matches = _match_documents(docs, benchmark, overlap)
    match_struct = struct("item_id", "coverage", "reparameterised")
    match_summary = matches.groupBy("trace").agg(
        F.sum("n_items").alias("n_items"),
        min_by(match_struct, struct(-col("coverage"), "item_id")).alias("best"),
    )
    join_key = struct("doc_id", "version").alias("key")
    flagged = lookup(
        candidates, checkpoint_to_storage(match_summary), ["trace"]
    ).select(join_key, "n_items", "best")
    doc_keys = (
        select_id_and_text(docs).withColumn("version", text_version()).select(join_key)
    )
    return doc_keys.join(flagged, "key", "left").select(
        "key.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark item, keeping all columns."""
    candidates, matches = _match_documents(docs, benchmark, overlap)
    return drop_rejected(
        docs,
        lookup(
            candidates,
            checkpoint_to_storage(matches.select("trace").distinct()),
            ["trace"],
        ),
    )


def _match_documents(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return candidate documents with their ``trace``, and the items matched by each trace."""
    windows = checkpoint_to_storage(_item_windows(benchmark, overlap))
    for scope, count in (
        _item_match_scopes(benchmark, windows).groupBy("found").count().collect()
    ):
        if scope != _MATCH_SCOPES[0]:
            _log.warning(
                "%d benchmark items can be found %s; see item_reach", count, scope
            )
    items = checkpoint_to_storage(_distinct_family_windows(windows))
    hits = checkpoint_to_storage(
        _fingerprint_matched_windows(
            checkpoint_to_storage(_document_windows(docs, windows, overlap)), items
        )
    )
    candidates = hits.select("doc_id", "version", "trace").distinct()
    traces = hits.select("trace", "window", "position", "slots").distinct()
    return candidates, _matched_items(traces, items, overlap)


def _item_match_scopes(benchmark: DataFrame, windows: DataFrame) -> DataFrame:
    items = windows.select("item_id", "standing")
    items = items.unionByName(benchmark.select("item_id"), allowMissingColumns=True)
    scope = coalesce(
        get(lit(_MATCH_SCOPES), F.min("standing").cast("int")), lit("nowhere")
    )
    return items.groupBy("item_id").agg(scope.alias("found"))


def _distinct_family_windows(windows: DataFrame) -> DataFrame:
    """Deduplicate windows within each family, keeping the slot values of its first item."""
    key_cols = ["family", "view", "tokens", "position", "width"]
    first_item = F.min(struct("item_id", "version", "slots")).alias("first")
    representatives = windows.groupBy(*key_cols).agg(
        first_item, F.count("*").alias("n_items")
    )
    family_windows = (
        windows.select(*key_cols, "window").distinct().join(representatives, key_cols)
    )
    return family_windows.selectExpr(
        "family",
        "first.item_id",
        "n_items",
        "view",
        "tokens",
        "window",
        "position as item_position",
        "first.slots as item_slots",
    )


def _fingerprint_matched_windows(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Drop Bloom filter false positives and hash each document's windows into its ``trace``.

    Positions are relative to the first matched window, so surrounding text doesn't affect the hash.
    """
    window_views = checkpoint_to_storage(items.select("window", "view").distinct())
    hits = (
        lookup(windows, window_views, ["window"])
        .distinct()
        .repartition("doc_id", "version")
    )
    first_position = F.min("position").over(
        Window.partitionBy("doc_id", "version", "view")
    )
    hashes = [
        bit_xor(xxhash64(lit(salt), "window", "position", "slots")) for salt in (0, 1)
    ]
    fingerprint = array(
        [hash_col.over(Window.partitionBy("doc_id", "version")) for hash_col in hashes]
    )
    return hits.withColumn("position", col("position") - first_position).withColumn(
        "trace", fingerprint
    )


def _matched_items(
    traces: DataFrame, items: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Align traces with families and keep matches that are long enough and slot-consistent."""
    key_cols = ["trace", "family", "item_id", "n_items"]
    token_positions = sequence(
        "item_position", col("item_position") + size("slots") - 1
    )
    substitutions = F.filter(
        arrays_zip("item_slots", "slots"), lambda pair: pair.slots != 0
    )
    # Both collected arrays are bounded by the length of one item.
    alignments = (
        lookup(traces, items, ["window"])
        .groupBy(*key_cols, "view", "tokens", col("position") - col("item_position"))
        .agg(
            _collect_array_union(token_positions).alias("places"),
            _collect_array_union(substitutions).alias("swaps"),
        )
    )
    name_substitutions = F.filter(
        "swaps", lambda pair: pair.slots.bitwiseAND(TYPE_BITS) == NAME
    )
    matches = (
        alignments.filter(_is_one_to_one(col("swaps"), overlap.min_consistency))
        .filter(_is_one_to_one(name_substitutions, 1.0))
        .groupBy(*key_cols, "view", "tokens")
        .agg(
            size(_collect_array_union(col("places"))).alias("matched"),
            bool_or(exists("swaps", lambda pair: pair.item_slots != pair.slots)).alias(
                "changed"
            ),
        )
        .filter(col("matched") >= least("tokens", lit(overlap.min_tokens)))
    )
    coverage = col("matched") / col("tokens")
    best_matches = matches.groupBy(*key_cols).agg(
        F.max(coverage).alias("coverage"),
        max_by("changed", struct(coverage, ~col("changed"))).alias("reparameterised"),
    )
    return best_matches.drop("family")


def _is_one_to_one(substitutions: Column, min_ratio: float) -> Column:
    """Check that the ratio of distinct values to pairs is at least ``min_ratio`` on both sides."""
    distinct_counts = [
        size(array_distinct(substitutions[side])) for side in ("item_slots", "slots")
    ]
    return least(*distinct_counts) >= min_ratio * size(substitutions) - 1e-9


def _collect_array_union(array_col: Column) -> Column:
    return array_distinct(flatten(collect_set(array_col)))


def _build_window_columns(
    keys: pa.RecordBatch,
    template: Template,
    starts: np.ndarray,
    ends: np.ndarray,
    hashes: np.ndarray,
) -> dict[str, pa.Array | np.ndarray]:
    """Build the output columns for each window: its source row's keys, hash, position and slots."""
    row_indices = np.searchsorted(template.tokens.offsets, starts, "right") - 1
    slots = template.values[arrays.concat_ranges(starts, ends - starts)].view(np.int64)
    return {
        **{name: keys[name].take(row_indices) for name in keys.column_names},
        "window": hashes.view(np.int64),
        "position": starts - template.tokens.offsets[row_indices],
        "slots": pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(ends - starts).astype(np.int32), slots
        ),
    }


def _widen_windows(template: Template, overlap: OverlapConfig) -> np.ndarray:
    """Return the start, end and required match scope (``standing``) of each widened item window."""
    tokens = template.tokens
    min_literals = overlap.window // 2
    literal_cumsum = arrays.lengths_to_offsets(template.values == 0)
    min_widths = tokens.counts.clip(0, overlap.window)
    starts = np.flatnonzero(tokens.remaining >= min_widths[tokens.owners])
    item_starts, item_ends = (
        tokens.offsets[tokens.owners[starts] + shift] for shift in (0, 1)
    )
    ends = np.maximum(
        starts + overlap.window,
        np.searchsorted(literal_cumsum, literal_cumsum[starts] + min_literals),
    )
    ends = np.minimum(ends, item_ends)
    starts = np.clip(
        np.searchsorted(literal_cumsum, literal_cumsum[ends] - min_literals, "right")
        - 1,
        item_starts,
        starts,
    )
    scopes = np.maximum(
        overlap.min_evidence - (literal_cumsum[ends] - literal_cumsum[starts]), 0
    )
    return np.unique(np.stack([starts, ends, scopes])[:, scopes <= WHOLE_TEXT], axis=1)


def _item_windows(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return the windows of every item. A window's ``anchor`` is the hash of its token prefix."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            templates = list(build_templates(Texts.of(chunk["text"])))
            offsets = templates[-1].tokens.offsets
            family_hashes = templates[-1].run_hashes(offsets[:-1], offsets[1:])
            for template in templates:
                family_hashes = arrays.mix64(family_hashes) + template.slot_patterns()
            for template in templates:
                starts, ends, scopes = np.ascontiguousarray(
                    _widen_windows(template, overlap)
                )
                anchor_widths = (ends - starts).clip(0, overlap.window)
                anchors = np.zeros(len(starts), np.uint64)
                for width in np.unique(anchor_widths):
                    anchors[anchor_widths == width] = template.window_hashes(width)[
                        starts[anchor_widths == width]
                    ]
                row_indices = template.tokens.owners[starts]
                hashes = template.run_hashes(starts, ends) + scopes.view(np.uint64)
                yield pa.record_batch(
                    {
                        **_build_window_columns(
                            chunk.drop_columns("text"), template, starts, ends, hashes
                        ),
                        "family": family_hashes[row_indices].view(np.int64),
                        "view": np.full(len(starts), template.view),
                        "tokens": template.tokens.counts[row_indices],
                        "width": ends - starts,
                        "standing": scopes,
                        "anchor": anchors.view(np.int64),
                    }
                )

    items = benchmark.select("item_id", text_version(), text_or_empty()).distinct()
    id_type = items.schema["item_id"].dataType.simpleString()
    extra_fields = (
        "family long, view long, tokens long, width long, standing long, anchor long"
    )
    return items.mapInArrow(
        generate_windows, f"item_id {id_type}, {_WINDOW_SCHEMA}, {extra_fields}"
    )


def _document_windows(
    docs: DataFrame, windows: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return the document windows that pass a Bloom filter of the benchmark windows.

    The benchmark's window widths, bounded by its longest item, are tried only at anchor matches.
    """
    window_specs = windows.select("view", "width", "standing").distinct().toArrow()
    views, widths, scopes = (column.to_numpy() for column in window_specs.columns)
    anchor_widths = widths.clip(0, overlap.window)
    keys = windows.select(explode(array("anchor", "window")).alias("key"))
    bloom_filter = docs.sparkSession.sparkContext.broadcast(BloomFilter.of(keys, "key"))

    def find_candidates(template: Template, anchor_width: int) -> list[np.ndarray]:
        anchor_starts = bloom_filter.value.passing(template.window_hashes(anchor_width))
        spec_ids = np.flatnonzero(
            (views == template.view) & (anchor_widths == anchor_width)
        )
        anchor_idx, spec_idx = np.nonzero(
            template.tokens.remaining[anchor_starts, None] >= widths[spec_ids]
        )
        starts = anchor_starts[anchor_idx]
        required_scopes = scopes[spec_ids[spec_idx]]
        ends = starts + widths[spec_ids[spec_idx]]
        hashes = template.run_hashes(starts, ends) + required_scopes.view(np.uint64)
        hit_idx = bloom_filter.value.passing(hashes)
        if required_scopes[hit_idx].any():
            hit_idx = hit_idx[
                template.standing(starts[hit_idx], ends[hit_idx])
                >= required_scopes[hit_idx]
            ]
        return [starts[hit_idx], ends[hit_idx], hashes[hit_idx]]

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for template in build_templates(Texts.of(chunk["text"])):
                for anchor_width in np.unique(anchor_widths[views == template.view]):
                    candidates = find_candidates(template, anchor_width)
                    yield pa.record_batch(
                        _build_window_columns(
                            chunk.drop_columns("text"), template, *candidates
                        )
                    )

    texts = ensure_parallelism(select_id_and_text(docs)).withColumn(
        "version", text_version()
    )
    return texts.mapInArrow(generate_windows, f"doc_id long, {_WINDOW_SCHEMA}")
