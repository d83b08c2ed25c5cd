"""Find windows that duplicate text from an earlier document, processing blocks of bounded size.

Byte- and word-level deduplication both need to co-locate identical windows in one task without
shuffling every window. Each window is keyed by its *anchor* (minimizer), the q-gram with the
smallest hash, which identical windows share. Consecutive windows with the same anchor are shuffled
together as a *passage*. Passages are bucketed by anchor, and a :class:`Matcher` compares their
actual text within each bucket. Hashes are used only for partitioning.

Skew and shuffle size are controlled in three ways:

- The matcher also runs map-side before every shuffle, emitting spans for later copies of a passage
  and dropping those copies. Even a text that makes up a third of the corpus is shuffled only once
  per block.
- An anchor shared by many *distinct* passages is treated as a hot key. Its windows are partitioned
  individually, by a hash of the full window.
- Passages are shuffled as compressed Arrow payloads (*packs*). A block is split at most ``fan_out``
  ways to keep payloads large, and higher bucket counts use several salted shuffle stages.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    length,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from wellbook.llm import arrays
from wellbook.llm.corpus import (
    select_id_and_text,
    get_shuffle_partitions,
    checkpoint_to_storage,
    text_version,
)
from wellbook.llm.text import CHUNK_BYTES, iter_chunks, from_bytes
from wellbook.operators.joins import union_by_name
from wellbook.sources.tables import ensure_parallelism

_PACK_SCHEMA = "route long, lane long, pack binary"
_SPAN_SCHEMA = "doc_id long, version int, start int, end int"
# Sentinel route for payloads that contain result spans instead of passages.
_FINISHED = -1
# Skewed anchors are identified by their low bits, which caps the broadcast list at 32 MiB.
_ANCHOR_HASH_SLOTS = 1 << 22
# Bytes sampled per average bucket to detect skewed anchors.
_PROBE_BYTES = 16 * 1024
# Approximate limit on buckets per task, even if the session has few shuffle partitions.
_BUCKETS_PER_TASK = 16


@dataclass(frozen=True)
class PartitioningConfig:
    """Partitioning settings. They affect performance only, never results.

    Attributes:
        bucket_bytes: Target size of the passages that a task compares at once.
        fan_out: Maximum number of splits per block of passages in one shuffle.
        waves: Number of passes over which the anchors are divided. Each pass rescans the corpus,
            but needs only its share of the shuffle disk space.
    """

    bucket_bytes: int = 16 << 20
    fan_out: int = 256
    waves: int = 2


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts tokenized into bytes or words.

    Text ``i`` has the tokens ``offsets[i]:offsets[i + 1]``, and token ``j`` has the bytes
    ``data[bounds[j]:bounds[j + 1]]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    def extract(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of the given token ranges, and their offsets."""
        byte_starts = self.bounds[starts]
        sizes = self.bounds[ends] - byte_starts
        return self.data.take(
            arrays.concat_ranges(byte_starts, sizes)
        ), arrays.lengths_to_offsets(sizes)


@dataclass(frozen=True)
class PassageBlock:
    """Passages to compare. Occurrence ``i`` is ``texts[passages[i]]`` in document ``docs[i]``.

    ``texts`` are distinct, and ``first_docs`` holds the minimum document ID for each.
    """

    texts: pa.BinaryArray
    first_docs: np.ndarray
    passages: np.ndarray
    docs: np.ndarray


class Matcher(ABC):
    """Base class for tokenizing text and finding duplicate windows of ``window`` tokens."""

    def __init__(self, window: int, anchor: int) -> None:
        if not 1 <= anchor <= window:
            raise ValueError(f"a window of {window} can't hold an anchor of {anchor}")
        self.window = window
        self.anchor = anchor

    @property
    def choices(self) -> int:
        """The number of q-grams per window, which is also the maximum windows per passage."""
        return self.window - self.anchor + 1

    @abstractmethod
    def units(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts into tokens."""

    @abstractmethod
    def gram_hashes(self, tokens: TokenizedTexts) -> np.ndarray:
        """Hash the q-gram of ``anchor`` tokens starting at each position."""

    @abstractmethod
    def repeats(self, block: PassageBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (occurrence, start, end) spans covering all windows also found in a lower-ID document."""


def remove_repeated_spans(
    docs: DataFrame, matcher: Matcher, config: PartitioningConfig
) -> DataFrame:
    """Return ``doc_id``, ``n_units``, the maximal repeated ``spans`` and the ``kept`` bytes."""
    texts_df = select_id_and_text(docs).withColumn("version", text_version())
    spans_df = _find_repeated_spans(
        ensure_parallelism(texts_df.dropna(subset="doc_id")), matcher, config
    )
    # collect_list is safe here because a document's spans are bounded by its length.
    doc_spans_df = spans_df.groupBy("doc_id", "version").agg(
        collect_list(struct("start", "end")).alias("spans")
    )

    def remove_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_remove_spans(chunk, matcher) for chunk in iter_chunks(batches))

    schema = "doc_id long, n_units long, spans array<struct<start: long, end: long>>, kept binary"
    return texts_df.join(doc_spans_df, ["doc_id", "version"], "left").mapInArrow(
        remove_from_batches, schema
    )


def _remove_spans(chunk: pa.RecordBatch, matcher: Matcher) -> pa.RecordBatch:
    tokens = matcher.units(chunk["text"])
    spans = chunk["spans"].flatten()
    rows = arrays.lengths_to_segment_ids(
        chunk["spans"].value_lengths().fill_null(0).to_numpy()
    )
    rows, starts, ends = arrays.merge_spans(
        rows, spans.field("start").to_numpy(), spans.field("end").to_numpy()
    )
    byte_starts, byte_ends = (
        tokens.bounds[tokens.offsets[rows] + boundary] for boundary in (starts, ends)
    )
    keep_mask = np.ones(len(tokens.data), bool)
    keep_mask[arrays.concat_ranges(byte_starts, byte_ends - byte_starts)] = False
    sizes = arrays.segment_sums(keep_mask, tokens.bounds[tokens.offsets])
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_units": np.diff(tokens.offsets),
            "spans": arrays.build_struct_lists(
                rows, len(chunk), start=starts, end=ends
            ),
            "kept": from_bytes(
                tokens.data[keep_mask], arrays.lengths_to_offsets(sizes)
            ),
        }
    )


def _find_repeated_spans(
    texts_df: DataFrame, matcher: Matcher, config: PartitioningConfig
) -> DataFrame:
    """Checkpoint each wave's repeated spans and return their union. Spans may overlap."""
    text_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    overlap_factor = 1 + 2 * (matcher.window - 1) / (matcher.choices + 1)
    num_buckets = max(
        math.ceil(text_bytes * overlap_factor / config.bucket_bytes / config.waves),
        min(get_shuffle_partitions(texts_df.sparkSession), config.fan_out),
    )
    skewed_slots = texts_df.sparkSession.sparkContext.broadcast(
        find_skewed_anchors(texts_df, matcher, config)
    )
    partitioner = _BucketPartitioner(matcher, config, num_buckets, skewed_slots)
    return union_by_name(
        [
            checkpoint_to_storage(partitioner.spans(texts_df, wave))
            for wave in range(config.waves)
        ]
    )


def find_skewed_anchors(
    texts_df: DataFrame, matcher: Matcher, config: PartitioningConfig
) -> np.ndarray:
    """Return the hash slots of anchors whose distinct passages exceed a quarter of a bucket.

    Like a range partitioner, this estimates sizes from a sample. It only affects load balancing.
    """
    sample_interval = max(1, config.bucket_bytes // _PROBE_BYTES)

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield from _split_into_passages(chunk, matcher).select(
                ["anchor", "text"]
            ).to_batches()

    sample_df = texts_df.filter(xxhash64("doc_id") % sample_interval == 0)
    slots_df = (
        sample_df.mapInArrow(extract_passages, "anchor long, text binary")
        .distinct()
        .groupBy("anchor")
        .agg(F.sum(length("text")).alias("size"))
        .filter(col("size") * sample_interval * 4 > config.bucket_bytes)
        .select(pmod("anchor", lit(_ANCHOR_HASH_SLOTS)))
        .distinct()
    )
    return np.sort(slots_df.toArrow().column(0).to_numpy())


def _split_into_passages(
    chunk: pa.RecordBatch,
    matcher: Matcher,
    skewed_slots: np.ndarray = np.empty(0, np.int64),
    wave: int = 0,
    num_waves: int = 1,
) -> pa.Table:
    """Split documents into the passages of one wave. Each window belongs to exactly one passage."""
    tokens = matcher.units(chunk["text"])
    gram_hashes = matcher.gram_hashes(tokens)
    minimizers = arrays.sliding_window_min(gram_hashes, matcher.choices)
    doc_starts = tokens.offsets[:-1]
    window_limits = np.maximum(tokens.offsets[1:] - matcher.window + 1, doc_starts)

    is_boundary = np.ones(len(minimizers) + 1, bool)
    np.not_equal(minimizers[1:], minimizers[:-1], out=is_boundary[1:-1])
    is_boundary[doc_starts] = is_boundary[window_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    starts, stops = boundaries[:-1], boundaries[1:]
    rows = arrays.lengths_to_segment_ids(
        np.diff(np.searchsorted(starts, tokens.offsets))
    )
    anchors = _positive_hash(minimizers[starts])
    selected = np.flatnonzero(
        (starts < window_limits[rows]) & ((anchors >> 48) % num_waves == wave)
    )

    is_skewed = (
        arrays.find_sorted(skewed_slots, anchors[selected] % _ANCHOR_HASH_SLOTS) >= 0
    )
    strides = np.where(is_skewed, 1, matcher.choices)
    passage_counts = (stops[selected] - starts[selected] + strides - 1) // strides
    selected, strides, is_skewed = (
        np.repeat(arr, passage_counts) for arr in (selected, strides, is_skewed)
    )
    starts = starts[selected] + arrays.concat_ranges(0, passage_counts) * strides
    ends = np.minimum(starts + strides, stops[selected]) + matcher.window - 1
    rows, anchors = rows[selected], anchors[selected]
    anchors[is_skewed] = _hash_full_windows(gram_hashes, starts[is_skewed], matcher)
    return pa.table(
        {
            "anchor": anchors,
            "doc_id": chunk["doc_id"].take(rows),
            "version": chunk["version"].take(rows),
            "start": (starts - doc_starts[rows]).astype(np.int32),
            "text": from_bytes(*tokens.extract(starts, ends)),
        }
    )


def _positive_hash(values: np.ndarray) -> np.ndarray:
    return (arrays.mix64(values) >> np.uint64(1)).view(np.int64)


def _hash_full_windows(
    gram_hashes: np.ndarray, starts: np.ndarray, matcher: Matcher
) -> np.ndarray:
    hashes = gram_hashes[starts + matcher.choices - 1]
    for offset in range(0, matcher.choices - 1, matcher.anchor):
        hashes = arrays.mix64(hashes) + gram_hashes[starts + offset]
    return _positive_hash(hashes)


def _deduplicate_passages(
    passages: pa.Table, matcher: Matcher
) -> tuple[pa.Table, pa.Table]:
    """Return the repeated spans within ``passages``, and the deduplicated passages.

    A passage that also occurs in a lower-ID document is a full duplicate. It can't be the first
    occurrence of any window, so it is safe to drop.
    """
    passages = passages.combine_chunks()
    texts = passages["text"].chunk(0)
    doc_ids = passages["doc_id"].to_numpy()
    keep_mask = np.ones(len(doc_ids), bool)
    span_arrays = [np.empty((3, 0), np.int64)]
    for rows in _iter_candidate_groups(passages):
        encoded = texts.take(rows).dictionary_encode()
        text_ids = encoded.indices.to_numpy().astype(np.int64)
        min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, text_ids, doc_ids[rows])
        block = PassageBlock(encoded.dictionary, min_doc_ids, text_ids, doc_ids[rows])
        occurrences, starts, ends = matcher.repeats(block)
        span_arrays.append(np.stack([rows[occurrences], starts, ends]))
        keep_mask[rows] = block.docs == min_doc_ids[text_ids]
    return _to_document_spans(passages, *np.hstack(span_arrays)), passages.filter(
        keep_mask
    )


def _iter_candidate_groups(passages: pa.Table) -> Iterator[np.ndarray]:
    """Yield small groups of rows whose anchor occurs in multiple documents, never splitting an anchor."""
    anchors = passages["anchor"].to_numpy()
    order = np.argsort(anchors)
    run_starts, counts = arrays.find_equal_runs(anchors[order])
    doc_ids = passages["doc_id"].to_numpy()[order]
    is_shared = np.minimum.reduceat(doc_ids, run_starts) < np.maximum.reduceat(
        doc_ids, run_starts
    )
    rows = order[np.repeat(is_shared, counts)]
    offsets = arrays.lengths_to_offsets(counts[is_shared])
    byte_offsets = arrays.lengths_to_offsets(
        pc.binary_length(passages["text"]).to_numpy()[rows]
    )
    for start, count in zip(
        *arrays.find_equal_runs(byte_offsets[offsets[:-1]] // CHUNK_BYTES)
    ):
        yield rows[offsets[start] : offsets[start + count]]


def _to_document_spans(
    passages: pa.Table, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Convert passage-relative spans to document offsets, merging spans of adjacent passages."""
    doc_ids, versions, offsets = (
        passages[name].to_numpy() for name in ("doc_id", "version", "start")
    )
    is_new_doc = np.append(
        True, (doc_ids[1:] != doc_ids[:-1]) | (versions[1:] != versions[:-1])
    )
    first_rows = np.flatnonzero(is_new_doc)[np.cumsum(is_new_doc)[rows] - 1]
    rows, starts, ends = arrays.merge_spans(
        first_rows, offsets[rows] + starts, offsets[rows] + ends
    )
    span_columns = {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    return pa.table(
        {"doc_id": doc_ids[rows], "version": versions[rows], **span_columns}
    )


@dataclass(frozen=True)
class _BucketPartitioner:
    """Shuffles passages into their buckets in one or more stages.

    A ``route`` of width ``w`` covers ``w`` buckets, and its payloads are salted across ``w`` values
    of the partition key ``lane``. Lanes are assigned to tasks round-robin, which balances load
    better than hash partitioning.
    """

    matcher: Matcher
    routing: PartitioningConfig
    buckets: int
    crowded: Broadcast

    def spans(self, texts_df: DataFrame, wave: int) -> DataFrame:
        """Extract, shuffle and compare the passages of one wave, and return the repeated spans.

        Row order determines which passages a task deduplicates locally and which it forwards. Rows
        are sorted so that a task retried after a failure produces identical shuffle output.
        """
        widths = [1]
        while widths[0] * self.routing.fan_out < self.buckets:
            widths.insert(0, widths[0] * self.routing.fan_out)
        num_partitions = max(
            get_shuffle_partitions(texts_df.sparkSession),
            self.buckets // _BUCKETS_PER_TASK,
        )

        def shuffle_and_sort(packed_df: DataFrame) -> DataFrame:
            partitioned_df = packed_df.repartitionById(
                num_partitions, (col("lane") % num_partitions).cast("int")
            )
            return partitioned_df.sortWithinPartitions("route", "lane", "pack")

        sorted_df = texts_df.sortWithinPartitions("doc_id", "version")
        packed_df = sorted_df.mapInArrow(
            lambda batches: self._start(batches, wave, widths[0]), _PACK_SCHEMA
        )
        for width in widths[1:]:
            packed_df = shuffle_and_sort(packed_df).mapInArrow(
                lambda batches, w=width: self._relay(batches, w), _PACK_SCHEMA
            )
        return shuffle_and_sort(packed_df).mapInArrow(
            lambda batches: self._finish(batches), _SPAN_SCHEMA
        )

    def _start(
        self, batches: Iterator[pa.RecordBatch], wave: int, width: int
    ) -> Iterator:
        skewed_slots = self.crowded.value
        num_waves = self.routing.waves
        tables = (
            _split_into_passages(chunk, self.matcher, skewed_slots, wave, num_waves)
            for chunk in iter_chunks(batches)
        )
        return self._deal(tables, width)

    def _relay(self, batches: Iterator[pa.RecordBatch], width: int) -> Iterator:
        for route, tables in _deserialize_by_route(batches):
            yield from (
                map(_serialize_spans, tables)
                if route == _FINISHED
                else self._deal(tables, width)
            )

    def _finish(self, batches: Iterator[pa.RecordBatch]) -> Iterator:
        for route, tables in _deserialize_by_route(batches):
            for spans in tables if route == _FINISHED else self._compare_all(tables):
                yield from spans.to_batches()

    def _compare_all(self, tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
        """Deduplicate a whole bucket, retaining only the first copy of each passage between blocks."""
        retained = []
        for block in _coalesce_tables(tables, 2 * self.routing.bucket_bytes):
            spans, *retained = _deduplicate_passages(
                pa.concat_tables([*retained, block]), self.matcher
            )
            yield spans

    def _deal(self, tables: Iterable[pa.Table], width: int) -> Iterator[pa.RecordBatch]:
        """Deduplicate each block locally, and serialize the remaining passages by route."""
        for block in _coalesce_tables(tables, self.routing.bucket_bytes // 2):
            spans, passages = _deduplicate_passages(block, self.matcher)
            if len(spans):
                yield _serialize_spans(spans)
            routes = passages["anchor"].to_numpy() % self.buckets // width
            order = pc.sort_indices(routes)
            passages, routes = passages.take(order), routes[order]
            run_starts, counts = arrays.find_equal_runs(routes)
            payloads = [
                _serialize_table(passages.slice(start, count))
                for start, count in zip(run_starts, counts)
            ]
            salted_keys = routes[run_starts] * width + _compute_salt(block) % width
            yield pa.record_batch(
                {"route": routes[run_starts], "lane": salted_keys, "pack": payloads}
            )


def _coalesce_tables(
    tables: Iterable[pa.Table], target_bytes: int
) -> Iterator[pa.Table]:
    """Concatenate small tables into non-empty tables of about ``target_bytes`` each."""
    buffer, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffer.append(table)
        buffered_bytes += table.get_total_buffer_size()
        if buffered_bytes >= target_bytes:
            yield pa.concat_tables(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def _compute_salt(table: pa.Table) -> int:
    return abs(hash((table["doc_id"][0].as_py(), table["start"][0].as_py())))


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _serialize_spans(spans: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "route": [_FINISHED],
            "lane": [_compute_salt(spans)],
            "pack": [_serialize_table(spans)],
        }
    )


def _deserialize_by_route(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.Table]]]:
    """Lazily deserialize payloads into tables grouped by route. Input must be sorted by route."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    rows = (
        row
        for batch in batches
        for row in zip(batch["route"].to_pylist(), batch["pack"])
    )
    for route, group in groupby(rows, itemgetter(0)):
        streams = (
            pa.ipc.open_stream(payload.as_buffer(), options=options)
            for _, payload in group
        )
        yield route, (stream.read_all() for stream in streams)
