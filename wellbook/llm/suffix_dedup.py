"""Deduplicate byte substrings using suffix arrays built by bucket-pointer refinement.

Follows Schürmann and Stoye, "An incomplex algorithm for fast suffix array
construction" (2007). It runs on each block produced by :mod:`wellbook.llm.passages` and stops at
the window length, where each bucket holds exactly the suffixes that start with the same window.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wellbook.llm import arrays
from wellbook.llm.passages import (
    PassageBlock,
    Matcher,
    PartitioningConfig,
    TokenizedTexts,
    remove_repeated_spans,
)
from wellbook.llm.text import to_bytes

# Q-gram length for the initial buckets: the number of bytes in one machine word.
_Q = 8


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    routing: PartitioningConfig = PartitioningConfig(),
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs under a lower ``doc_id``.

    Texts are compared as UTF-8 bytes. Matching runs on the original input and never crosses
    document boundaries, so the first document containing a substring keeps all its occurrences.
    ``min_bytes`` must be at least 8.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte offsets, end exclusive)
    and the ``kept`` bytes, which may begin or end inside a multibyte character. Nothing is removed
    from null or short texts. Rows with the same ``doc_id`` are not deduplicated against each other,
    and rows with a null ID are excluded from matching in both directions. Empty input produces
    empty output.
    """
    deduplicated_df = remove_repeated_spans(docs, SuffixMatcher(min_bytes), routing)
    return deduplicated_df.withColumnRenamed("n_units", "n_bytes")


class SuffixMatcher(Matcher):
    """Finds duplicate byte windows by grouping them into suffix array buckets."""

    def __init__(self, window: int) -> None:
        super().__init__(window, anchor=_Q * max(1, window // (2 * _Q)))

    def units(self, texts: pa.Array) -> TokenizedTexts:
        data, offsets = to_bytes(texts)
        return TokenizedTexts(data, np.arange(len(data) + 1), offsets)

    def gram_hashes(self, units: TokenizedTexts) -> np.ndarray:
        q_grams = _q_grams(units.data)
        hashes = q_grams * arrays.GOLDEN_GAMMA
        for shift in range(_Q, self.anchor, _Q):
            hashes ^= hashes >> np.uint64(29)
            hashes[:-shift] += q_grams[shift:]
            hashes *= arrays.GOLDEN_GAMMA
        return hashes

    def repeats(self, block: PassageBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = to_bytes(block.texts)
        pointers = compute_bucket_pointers(data, offsets, self.window)
        counts = np.diff(offsets)[block.passages] - self.window + 1
        buckets = pointers[arrays.concat_ranges(offsets[block.passages], counts)]
        doc_ids = np.repeat(block.docs, counts)
        min_doc_ids = np.full(len(data), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, buckets, doc_ids)
        is_duplicate = min_doc_ids[buckets] < doc_ids
        starts = arrays.concat_ranges(0, counts)[is_duplicate]
        return arrays.merge_spans(
            arrays.lengths_to_segment_ids(counts)[is_duplicate],
            starts,
            starts + self.window,
        )


def compute_bucket_pointers(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> np.ndarray:
    """Sort the suffixes of a batch of texts by their first ``depth`` bytes.

    Returns each suffix's bucket pointer, the position of its bucket in the suffix array. For
    suffixes of at least ``depth`` bytes, pointer order matches the order of those prefixes.

    Suffixes are first bucketed by q-gram. A bucket with a common prefix of ``prefix_len`` bytes is
    then sorted by the pointers of the suffixes that start ``prefix_len`` bytes later. All buckets
    are refined in one pass, and the next pass reads the updated pointers, so the offset doubles.
    """
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    pointers = np.zeros(len(data), np.int64)

    def refine_buckets(suffixes: np.ndarray, keys: np.ndarray, prefix_len: int) -> None:
        order = np.argsort(keys)
        suffixes = suffixes[order]
        old_starts, old_sizes = arrays.find_equal_runs(pointers[suffixes])
        starts, sizes = arrays.find_equal_runs(keys[order])
        pointers[suffixes] += np.repeat(starts, sizes) - np.repeat(
            old_starts, old_sizes
        )
        if prefix_len < depth:
            offset = min(prefix_len, depth - prefix_len)
            tied = suffixes[
                np.repeat(sizes > 1, sizes)
                & (suffix_lengths[suffixes] >= prefix_len + offset)
            ]
            refine_buckets(
                tied,
                pointers[tied] << 32 | pointers[tied + offset],
                prefix_len + offset,
            )

    q_gram_starts = np.flatnonzero(suffix_lengths >= _Q)
    refine_buckets(q_gram_starts, _q_grams(data)[q_gram_starts].byteswap(), _Q)
    return pointers


def _q_grams(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a zero-padded little-endian integer."""
    padded = np.concatenate([data, np.zeros(_Q, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1).copy()
