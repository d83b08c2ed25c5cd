"""Deduplicate word sequences using relative Lempel-Ziv parsing.

Relative Lempel-Ziv (Kuruppu, Puglisi and Zobel, 2010) greedily parses a text into factors copied
from an indexed reference. Here the reference is the corpus itself, partitioned into blocks by
:mod:`wellbook.llm.passages`. Each passage is parsed against the only block that can contain a long
factor of it, which is equivalent to parsing against every block. A factor may only be copied from a
document with a lower ``doc_id``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rtrim

from wellbook.llm import arrays
from wellbook.llm.passages import (
    PassageBlock,
    Matcher,
    PartitioningConfig,
    TokenizedTexts,
    remove_repeated_spans,
)
from wellbook.llm.text import SubstringHashes, from_bytes, is_space, to_bytes

_SPACE = ord(" ")


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 13,
    routing: PartitioningConfig = PartitioningConfig(),
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs under a lower ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Matching runs on the
    original input, so the first document containing a passage keeps all its occurrences.

    Returns ``doc_id``, ``n_words``, the maximal removed ``spans`` (word indices, end exclusive)
    and the ``kept`` words, joined by single spaces. Null or blank text has no words. Rows with the
    same ``doc_id`` are not deduplicated against each other, and rows with a null ID are excluded
    from matching in both directions. Empty input produces empty output.
    """
    return remove_repeated_spans(docs, LempelZivMatcher(min_words), routing).select(
        "doc_id",
        col("n_units").alias("n_words"),
        "spans",
        rtrim(col("kept").cast("string")).alias("kept"),
    )


class LempelZivMatcher(Matcher):
    """Finds duplicate word windows as long factors. Each unit is a word plus a trailing space."""

    def __init__(self, window: int) -> None:
        super().__init__(window, anchor=(window + 2) // 3)

    def units(self, texts: pa.Array) -> TokenizedTexts:
        data, offsets = to_bytes(texts)
        data = np.insert(data, offsets[1:], _SPACE)
        in_word = ~is_space(data)
        starts, ends = arrays.find_true_runs(in_word)
        data[ends], in_word[ends] = _SPACE, True
        word_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        return TokenizedTexts(
            data[in_word], arrays.lengths_to_offsets(ends - starts + 1), word_offsets
        )

    def gram_hashes(self, units: TokenizedTexts) -> np.ndarray:
        word_hashes = SubstringHashes(units.data)(units.bounds[:-1], units.bounds[1:])
        return arrays.window_hashes(word_hashes, self.anchor)

    def repeats(self, block: PassageBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the long factors of all passage occurrences, using a vectorized left-to-right parse.

        A word that starts no long factor is a literal. A greedy factor can end in the middle of a
        window that matches another source, so parsing resumes at the first window that crosses
        the factor's boundary.
        """
        units = self.units(block.texts)
        reference = ReferenceIndex(units, block.first_docs, self.window)
        passage_starts = units.offsets[block.passages]
        passage_ends = units.offsets[block.passages + 1]
        active = np.arange(len(passage_starts))
        cursors = passage_starts
        factors = []
        while len(active):
            lengths = reference.factor_lengths(cursors, block.docs[active])
            is_long = lengths >= self.window
            starts = cursors - passage_starts[active]
            factors.append(np.stack([active, starts, starts + lengths])[:, is_long])
            cursors = cursors + np.where(is_long, lengths - self.window + 1, 1)
            has_window = cursors + self.window <= passage_ends[active]
            active = active[has_window]
            cursors = cursors[has_window]
        return tuple(np.hstack(factors))


class ReferenceIndex:
    """Index over a block's distinct passages that maps each window to its earliest source.

    The index is keyed by 64-bit hashes, but factor lengths come from exact word comparisons.
    """

    def __init__(
        self, units: TokenizedTexts, first_doc_ids: np.ndarray, window: int
    ) -> None:
        counts = np.diff(units.offsets)
        self._words = (
            from_bytes(units.data, units.bounds).dictionary_encode().indices.to_numpy()
        )
        self._docs = np.repeat(first_doc_ids, counts)
        self._room = np.repeat(units.offsets[1:], counts) - np.arange(len(self._words))
        self._seeds = arrays.window_hashes(
            arrays.mix64(self._words.astype(np.uint64)), window
        )
        sources = np.flatnonzero(self._room >= window)
        self._sources = sources[np.lexsort((self._docs[sources], self._seeds[sources]))]
        self._index = self._seeds[self._sources]

    def factor_lengths(self, cursors: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Return the match length in words at each cursor, against a document with a lower ID.

        The length is 0 if no such document contains the full window at the cursor.
        """
        sources = self._sources[np.searchsorted(self._index, self._seeds[cursors])]
        max_lengths = np.minimum(self._room[cursors], self._room[sources])
        lengths = np.zeros(len(cursors), np.int64)
        active = np.flatnonzero(self._docs[sources] < docs)
        step = 0
        while len(active):
            is_match = (
                self._words[cursors[active] + step]
                == self._words[sources[active] + step]
            )
            step += 1
            lengths[active[is_match]] = step
            active = active[is_match & (max_lengths[active] > step)]
        return lengths
