"""Tokenize documents and split the token IDs into pieces that fit a model's context window.

Most words in a corpus are repeats. If the tokenizer encodes whitespace-delimited words
independently, each worker encodes a word once and caches the result.
"""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wellbook.llm import arrays
from wellbook.llm.corpus import select_id_and_text
from wellbook.llm.text import iter_chunks, decode, from_bytes
from wellbook.sources.tables import ensure_parallelism

# Storage format of token IDs in binary columns: little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# The word cache is reindexed for every chunk, so a chunk should hold more words than the cache.
_CHUNK_BYTES = 6 << 20
_WORD_CACHE_SIZE = 1 << 19
# The tokenizer's output objects use on the order of a hundred bytes per token.
_ENCODE_BATCH_SIZE = 1 << 20
_WORDS_PER_BATCH = 128
# Covers every ASCII whitespace character, between words that tokenizers handle specially.
_PROBE_TEXT = " The cat's\tHat,  12 3.5\n\n's \u0301e\rΟΔΟΣ\vit\f( <|x|> ) 漢 字 the "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of up to ``max_length`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset in the document,
    its ``length``, and the ``ids`` serialized as ``TOKEN_ID_DTYPE``. The tokenizer JSON file is
    read on the driver and broadcast to the executors. The tokenizer adds no special tokens, and
    truncation and padding are disabled.

    Null or empty text yields one piece containing only ``end_id``. Duplicate rows and rows with a
    null ID are processed normally, other columns are ignored, and empty input produces empty
    output. No shuffle is required.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, size=_CHUNK_BYTES):
            ids, counts = _get_encoder(definition.value).encode(chunk["text"])
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
            n_pieces = -(-counts // max_length)
            row_indices = arrays.lengths_to_segment_ids(n_pieces)
            piece_indices = arrays.concat_ranges(0, n_pieces)
            lengths = np.minimum(
                counts[row_indices] - piece_indices * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_length,
                    "length": lengths,
                    "ids": from_bytes(
                        ids,
                        TOKEN_ID_DTYPE.itemsize * arrays.lengths_to_offsets(lengths),
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return ensure_parallelism(select_id_and_text(docs)).mapInArrow(
        tokenize_partition, schema
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token IDs per word when the tokenizer supports it."""

    def __init__(self, definition: str, known_words: int = _WORD_CACHE_SIZE) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._capacity = known_words
        self._words = pa.array([], pa.string())
        self._ids = np.zeros(0, TOKEN_ID_DTYPE)
        self._counts = np.zeros(0, np.int64)
        probe = pa.array([_PROBE_TEXT, " ".join(reversed(_PROBE_TEXT.split()))])
        self.splits_words = np.array_equal(
            self._by_word(probe)[0], self._whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the token count per text. Texts must be non-null."""
        return self._by_word(texts) if self.splits_words else self._whole(texts)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.zeros(0, TOKEN_ID_DTYPE)], []
        for chunk in iter_chunks(
            [pa.record_batch({"text": texts})], size=_ENCODE_BATCH_SIZE
        ):
            strings = decode(chunk["text"])
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE))
            counts += map(len, id_lists)
        return np.concatenate(ids), np.array(counts, np.int64)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        cache_indices = self._learn(word_lists.flatten())
        counts = self._counts[cache_indices]
        ids = self._ids[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(self._counts)[cache_indices], counts
            )
        ]
        if len(self._words) > self._capacity:
            self._forget()
        return ids, arrays.segment_sums(
            counts, arrays.lengths_to_offsets(word_lists.value_lengths().to_numpy())
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, and return each word's cache index."""
        n_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words, encoded_batches = dict_array.dictionary, [
            (self._ids, self._counts)
        ]
        for start in range(n_cached, len(self._words), _WORDS_PER_BATCH):
            encoded_batches.append(
                self._side_by_side(decode(self._words.slice(start, _WORDS_PER_BATCH)))
            )
        self._ids, self._counts = map(np.concatenate, zip(*encoded_batches))
        return dict_array.indices.to_numpy()[n_cached:]

    def _side_by_side(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one string for speed, then map tokens back to words by offset."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        token_starts = np.fromiter(
            map(itemgetter(0), encoding.offsets), np.int64, len(encoding)
        )
        word_bounds = (
            arrays.lengths_to_offsets(
                np.fromiter(map(len, words), np.int64, len(words)) + 1
            )
            - 1
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE), np.diff(
            np.searchsorted(token_starts, word_bounds)
        )

    def _forget(self) -> None:
        """Evict the newest entries over capacity, since words seen first tend to be frequent."""
        self._words, self._counts = (
            self._words[: self._capacity],
            self._counts[: self._capacity],
        )
        self._ids = self._ids[: self._counts.sum()]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    """Return the worker's cached encoder, single-threaded by default as each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)
