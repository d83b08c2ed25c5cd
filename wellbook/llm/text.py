"""Convert Arrow string columns to NumPy arrays for vectorized tokenization and hashing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wellbook.llm import arrays

# Intermediate arrays use about 50 bytes per byte of text and should fit in the CPU cache.
CHUNK_BYTES = 256 * 1024

LETTER, DIGIT, UPPER = 1, 2, 4


def iter_chunk_bounds(
    strings: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield the start row and row count of chunks of about ``size`` bytes. Rows are never split."""
    byte_lengths = pc.binary_length(strings).fill_null(0).to_numpy()
    # Add a per-row overhead, since some intermediate arrays have a fixed size per text.
    return zip(
        *arrays.find_equal_runs(
            arrays.lengths_to_offsets(byte_lengths + 128)[:-1] // size
        )
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``size`` bytes of text in ``column``."""
    for batch in batches:
        for start, n_rows in iter_chunk_bounds(batch[column], size):
            yield batch.slice(start, n_rows)


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    values = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`to_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def is_space(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes or code points: space, and tab to carriage return."""
    return (symbols == 0x20) | ((symbols >= 0x09) & (symbols <= 0x0D))


class SubstringHashes:
    """Computes a 64-bit polynomial hash of any substring of an array in constant time.

    Equal substrings have the same hash across tasks. The hash is not cryptographically secure.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        powers, self._inverses = _hash_base_powers(
            max(len(symbols), 2 * CHUNK_BYTES - 1).bit_length()
        )
        self._prefixes = np.zeros(len(symbols) + 1, np.uint64)
        np.multiply(symbols, powers[: len(symbols)], out=self._prefixes[1:])
        np.cumsum(self._prefixes, out=self._prefixes)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw_hashes = (self._prefixes[ends] - self._prefixes[starts]) * self._inverses[
            starts
        ]
        return arrays.mix64(
            raw_hashes * arrays.GOLDEN_GAMMA + (ends - starts).astype(np.uint64)
        )


@lru_cache(maxsize=1)
def _hash_base_powers(bits: int) -> tuple[np.ndarray, ...]:
    """Return the first 2^bits powers of the hash base and of its inverse modulo 2^64."""
    bases = int(arrays.GOLDEN_GAMMA), pow(int(arrays.GOLDEN_GAMMA), -1, 1 << 64)
    return tuple(np.cumprod(np.full(1 << bits, base, np.uint64)) for base in bases)


@cache
def _unicode_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return lookup tables from code point to character class flags and to lowercase form."""
    lower = np.arange(0x110000, dtype=np.uint32)
    characters = lower.view("U1")
    is_upper = np.char.isupper(characters)
    classes = np.zeros(len(lower), np.uint8)
    classes[np.char.isalpha(characters)] = LETTER
    classes[np.char.isdecimal(characters)] = DIGIT
    classes[is_upper] |= UPPER
    lower[is_upper] = [ord(character.lower()[0]) for character in characters[is_upper]]
    return classes, lower


@dataclass(frozen=True)
class TokenSpans:
    """Token spans for a batch of texts. Text ``i`` has tokens ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each token."""
        return arrays.lengths_to_segment_ids(self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of tokens from each token to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    def distinct(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate tokens by hash within each text, returning indices and occurrence counts."""
        keys = hashes + self.owners.view(np.uint64)
        order = np.argsort(keys)
        run_starts, run_lengths = arrays.find_equal_runs(keys[order])
        occurrences = np.zeros(len(keys), np.int64)
        occurrences[order[run_starts]] = run_lengths
        distinct_indices = np.flatnonzero(occurrences)
        return distinct_indices, occurrences[distinct_indices]


class Texts:
    """A batch of texts stored as one code point array, with a newline after each text."""

    def __init__(self, texts: list[str]) -> None:
        self.points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.offsets = arrays.lengths_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        )

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Create a batch from an Arrow string column."""
        return cls(decode(strings))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def classes(self) -> np.ndarray:
        """The ``LETTER``, ``DIGIT`` and ``UPPER`` bit flags of each code point."""
        return _unicode_tables()[0].take(self.points)

    @cached_property
    def folded_hash(self) -> SubstringHashes:
        """Substring hasher over the lowercased texts."""
        return SubstringHashes(_unicode_tables()[1].take(self.points))

    def tokens(self, starts: np.ndarray, ends: np.ndarray) -> TokenSpans:
        """Group sorted spans by the text that contains them."""
        return TokenSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def identities(self, tokens: TokenSpans) -> np.ndarray:
        """Assign integer IDs to tokens. Only identical tokens in the same text share an ID."""
        byte_offsets = 4 * np.append(
            np.column_stack([tokens.starts, tokens.ends]), len(self.points)
        )
        tokens_and_gaps = from_bytes(self.points, byte_offsets)
        vocab_ids = arrays.factorize(
            tokens_and_gaps.take(np.arange(0, len(tokens_and_gaps), 2))
        )
        return arrays.factorize(vocab_ids * len(self) + tokens.owners)

    def words(self) -> TokenSpans:
        """Return the spans of whitespace-delimited words."""
        return self.tokens(*arrays.find_true_runs(~is_space(self.points)))

    def terms(self) -> TokenSpans:
        """Return the spans of alphanumeric runs."""
        return self.tokens(*arrays.find_true_runs(self.classes != 0))

    def shingles(self, width: int) -> tuple[TokenSpans, np.ndarray]:
        """Return the first word and the hash of each shingle of ``width`` lowercased words.

        A text with fewer words yields one shingle of all its words, and a blank text yields none.
        """
        words = self.words()
        hashes = self.folded_hash(words.starts, words.ends)
        # Zero-pad between texts so that windows do not cross text boundaries.
        positions = np.arange(len(hashes)) + (width - 1) * words.owners
        padded = np.zeros(len(hashes) + (width - 1) * len(self), np.uint64)
        padded[positions] = hashes
        is_shingle_start = (
            words.remaining >= np.minimum(words.counts, width)[words.owners]
        )
        first_words = self.tokens(
            words.starts[is_shingle_start], words.ends[is_shingle_start]
        )
        return (
            first_words,
            arrays.window_hashes(padded, width)[positions[is_shingle_start]],
        )


def decode(strings: pa.Array) -> list[str]:
    """Decode a column to Python strings. Nulls become empty, and invalid UTF-8 becomes U+FFFD."""
    values = strings.cast(pa.large_binary()).to_pylist()
    return [value.decode("utf-8", "replace") if value else "" for value in values]
