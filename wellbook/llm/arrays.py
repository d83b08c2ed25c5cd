"""NumPy helpers for ragged arrays, stored as variable-length segments of one flat array."""

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the increment (2^64 divided by the golden ratio) and the two multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _SPLITMIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _SPLITMIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment along the first axis; empty segments sum to zero."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = offsets[:-1] < offsets[1:]
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def find_equal_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal keys."""
    is_run_start = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_run_start[1:])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(keys))


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode each distinct value as a zero-based integer code, in order of first occurrence."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def merge_spans(
    segment_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort and merge overlapping or adjacent spans per segment. All values must be below 2^31."""
    high_bits = segment_ids.astype(np.int64) << 32
    start_keys = np.sort(high_bits + starts)
    end_keys = np.sort(high_bits + ends)
    is_boundary = np.ones(len(start_keys) + 1, bool)
    is_boundary[1:-1] = start_keys[1:] > end_keys[:-1]
    start_keys = start_keys[is_boundary[:-1]]
    end_keys = end_keys[is_boundary[1:]]
    return start_keys >> 32, start_keys & 0xFFFFFFFF, end_keys & 0xFFFFFFFF


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` values at each position; trailing windows are truncated."""
    windows = hashes.copy()
    for shift in range(1, width):
        windows *= GOLDEN_GAMMA
        windows[:-shift] += hashes[shift:]
    return mix64(windows)


def sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of the ``width`` values starting at each position, by window doubling."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        minima = np.empty_like(values)
        np.minimum(values[:-shift], values[shift:], out=minima[:-shift])
        minima[-shift:] = values[-shift:]
        values = minima
        current_width = current_width + shift
    return values


def find_sorted(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the first index of each lookup key in sorted ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(lookup_keys), -1)
    indices = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    return np.where(keys[indices] == lookup_keys, indices, -1)


class HashTable:
    """An immutable map from 64-bit hashes to values, optimised for lookups that mostly miss."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self._keys = keys[order]
        self._values = values[order]
        self._shift = np.uint64(64 - min(24, len(keys).bit_length() + 6))

    def get(self, lookup_keys: np.ndarray, default: float | np.ndarray) -> np.ndarray:
        """Look up a batch of hashes. ``default`` is a scalar or an array with one value per key."""
        is_occupied = np.zeros(1 << (64 - int(self._shift)), bool)
        is_occupied[self._keys >> self._shift] = True
        candidates = np.flatnonzero(
            is_occupied[(lookup_keys >> self._shift).view(np.int64)]
        )
        indices = find_sorted(self._keys, lookup_keys[candidates])
        result = np.full(len(lookup_keys), default, self._values.dtype)
        result[candidates[indices >= 0]] = self._values[indices[indices >= 0]]
        return result


def build_struct_lists(
    segment_ids: np.ndarray, num_segments: int, **fields: np.ndarray
) -> pa.ListArray:
    """Group records into one Arrow list of structs per segment. Input must be sorted by segment."""
    offsets = lengths_to_offsets(
        np.bincount(segment_ids, minlength=num_segments)
    ).astype(np.int32)
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, records)
