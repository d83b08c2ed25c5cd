"""A sparse table for range minimum queries and searches for the nearest value below a threshold."""

import numpy as np


class SparseTable:
    """Stores the minimum of every range whose length is a power of two (Bender and Farach-Colton).

    All methods are vectorized over arrays of independent queries.
    """

    def __init__(self, values: np.ndarray) -> None:
        self._count = len(values)
        # Ranges are truncated at the end of the array; a sentinel column is the empty range there.
        shape = (max(self._count.bit_length(), 1), self._count + 1)
        self._table = np.full(shape, np.iinfo(values.dtype).max, values.dtype)
        self._table[0, :-1] = values
        for level in range(1, len(self._table)):
            half = 1 << (level - 1)
            previous = self._table[level - 1]
            self._table[level] = previous
            np.minimum(
                previous[:-half], previous[half:], out=self._table[level, :-half]
            )

    def minimum(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each non-empty range ``[start, end)``."""
        levels = np.frexp(ends - starts)[1] - 1
        return np.minimum(
            self._table[levels, starts], self._table[levels, ends - (1 << levels)]
        )

    def next_below(self, starts: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the first index >= start with a value below the threshold, or the array length."""
        positions = starts
        for level in reversed(range(len(self._table))):
            can_skip = self._table[level, positions] >= thresholds
            positions = np.where(
                can_skip, np.minimum(positions + (1 << level), self._count), positions
            )
        return positions

    def last_below(self, ends: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the last index < end with a value below the threshold, or -1."""
        positions = ends
        for level in reversed(range(len(self._table))):
            candidates = positions - (1 << level)
            can_skip = (candidates >= 0) & (
                self._table[level, np.maximum(candidates, 0)] >= thresholds
            )
            positions = np.where(can_skip, candidates, positions)
        return positions - 1
