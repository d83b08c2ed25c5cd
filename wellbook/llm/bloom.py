"""A Bloom filter for pre-filtering one side of a join, built in Spark and probed in NumPy."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright, shiftrightunsigned

_BITS_PER_KEY = 64
_MAX_BITS = 1 << 28
_PROBE_SHIFTS = (0, 12, 24, 36)


@dataclass(frozen=True)
class BloomFilter:
    """A filter of 64-bit hashes, capped at 32 MiB. Overfilling it only adds false positives."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "BloomFilter":
        """Build a filter on the executors from the hash column of a materialized DataFrame."""
        num_bits = min(_MAX_BITS, _BITS_PER_KEY << df.count().bit_length())
        probes = [
            shiftrightunsigned(column, shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        ]
        word_masks = (
            df.select(explode(array(probes)).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("word"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("mask"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, np.int64)
        words[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
        return cls(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of all hashes in the filter, possibly with false positives."""
        indices = np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            bit_indices = (hashes >> np.uint64(shift)).view(np.int64) & (
                64 * len(self.words) - 1
            )
            hits = np.flatnonzero(
                self.words[bit_indices >> 6] >> (bit_indices & 63) & 1 > 0
            )
            indices, hashes = indices[hits], hashes[hits]
        return indices
