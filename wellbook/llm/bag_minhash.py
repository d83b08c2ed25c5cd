"""BagMinHash signatures and exact intersection sizes for multisets of shingles.

The weighted Jaccard similarity of two multisets is the sum of their element-wise minimum counts
divided by the sum of their maximum counts. It equals the probability that their BagMinHash
signatures (Ertl, 2018) match in any given slot.
"""

from dataclasses import dataclass

import numpy as np

from wellbook.llm import arrays
from wellbook.llm.text import Texts

_HALF_WORD_BITS = np.uint64(32)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_MAX_POINTS_PER_BATCH = 256
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class Bags:
    """A batch of multisets: ``elements[i]`` occurs ``weights[i]`` times in text ``owners[i]``."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int) -> "Bags":
        """Build a multiset of ``width``-word shingles for each text."""
        shingles, hashes = texts.shingles(width)
        distinct_indices, weights = shingles.distinct(hashes)
        return cls(
            shingles.owners[distinct_indices],
            hashes[distinct_indices],
            weights,
            shingles.counts,
        )

    def fingerprints(self) -> np.ndarray:
        """Hash each multiset to a pair of 64-bit values."""
        weighted_hashes = arrays.mix64(self.elements + self.weights.view(np.uint64))
        hash_pairs = np.stack([weighted_hashes, arrays.mix64(weighted_hashes)], axis=1)
        offsets = np.searchsorted(self.owners, np.arange(len(self.sizes) + 1))
        return arrays.segment_sums(hash_pairs, offsets, np.uint64)

    def signatures(self, num_slots: int) -> np.ndarray:
        """Compute each multiset's signature: the ID of the earliest Poisson point in each slot.

        Each weight level of an element emits points at rate 1, and a text accepts points from
        levels up to the element's count. Rather than being simulated individually, levels are
        grouped into a binary hierarchy whose nodes cover levels 1, 2, 3-4, 5-8 and so on. Each
        node is one Poisson process with the combined rate of its levels, and random bits assign
        each point to a level. A process stops once it passes the latest point in its text's
        signature, so in a long text most processes emit a single point.
        """
        node_counts = np.frexp(self.weights - 1)[1] + 1
        node_ids = arrays.concat_ranges(0, node_counts)
        text_ids = np.repeat(self.owners, node_counts)
        level_offsets = (1 << node_ids) >> 1
        rates = np.maximum(level_offsets, 1)
        level_limits = np.repeat(self.weights, node_counts) - level_offsets
        seeds = arrays.mix64(
            np.repeat(self.elements, node_counts) + node_ids.view(np.uint64)
        )

        # Each point packs its float32 arrival time into the high 32 bits and its ID into the rest.
        min_points = np.full(
            (len(self.sizes), num_slots), np.iinfo(np.uint64).max, np.uint64
        )
        last_times, num_drawn = np.zeros(len(seeds)), 0
        while len(seeds):
            batch_size = min(max(num_drawn, 1), _MAX_POINTS_PER_BATCH)
            counters = np.arange(num_drawn, num_drawn + batch_size, dtype=np.uint64)[
                :, None
            ]
            random_bits = arrays.mix64(seeds + counters * arrays.GOLDEN_GAMMA)
            interarrivals = (
                -np.log(((random_bits >> _HALF_WORD_BITS).view(np.int64) + 0.5) / 2**32)
                / rates
            )
            times = last_times + np.cumsum(interarrivals, axis=0)
            points = (
                times.astype(np.float32).view(np.uint32).astype(np.uint64)
                << _HALF_WORD_BITS
            )
            points |= random_bits & _LOW_32_MASK
            selector_bits = (arrays.mix64(random_bits) >> np.uint64(1)).view(np.int64)
            flat_indices = text_ids * num_slots + (
                (selector_bits >> 31) * num_slots >> 32
            )
            is_accepted = selector_bits & (rates - 1) < level_limits
            np.minimum.at(
                min_points.reshape(-1), flat_indices[is_accepted], points[is_accepted]
            )

            active = np.flatnonzero(
                points[-1] >> _HALF_WORD_BITS
                <= (min_points.max(axis=1) >> _HALF_WORD_BITS)[text_ids]
            )
            seeds = seeds[active]
            text_ids = text_ids[active]
            rates = rates[active]
            level_limits = level_limits[active]
            last_times = times[-1, active]
            num_drawn = num_drawn + batch_size
        return min_points & _LOW_32_MASK

    def overlaps(self) -> np.ndarray:
        """Return the matrix of exact pairwise intersection sizes.

        Indexing each element's occurrences converts the multisets to sets with the same
        intersection sizes. These are computed by multiplying an incidence matrix of the items
        shared by multiple texts with its transpose.
        """
        occurrence_indices = arrays.concat_ranges(0, self.weights).view(np.uint64)
        items = np.repeat(self.elements, self.weights) + occurrence_indices
        order = np.argsort(items)
        _, doc_freqs = arrays.find_equal_runs(items[order])
        rows = np.repeat(self.owners, self.weights)[
            order[np.repeat(doc_freqs > 1, doc_freqs)]
        ]
        columns = arrays.lengths_to_segment_ids(doc_freqs[doc_freqs > 1])
        overlaps = np.zeros((len(self.sizes), len(self.sizes)))
        for start, length in zip(*arrays.find_equal_runs(columns // _MATRIX_COLUMNS)):
            block_columns = columns[start : start + length] % _MATRIX_COLUMNS
            incidence = np.zeros((len(self.sizes), block_columns[-1] + 1), np.float32)
            incidence[rows[start : start + length], block_columns] = 1
            overlaps += incidence @ incidence.T
        np.fill_diagonal(overlaps, self.sizes)
        return overlaps
