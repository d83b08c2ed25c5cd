"""Find the maximal scoring segments of a sequence and estimate their statistical significance."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    first: int
    last: int
    before: float
    after: float
    # Index of the nearest earlier candidate that starts at a lower cumulative score, or -1.
    lower: int


def find_maximal_segments(
    totals_before: Sequence[float], totals_after: Sequence[float]
) -> list[tuple[int, int]]:
    """Find all maximal scoring segments in linear time (Ruzzo and Tompa, 1999).

    These are the highest-scoring segment and, recursively, the highest-scoring ones to its left and
    right. Each starts and ends on a positive score, so the inputs are the cumulative totals before
    and after each positive score. Returns each segment's first and last index into those inputs.
    """
    candidates: list[_Candidate] = []
    for last, (start_total, end_total) in enumerate(zip(totals_before, totals_after)):
        first, lower = last, len(candidates) - 1
        while True:
            while lower >= 0 and candidates[lower].before >= start_total:
                lower = candidates[lower].lower
            if lower < 0 or candidates[lower].after >= end_total:
                break
            merged = candidates[lower]
            del candidates[lower:]
            first = merged.first
            start_total = merged.before
            lower = merged.lower
        candidates.append(_Candidate(first, last, start_total, end_total, lower))
    return [(segment.first, segment.last) for segment in candidates]


@dataclass(frozen=True)
class ExtremeValues:
    """The Gumbel null distribution of the maximum segment score (Karlin and Altschul, 1990).

    In a background sequence of ``n`` tokens, ``rate * n * exp(-decay * (score - floor))`` segments
    are expected to reach ``score`` by chance.
    """

    floor: float
    rate: float
    decay: float

    @classmethod
    def fit(cls, scores: np.ndarray, n_tokens: int, floor: float) -> "ExtremeValues":
        """Fit segment scores from ``n_tokens`` background tokens as peaks over threshold ``floor``.

        A pseudocount of one peak is added, so with no observed peaks the decay is 1, the
        theoretical value for log-odds scores.
        """
        excess = scores[scores >= floor] - floor
        n_peaks = len(excess) + 1
        return cls(floor, n_peaks / (n_tokens + 1), float(n_peaks / (excess.sum() + 1)))

    def surprise(self, scores: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
        """Return the negative log E-value (the number of such segments expected by chance)."""
        return self.decay * (scores - self.floor) - np.log(self.rate * n_tokens)

    def p_values(self, scores: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
        """Return the probability that a background sequence of this length reaches each score."""
        return -np.expm1(-np.exp(-self.surprise(scores, n_tokens)))
