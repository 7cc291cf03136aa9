"""Maximal-scoring segments of a sequence and their statistical significance."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class _Segment(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    #: Index of the nearest preceding segment that starts at a lower cumulative sum, or -1 if there is none.
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (start, exclusive end, sum) for the best segment and, recursively, the best on either side of it.

    Uses the linear-time Ruzzo-Tompa algorithm. Each positive score starts a new segment, which is merged with an earlier
    segment and everything in between if the earlier one both starts and ends at a lower cumulative sum.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_idx = np.flatnonzero(scores > 0)
    segments: list[_Segment] = []
    for position, before, after in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    ):
        start, candidate_idx = position, len(segments) - 1
        while candidate_idx >= 0 and segments[candidate_idx].total_before >= before:
            candidate_idx = segments[candidate_idx].lower
        while candidate_idx >= 0 and segments[candidate_idx].total_after < after:
            previous = segments[candidate_idx]
            del segments[candidate_idx:]
            start = previous.start
            before = previous.total_before
            candidate_idx = previous.lower
        segments.append(_Segment(start, position + 1, before, after, candidate_idx))
    return [
        (segment.start, segment.end, segment.total_after - segment.total_before)
        for segment in segments
    ]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Karlin-Altschul null distribution of segment scores.

    In n background items, the number of segments scoring above s is Poisson with mean
    ``rate * n * exp(-decay * (s - floor))``, so the maximum score follows a Gumbel distribution whose location grows
    with log n.
    """

    rate: float
    decay: float
    floor: float

    @classmethod
    def fit(
        cls, scores: Sequence[float], n_items: int, floor: float
    ) -> "ExtremeValueLaw":
        """Fit the distribution to all segment scores observed in ``n_items`` background items.

        One pseudo-observation is added. With no observed segments this gives a decay of 1, the theoretical value for
        true log-odds.
        """
        excess = np.maximum(np.asarray(scores, float) - floor, 0)
        return cls(
            (len(excess) + 1) / (n_items + 1),
            (len(excess) + 1) / (excess.sum() + 1),
            floor,
        )

    def surprise(self, scores: Sequence[float], n_items: int) -> np.ndarray:
        """Return each score's surprisal: -log P(best segment score in ``n_items`` background items >= score)."""
        log_expected = np.log(self.rate * max(n_items, 1)) - self.decay * (
            np.asarray(scores, float) - self.floor
        )
        # A tiny expected count approximates the probability itself, so keep it in log space to avoid underflow.
        clipped = np.maximum(log_expected, -30)
        return clipped - log_expected - np.log(-np.expm1(-np.exp(clipped)))
