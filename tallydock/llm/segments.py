"""Find maximal-scoring segments in a score sequence and estimate their statistical significance."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (start, end, score) for every maximal-scoring segment, in linear time (Ruzzo and Tompa 1999).

    Equivalent to taking the highest-scoring segment, then recursing on the scores to its left and right.
    """
    positive_indices = np.flatnonzero(scores > 0)
    prefix_sums = np.append(0.0, scores.cumsum())
    # Entries hold start, end, the prefix sums at both, and the index of the last segment with a lower start sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for start in positive_indices.tolist():
        start_sum, end_sum = prefix_sums[start : start + 2].tolist()
        end, predecessor = start + 1, len(stack) - 1
        while True:
            while predecessor >= 0 and stack[predecessor][2] >= start_sum:
                predecessor = stack[predecessor][4]
            if predecessor < 0 or stack[predecessor][3] >= end_sum:
                break
            start, _, start_sum, _, next_predecessor = stack[predecessor]
            del stack[predecessor:]
            predecessor = next_predecessor
        stack.append((start, end, start_sum, end_sum, predecessor))
    return [
        (start, end, end_sum - start_sum) for start, end, start_sum, end_sum, _ in stack
    ]


@dataclass(frozen=True)
class GumbelDistribution:
    """Gumbel distribution of the maximum segment score in background text (Karlin and Altschul 1990).

    Among ``n`` tokens, ``n * rate * exp(-decay * (x - floor))`` segments are expected to score ``x`` or more.
    """

    rate: float
    decay: float
    floor: float

    @classmethod
    def fit(
        cls, segments: int, total_score: float, tokens: int, floor: float
    ) -> GumbelDistribution:
        """Fit the distribution to segments of background text, all of which score at least ``floor``.

        A pseudocount of one segment keeps the estimates finite. It assumes a decay of 1, as for true log-odds.
        """
        excess = max(total_score - segments * floor, 0.0)
        return cls((segments + 1) / (tokens + 1), (segments + 1) / (excess + 1), floor)

    def surprise(self, scores: np.ndarray, tokens: int) -> np.ndarray:
        """Return the negative log p-value of each segment score for background text of length ``tokens``."""
        log_expected = np.log(self.rate * max(tokens, 1)) - self.decay * (
            scores - self.floor
        )
        # In the far tail the p-value equals the expected count, so stay in log space to avoid underflow.
        clamped = np.maximum(log_expected, -30.0)
        return clamped - log_expected - np.log(-np.expm1(-np.exp(clamped)))
