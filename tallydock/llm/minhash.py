"""Word, shingle, paragraph and window hashing for batches of texts, and MinHash LSH banding."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

# Odd 64-bit multipliers from the SplitMix64 generator.
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_MULTIPLIERS[1])
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_MULTIPLIERS[2])
    return values ^ (values >> np.uint64(31))


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers beginning at each ``starts[i]``."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (counts.cumsum() - counts), counts
    )


@dataclass(frozen=True)
class LSHBanding:
    """MinHash LSH parameters. Two sets collide if all ``rows`` MinHashes match in any of the ``bands`` bands."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, similarity: float, recall: float, max_false_positive_rate: float = 0.3
    ) -> LSHBanding:
        """Return the banding with the fewest hashes that achieves ``recall`` for pairs at ``similarity``.

        Pairs at half that similarity collide with probability at most ``max_false_positive_rate``.
        """
        if not (0 < similarity <= 1 and 0 < recall < 1 and max_false_positive_rate > 0):
            raise ValueError("similarity must lie in (0, 1] and recall in (0, 1)")
        bandings = (
            cls(
                (
                    1
                    if similarity == 1
                    else math.ceil(
                        math.log1p(-recall) / math.log1p(-(similarity**rows))
                    )
                ),
                rows,
            )
            for rows in count(1)
        )
        return next(
            banding
            for banding in bandings
            if banding.collision_chance(similarity / 2) <= max_false_positive_rate
        )

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        """Return each set's bucket key per band. ``shingles`` holds the concatenated sets, and ``counts`` their sizes."""
        starts, keys = counts.cumsum() - counts, []
        permutations = _mix_hashes(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        ) | np.uint64(1)
        for band in permutations.reshape(self.bands, self.rows):
            key = np.zeros(len(counts), np.uint64)
            for permutation in band:
                key = _mix_hashes(
                    key + np.minimum.reduceat(shingles * permutation, starts)
                )
            keys.append(key.view(np.int64))
        return keys


class HashedWords:
    """A flat array of word hashes for a batch of UTF-8 texts, split on ASCII whitespace with A-Z lowercased.

    A paragraph is a line containing at least one word.
    """

    def __init__(self, texts: list[bytes]):
        words, paragraph_ends, text_ends = [], [0], [0]
        for text in texts:
            for line in text.lower().splitlines():
                words += line.split()
                paragraph_ends.append(len(words))
            text_ends.append(len(words))
        self._hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        self.text_bounds = np.array(text_ends)
        self.paragraph_bounds = np.unique(paragraph_ends)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word offset within that text."""
        text_indices = np.searchsorted(self.text_bounds, positions, side="right") - 1
        return text_indices, positions - self.text_bounds[text_indices]

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the 128-bit digest of each word span as two 64-bit halves."""
        spans = (
            self._hashes[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        )
        return (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, spans)), np.int64)
            .reshape(-1, 2)
            .T
        )

    def shingles(
        self, starts: np.ndarray, ends: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes and the shingle count per span. A span shorter than ``size`` yields one shingle."""
        counts = np.maximum(ends - starts - size + 1, 1)
        offsets = _concat_ranges(starts, counts)
        return (
            self._run_hashes(
                offsets,
                np.minimum(offsets + size, np.repeat(ends, counts)),
                _MULTIPLIERS[0],
            ),
            counts,
        )

    def anchored_windows(
        self, window_size: int, span_size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Select the minimum-hash window of ``window_size`` words in every span of ``span_size`` words (winnowing).

        That hash is the span's MinHash, so texts that share a span select the same window regardless of its
        offset. Returns the windows' positions, 64-bit hashes and 32-bit checksums.
        """
        span_starts = _concat_ranges(
            self.text_bounds[:-1],
            np.maximum(np.diff(self.text_bounds) - span_size + 1, 0),
        )
        if not len(span_starts):
            return span_starts, np.empty(0, np.int64), np.empty(0, np.int32)
        window_starts = np.arange(len(self._hashes) - window_size + 1)
        hashes = self._run_hashes(
            window_starts, window_starts + window_size, _MULTIPLIERS[0]
        )
        anchors = (
            span_starts
            + sliding_window_view(hashes, span_size - window_size + 1).argmin(axis=1)[
                span_starts
            ]
        )
        anchors = anchors[np.diff(anchors, prepend=-1) != 0]
        checksums = self._run_hashes(anchors, anchors + window_size, _MULTIPLIERS[1])
        return anchors, hashes[anchors].view(np.int64), checksums.astype(np.int32)

    def _run_hashes(
        self, starts: np.ndarray, ends: np.ndarray, base: int
    ) -> np.ndarray:
        """Compute each span's polynomial rolling hash from prefix sums, rescaled to the start of the span."""
        powers = np.full(len(self._hashes), base, np.uint64).cumprod()
        inverse_powers = np.full(
            len(self._hashes), pow(base, -1, 2**64), np.uint64
        ).cumprod()
        prefix_sums = np.append(np.uint64(0), (self._hashes * powers).cumsum())
        return _mix_hashes(
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        )


def jaccard(
    shingles: np.ndarray, sizes: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Return the pairwise Jaccard similarities between two slices of the sets concatenated in ``shingles``."""
    _, columns, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared[columns]]
    columns = (is_shared.cumsum() - 1)[columns[is_shared[columns]]]
    intersection_sizes = np.zeros((len(sizes[left]), len(sizes[right])))
    num_shared = int(is_shared.sum())
    chunk_size = max(1, (1 << 22) // len(sizes))
    for start in range(0, num_shared, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(sizes), min(chunk_size, num_shared - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    if left == right:
        np.fill_diagonal(intersection_sizes, sizes[left])
    return intersection_sizes / (sizes[left, None] + sizes[right] - intersection_sizes)
