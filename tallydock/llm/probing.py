"""Generate the sequence of buckets to probe for a query (Lv et al., "Multi-Probe LSH", 2007).

A neighbour outside the query's bucket most likely lies across the slot boundaries nearest to the
query. A perturbation is a set of boundaries to cross; the smaller the sum of their squared distances,
the more likely its bucket is to contain a neighbour.
"""

from __future__ import annotations

import heapq

import numpy as np

from tallydock.llm.projections import PStableLSH

MAX_DEPTH = 24
MAX_PROBES = 256
BUCKET_ROWS = 128
WIDTH_IN_NEIGHBOUR_DISTANCES = 3.0


def perturbations(depth: int, count: int) -> np.ndarray:
    """Return the ``count`` perturbation sets with the lowest expected cost as 0/1 rows, the empty set first.

    The ``2 * depth`` boundaries are indexed nearest first, so ``j`` and ``2 * depth - 1 - j`` are opposite
    sides of the same slot, and no set contains both.
    """
    ranks = np.arange(1, depth + 1)
    near_costs = ranks * (ranks + 1) / (4 * (depth + 1) * (depth + 2))
    costs = np.concatenate(
        [near_costs, (1 - ranks / (depth + 1) + near_costs)[::-1]]
    ).tolist()
    valid_sets, heap = [()], [(costs[0], (0,))]
    while heap and len(valid_sets) < count:
        cost, boundaries = heapq.heappop(heap)
        if not any(2 * depth - 1 - boundary in boundaries for boundary in boundaries):
            valid_sets.append(boundaries)
        next_boundary = boundaries[-1] + 1
        if next_boundary < 2 * depth:
            heapq.heappush(
                heap, (cost + costs[next_boundary], (*boundaries, next_boundary))
            )
            heapq.heappush(
                heap,
                (
                    cost + costs[next_boundary] - costs[next_boundary - 1],
                    (*boundaries[:-1], next_boundary),
                ),
            )
    return np.array(
        [
            [boundary in boundaries for boundary in range(2 * depth)]
            for boundaries in valid_sets
        ],
        np.int64,
    )


class Prober:
    """Generates probe sequences for a set of LSH tables, with a fixed number of probes per table."""

    def __init__(self, hashes: PStableLSH, probes: int):
        self.hashes, self.probes = hashes, probes
        self._perturbations = perturbations(hashes.depth, 2 * max(probes, MAX_PROBES)).T

    def buckets(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query and table, lowest perturbation cost first."""
        slot_offsets = self.hashes.positions(queries) % 1
        distances = np.concatenate([slot_offsets, 1 - slot_offsets], axis=2)
        steps = np.concatenate([-self.hashes.steps, self.hashes.steps], axis=1)[None]
        nearest_first = distances.argsort(axis=2)
        costs = (
            np.take_along_axis(distances, nearest_first, axis=2) ** 2
            @ self._perturbations
        )
        key_deltas = (
            np.take_along_axis(steps, nearest_first, axis=2) @ self._perturbations
        )
        probe_order = costs.argsort(axis=2, kind="stable")[:, :, : self.probes]
        return self.hashes.keys(queries)[:, :, None] + np.take_along_axis(
            key_deltas, probe_order, axis=2
        )


def tune_prober(
    sample: np.ndarray,
    query_idx: np.ndarray,
    neighbours: np.ndarray,
    num_rows: int,
    tables: int,
    recall: float,
    seed: int,
) -> Prober:
    """Tune slot width, depth and probe count to reach the target ``recall``.

    ``neighbours[i]`` is a true neighbour of ``sample[query_idx[i]]``. Depth starts high enough to give small
    buckets for ``num_rows`` vectors and is reduced until ``recall`` is reachable. If recall is still too low
    with one projection per table, the slots are widened.
    """
    distances = np.linalg.norm(sample[query_idx] - neighbours, axis=1)
    distances = distances[(distances > 0) & np.isfinite(distances)]
    width = WIDTH_IN_NEIGHBOUR_DISTANCES * (
        np.quantile(distances, 0.9) if len(distances) else 1.0
    )

    def build_lsh(depth: int) -> PStableLSH:
        return PStableLSH(sample.shape[1], tables, depth, width, seed)

    slots = build_lsh(1).keys(sample)
    collision_prob = (slots[:, None] == slots[None]).mean()
    depth = next(
        (
            depth
            for depth in range(2, MAX_DEPTH)
            if num_rows * collision_prob**depth <= BUCKET_ROWS
        ),
        MAX_DEPTH,
    )
    while True:
        lsh = build_lsh(depth)
        hits = (
            Prober(lsh, MAX_PROBES).buckets(sample)[query_idx]
            == lsh.keys(neighbours)[:, :, None]
        ).any(axis=1)
        meets_recall = np.logical_or.accumulate(hits, axis=1).sum(
            axis=0
        ) >= recall * len(query_idx)
        if meets_recall.any():
            return Prober(lsh, int(meets_recall.argmax()) + 1)
        depth, width = (depth - 1, width) if depth > 1 else (1, 4 * width)
