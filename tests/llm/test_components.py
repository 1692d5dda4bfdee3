"""Test connected components against a reference union-find on chains, stars and random graphs."""

import random
from itertools import pairwise

import numpy as np

from tallydock.llm.components import find_component_roots, find_local_roots
from tests.llm.support import reference_connected_components, table


def make_graph_edges():
    rng = random.Random(1)
    shuffled = rng.sample(range(1000, 1100), 100)
    return [
        *pairwise(range(-30, 30)),
        *pairwise(shuffled),
        *((2999, leaf) for leaf in range(2000, 2300)),
        *((rng.randrange(5000, 5200), rng.randrange(5200, 5400)) for _ in range(150)),
    ]


def test_distributed_roots_match_reference(spark):
    edges = make_graph_edges()
    df = table(
        spark, [*edges, *edges[:9], (7777, 7777), (None, 1)], "node long, root long"
    )
    assert dict(find_component_roots(df).collect()) == reference_connected_components(
        {n for edge in edges for n in edge}, edges
    )


def test_local_roots_match_reference():
    edges = make_graph_edges()
    nodes, roots = find_local_roots(*np.array(edges).T)
    assert dict(
        zip(nodes.tolist(), roots.tolist(), strict=True)
    ) == reference_connected_components(nodes.tolist(), edges)
