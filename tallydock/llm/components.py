"""Distributed connected components for similarity graphs. Edges are shuffled, never collected to the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallydock.llm.frames import materialize


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the task-local edges ``src[i]``-``dst[i]`` and the smallest node reachable from each."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(indices, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return nodes, nodes[parent]


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``root``) edges, return each linked ``node`` with its component's smallest node as ``root``.

    Each iteration makes every node's smallest neighbour its parent, halves the depth of the resulting trees,
    and rewires the remaining edges to their endpoints' parents (Liu and Tarjan, "Simple Concurrent Labeling
    Algorithms for Connected Components", 2019). The edge count never grows. High-degree roots are
    pre-aggregated, and their skewed join partitions are split by adaptive query execution.
    """
    while True:
        oriented = edges.filter("node != root").selectExpr(
            "greatest(node, root) AS node", "least(node, root) AS root"
        )
        edges = materialize(oriented.distinct())
        endpoints = edges.selectExpr(
            "stack(2, node, root, root, NULL) AS (node, parent)"
        )
        nodes = materialize(
            endpoints.groupBy("node").agg(
                F.min("parent").alias("parent"), count("*").alias("links")
            )
        )
        if nodes.filter("parent IS NOT NULL AND links > 1").isEmpty():
            return nodes.selectExpr("node", "coalesce(parent, node) AS root")
        parents = nodes.filter("parent IS NOT NULL").select("node", "parent")
        edges_with_parents = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        edges = edges_with_parents.selectExpr(
            "IF(root = parent, node, parent) AS node", "coalesce(above, root) AS root"
        )
