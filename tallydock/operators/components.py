"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in path length, and the number of edges never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count

from tallydock.operators.scaling import LookupTable, fits_broadcast
from tallydock.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in an edge list with its component's smallest id as ``root``.

    Root nodes themselves are excluded.
    """
    pairs = edges.toDF("a", "b").filter("a != b")
    edges = materialize(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    can_broadcast = fits_broadcast(edges)
    while not _has_converged(edges):
        edges = materialize(
            _small_star(_large_star(edges, can_broadcast), can_broadcast)
        )
    return edges


def _with_smallest_root(
    edges: DataFrame, join_key: str, can_broadcast: bool
) -> DataFrame:
    """Add ``smallest``, the minimum root of each edge's ``join_key`` endpoint, or null if it has none."""
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF(join_key, "smallest")
    return LookupTable(min_roots, [join_key], known_small=can_broadcast).attach(edges)


def _large_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Replace each edge's root with that root's own smallest root, if it has one."""
    return _with_smallest_root(edges, "root", can_broadcast).selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node, and all of its other roots, to its smallest root."""
    joined_df = _with_smallest_root(edges, "node", can_broadcast)
    return joined_df.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    degrees = endpoints.groupBy("id").agg(
        bool_or("has_root").alias("has_root"), count("*").alias("links")
    )
    return degrees.filter("has_root AND links > 1").isEmpty()
