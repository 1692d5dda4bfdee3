"""Pairwise comparison within buckets of any size.

Each bucket is split into numbered tiles of bounded size. Each pair of tiles to compare becomes one
row, which spreads a skewed bucket across many tasks. Tasks emit a spanning forest of the edges
they find instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    greatest,
    least,
    pmod,
    sequence,
    xxhash64,
)

from tallydock.llm.components import find_local_roots
from tallydock.llm.frames import map_batches

# Takes a bucket and two slices of the members, and returns the boolean adjacency matrix between the slices.
Comparison = Callable[[object, slice, slice], np.ndarray]


def assign_tile(num_tiles: Column) -> Column:
    """Hash each ``node`` to one of ``num_tiles`` tiles, independently for each ``bucket``."""
    return pmod(xxhash64("bucket", "node"), num_tiles)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the start offset of each list in ``lists.flatten()``, followed by the end offset of the last."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


def find_links(
    members: DataFrame, make_comparison: Callable[[pa.StructArray], Comparison]
) -> DataFrame:
    """Compare each tile with tiles ``first_partner`` through ``last_partner``, once per pair.

    ``members`` must have those two columns plus ``bucket``, ``tile`` and a ``member`` struct with the id field
    ``node``. Partner ranges must be symmetric. ``make_comparison`` receives the members of a batch of tile pairs.

    Returns rows with a linked ``node``, a ``root`` it is connected to, and a partial count of its neighbours,
    ``partners``. If members have a ``copies`` field, it is used as their weight in that count.
    """

    def find_batch_links(batch: pa.RecordBatch) -> list[np.ndarray]:
        flat = batch["members"].flatten()
        offsets = list_offsets(batch["members"]).tolist()
        compare = make_comparison(flat)
        nodes = flat.field("node").to_numpy()
        weights = (
            flat.field("copies").to_numpy()
            if flat.type.get_field_index("copies") >= 0
            else np.ones_like(nodes)
        )
        degrees, edges = np.zeros_like(nodes), []
        pairs = zip(
            batch["bucket"].to_pylist(),
            offsets[:-1],
            batch["split"].to_pylist(),
            offsets[1:],
            strict=True,
        )
        for bucket, start, split, stop in pairs:
            left = slice(start, start + split)
            right = left if left.stop == stop else slice(left.stop, stop)
            adjacency = compare(bucket, left, right)
            if left == right:
                np.fill_diagonal(adjacency, False)
            if not adjacency.any():
                continue
            degrees[left] += adjacency @ weights[right]
            if left != right:
                degrees[right] += weights[left] @ adjacency
            src, dst = np.divmod(np.flatnonzero(adjacency), adjacency.shape[1])
            tile_edges = src + left.start, dst + right.start
            edges.append(
                find_local_roots(*tile_edges)
                if len(src) > 4 * (stop - start)
                else tile_edges
            )
        if not edges:
            return []
        linked_nodes, roots = find_local_roots(
            *(nodes[np.concatenate(side)] for side in zip(*edges, strict=True))
        )
        total_degrees = np.zeros_like(linked_nodes)
        np.add.at(
            total_degrees,
            np.searchsorted(linked_nodes, nodes[degrees > 0]),
            degrees[degrees > 0],
        )
        return [linked_nodes, roots, total_degrees]

    return map_batches(
        _tile_pairs(members), find_batch_links, "node long, root long, partners long"
    )


def _tile_pairs(members: DataFrame) -> DataFrame:
    """Return one row per tile pair. ``members`` holds one tile, or two with the second starting at ``split``."""

    def group_by_tile(df: DataFrame) -> DataFrame:
        keys = ["bucket", "tile", "first_partner", "last_partner"]
        return df.groupBy(keys).agg(collect_list("member").alias("members"))

    is_isolated = expr("first_partner = tile AND last_partner = tile")
    isolated_df = group_by_tile(members.filter(is_isolated)).selectExpr(
        "bucket", "members", "size(members) AS split"
    )
    exploded_df = group_by_tile(members.filter(~is_isolated)).withColumn(
        "partner", explode(sequence("first_partner", "last_partner"))
    )
    pairs_df = (
        exploded_df.groupBy(
            "bucket",
            least("tile", "partner").alias("low"),
            greatest("tile", "partner").alias("high"),
        )
        .agg(collect_list("members").alias("sides"))
        .filter("low = high OR size(sides) = 2")
    )
    flattened_df = pairs_df.selectExpr(
        "bucket", "flatten(sides) AS members", "size(sides[0]) AS split"
    )
    return isolated_df.filter("split > 1").unionByName(flattened_df)
