"""Near-duplicate embedding detection using p-stable LSH for candidate pairs and exact cosine verification.

On the unit sphere a cosine threshold is equivalent to a Euclidean radius, so normalised vectors are bucketed
by quantised random projections in several hash tables. Identical vectors are hashed once.

The tables store a 16-byte sketch instead of the full vector, which is used to filter out false positives within
a bucket. The remaining candidate pairs are grouped into connected components, and only their vectors are fetched
to compute exact cosines: once for a small or dense cluster, and per bucket for a large, sparse one. In that case
a pair is counted only in the first table where it collides, so edges are counted without being materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    explode,
    expr,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tallydock.llm.components import find_component_roots
from tallydock.llm.frames import map_stream, materialize
from tallydock.llm.projections import (
    PStableLSH,
    as_matrix,
    collision_chance,
    is_valid_embedding,
    quantize,
    deduplicate_by_id,
    vector_type,
)
from tallydock.llm.tiles import Comparison, find_links, list_offsets, assign_tile
from tallydock.operators.scaling import LookupTable

TILE_ROWS = 1024

# The LSH bucket width as a multiple of the radius, and the target number of false positives per bucket.
WIDTH_IN_RADII = 4.0
FALSE_CANDIDATES_PER_BUCKET = 64

SKETCH_BITS = 128
# Fraction of the false-negative budget allocated to the sketch filter rather than the hash tables.
SKETCH_MISS_RATE = 0.05
# Clusters of up to this many tiles get an all-pairs comparison, regardless of their collision count.
SMALL_CLUSTER_TILES = 4


@dataclass
class CosineLSH:
    """LSH tables and sketches for unit vectors of any dimension, deterministic across machines.

    Two vectors are a candidate pair if the Hamming distance between their sketches is at most ``max_flips``.
    """

    tables: int
    depth: int
    width: float
    max_flips: int
    seed: int
    _by_dimensions: dict[int, PStableLSH] = field(default_factory=dict, repr=False)

    @classmethod
    def tuned(
        cls, count: int, min_cosine: float, recall: float, seed: int
    ) -> CosineLSH:
        """Choose a depth that separates ``count`` unrelated vectors and enough tables for ``recall`` at the threshold."""
        radius = max(math.sqrt(2 - 2 * min_cosine), 1e-3)
        width = WIDTH_IN_RADII * radius
        log_selectivity = math.log(FALSE_CANDIDATES_PER_BUCKET / max(count, 1))
        depth = max(
            2,
            math.ceil(
                log_selectivity / math.log(collision_chance(math.sqrt(2), width))
            ),
        )
        table_miss_prob = (1 - recall) * (1 - SKETCH_MISS_RATE)
        sketch_miss_prob = (1 - recall) * SKETCH_MISS_RATE
        num_tables = math.ceil(
            math.log(table_miss_prob)
            / math.log1p(-collision_chance(radius, width) ** depth)
        )
        return cls(
            num_tables,
            depth,
            width,
            _max_hamming_distance(2 * math.asin(radius / 2), sketch_miss_prob),
            seed,
        )

    def sketches(self, units: np.ndarray) -> np.ndarray:
        """Return each vector's random hyperplane sketch: ``SKETCH_BITS`` sign bits packed into two 64-bit words."""
        planes = quantize(
            np.random.RandomState([self.seed, 1]).standard_normal(
                (units.shape[1], SKETCH_BITS)
            )
        )
        return np.packbits(quantize(units) @ planes > 0, axis=1).view("<i8")

    def keys(self, units: np.ndarray) -> np.ndarray:
        dimensions = units.shape[1]
        if dimensions not in self._by_dimensions:
            self._by_dimensions[dimensions] = PStableLSH(
                dimensions, self.tables, self.depth, self.width, self.seed
            )
        return self._by_dimensions[dimensions].keys(quantize(units))


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.999,
    seed: int = 0,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster (``vec_id``, ``embedding``, ``label``) rows by linking same-label pairs with cosine >= ``min_cosine``.

    There are no false positives. A pair exactly at the threshold is found with probability ``recall``, and
    more similar pairs almost always. Returns each vector's ``vec_id``, its number of neighbours (``n_links``),
    the smallest id in its connected component (``component_id``), and whether it has that id (``kept``).

    A vector is never linked if its label is null, or if it is null, zero or has a null or non-finite
    element. Vectors of different dimensions are never linked. Rows are deduplicated by id, keeping the
    greatest; rows with a null id collapse into a single row, which is unlinked and kept.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must lie in (0, 1] and recall in (0, 1)")
    embedding = col("embedding").cast(vector_type(embeddings)).alias("embedding")
    vectors = deduplicate_by_id(
        embeddings.select(
            col("vec_id").cast("long").alias("vec_id"), "label", embedding
        )
    )
    is_valid = expr("vec_id IS NOT NULL AND label IS NOT NULL") & is_valid_embedding()
    grouped = vectors.filter(is_valid).groupBy("label", "embedding")
    distinct_df = materialize(
        grouped.agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            _digest().alias("digest"),
        )
    )

    lsh = CosineLSH.tuned(distinct_df.count(), min_cosine, recall, seed)
    keyed = materialize(_compute_lsh_keys(distinct_df, lsh))
    tiles = _build_candidate_tiles(
        distinct_df,
        keyed,
        _find_sketch_matches(keyed, lsh.max_flips, tile_rows),
        tile_rows,
    )
    edges = materialize(
        find_links(
            tiles, lambda members: _make_cosine_comparison(members, lsh, min_cosine)
        )
    )

    components = (
        edges.groupBy("node")
        .agg(F.sum("partners").alias("partners"))
        .join(find_component_roots(edges), "node")
    )
    cluster_assignments = (
        distinct_df.join(components, "node", "left")
        .selectExpr(
            "digest",
            "coalesce(partners, 0) + copies - 1 AS n_links",
            "coalesce(root, node) AS root",
        )
        .filter("n_links > 0")
    )
    digests = vectors.select("vec_id", when(is_valid, _digest()).alias("digest"))
    return (
        LookupTable(cluster_assignments, ["digest"])
        .attach(digests)
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
            "vec_id <=> coalesce(root, vec_id) AS kept",
        )
    )


def _max_hamming_distance(angle: float, miss_prob: float) -> int:
    """Return the sketch Hamming distance that vectors ``angle`` apart exceed with probability at most ``miss_prob``."""
    flip_prob = angle / math.pi
    pmf = [
        math.comb(SKETCH_BITS, n) * flip_prob**n * (1 - flip_prob) ** (SKETCH_BITS - n)
        for n in range(SKETCH_BITS + 1)
    ]
    return sum(tail_prob > miss_prob for tail_prob in accumulate(reversed(pmf))) - 1


def _digest() -> Column:
    """Return a 128-bit fingerprint of a row's label and embedding."""
    return array(*(xxhash64(lit(salt), "label", "embedding") for salt in range(2)))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def _compute_lsh_keys(distinct_df: DataFrame, lsh: CosineLSH) -> DataFrame:
    """Return each ``node`` with its sketch (``low``, ``high``) and LSH ``keys``, salted by label and dimension."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            dims = np.diff(list_offsets(batch["embedding"]))
            for dim in np.unique(dims):
                sub_batch = batch.filter(dims == dim)
                units = _l2_normalize(as_matrix(sub_batch["embedding"]))
                keys = lsh.keys(units) + sub_batch["kind"].to_numpy()[:, None]
                key_lists = pa.ListArray.from_arrays(
                    np.arange(len(keys) + 1) * lsh.tables, keys.ravel()
                )
                yield [sub_batch["node"], *lsh.sketches(units).T, key_lists]

    input_df = distinct_df.selectExpr(
        "node", "xxhash64(label, size(embedding)) AS kind", "embedding"
    )
    return map_stream(
        input_df, hash_batches, "node long, low long, high long, keys array<long>"
    )


def _assign_tiles(entries: DataFrame, member: Column, tile_rows: int) -> DataFrame:
    """Split each ``bucket`` of ``count`` entries into tiles for an all-pairs comparison."""
    num_tiles = ceil(col("count") / tile_rows)
    tile_range = lit(0).cast("long").alias("first_partner"), (num_tiles - 1).alias(
        "last_partner"
    )
    return entries.select(
        "bucket",
        assign_tile(num_tiles).alias("tile"),
        *tile_range,
        member.alias("member"),
    )


def _find_sketch_matches(
    keyed: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Link nodes that share a bucket and have similar sketches. ``partners`` counts a pair once per hash table."""

    def make_sketch_comparison(members: pa.StructArray) -> Comparison:
        sketch_words = [
            members.field(name).to_numpy().view(np.uint64) for name in ("low", "high")
        ]
        return (
            lambda _, a, b: sum(
                np.bitwise_count(bits[a, None] ^ bits[b]) for bits in sketch_words
            )
            <= max_distance
        )

    entries = keyed.select("node", "low", "high", explode("keys").alias("bucket"))
    skewed_buckets = LookupTable(
        entries.groupBy("bucket").count().filter(col("count") > tile_rows), ["bucket"]
    )
    with_counts = skewed_buckets.attach(entries).fillna({"count": tile_rows})
    return materialize(
        find_links(
            _assign_tiles(with_counts, struct("node", "low", "high"), tile_rows),
            make_sketch_comparison,
        )
    )


def _build_candidate_tiles(
    distinct_df: DataFrame, keyed: DataFrame, candidate_edges: DataFrame, tile_rows: int
) -> DataFrame:
    """Assign the vectors in ``candidate_edges`` to tiles so that every candidate pair is compared.

    Each cluster is treated as a single bucket, unless it is large and has more pairs than LSH collisions.
    """
    collisions = candidate_edges.groupBy("node").agg(
        F.sum("partners").alias("collisions")
    )
    clustered = materialize(
        find_component_roots(candidate_edges).join(collisions, "node")
    )
    count = F.count("*")
    is_small_or_dense = (count <= SMALL_CLUSTER_TILES * tile_rows) | (
        count - 1 <= avg("collisions")
    )
    clusters = LookupTable(
        clustered.groupBy("root").agg(
            count.alias("count"), is_small_or_dense.alias("is_whole")
        ),
        ["root"],
    )
    nodes = clusters.attach(clustered.drop("collisions"), "inner")

    unsplit = nodes.filter("is_whole").selectExpr(
        "node", "root", "0 AS table", "0L AS key", "count"
    )
    sparse_clusters = clusters.rows.filter("NOT is_whole")
    assignments = (
        unsplit
        if sparse_clusters.isEmpty()
        else unsplit.unionByName(_shared_buckets(nodes.filter("NOT is_whole"), keyed))
    )
    bucket = struct(
        "root", "table", "key", "label", size("embedding").alias("dimensions")
    )
    candidate_vectors, _ = LookupTable(clustered.select("node"), ["node"]).sift(
        distinct_df
    )
    entries = candidate_vectors.join(materialize(assignments), "node").withColumn(
        "bucket", bucket
    )
    return _assign_tiles(entries, struct("node", "copies", "embedding"), tile_rows)


def _shared_buckets(nodes: DataFrame, keyed: DataFrame) -> DataFrame:
    """Return the (``table``, ``key``) buckets each node shares within its cluster, with their node ``count``."""
    bucket_cols = ["root", "table", "key"]
    entries = nodes.join(keyed, "node").select(
        "node", "root", posexplode("keys").alias("table", "key")
    )
    return LookupTable(
        entries.groupBy(bucket_cols).count().filter("count > 1"), bucket_cols
    ).attach(entries, "inner")


def _make_cosine_comparison(
    members: pa.StructArray, lsh: CosineLSH, min_cosine: float
) -> Comparison:
    vectors = members.field("embedding")
    flat_values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = list_offsets(vectors)

    def get_unit_vectors(tile: slice) -> np.ndarray:
        return _l2_normalize(
            flat_values[offsets[tile.start] : offsets[tile.stop]].reshape(
                tile.stop - tile.start, -1
            )
        )

    def compare(bucket: dict, left: slice, right: slice) -> np.ndarray:
        a = get_unit_vectors(left)
        b = a if left == right else get_unit_vectors(right)
        is_match = a @ b.T >= min_cosine
        if bucket["table"] and np.count_nonzero(is_match) > (
            len(a) if left == right else 0
        ):
            earlier_tables = slice(bucket["table"])
            is_match &= (
                lsh.keys(a).T[earlier_tables, :, None]
                != lsh.keys(b).T[earlier_tables, None, :]
            ).all(axis=0)
        return is_match

    return compare
