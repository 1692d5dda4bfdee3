"""Approximate nearest neighbour search using multi-probe p-stable LSH, reranked by exact Euclidean distance.

Every vector maps to one bucket per hash table. Buckets are hash-partitioned into cells, and a query is
shuffled only to the cells of the buckets it probes. Oversized cells are split into tiles of vectors and
blocks of queries. Each task returns its local top-k per query, and the results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from tallydock.llm.frames import map_batches, map_stream, materialize
from tallydock.llm.probing import Prober, tune_prober
from tallydock.llm.projections import (
    PStableLSH,
    as_matrix,
    is_valid_embedding,
    deduplicate_by_id,
    split_skewed_keys,
    vector_type,
)
from tallydock.operators.scaling import LookupTable, top_n_per_group

TILE_ROWS = 8192

_QUERY_BATCH_SIZE = 256
# Bounds the rounding error of a squared distance computed from dot products, relative to the squared norms.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class NeighbourIndex:
    """A table's valid ``vectors``, with an LSH prober for the ``rows`` vectors of length ``dimensions``."""

    vectors: DataFrame
    rows: int
    dimensions: int
    count: int
    prober: Prober


def build_index(
    embeddings: DataFrame,
    count: int = 10,
    recall: float = 0.97,
    sample_rows: int = 256,
    tables: int = 8,
    seed: int = 0,
) -> NeighbourIndex:
    """Build an index over (``vec_id``, ``embedding``) rows for finding the ``count`` nearest neighbours.

    The LSH parameters are tuned on at most ``sample_rows`` vectors to reach ``recall`` against their exact
    neighbours among all rows. Rows are excluded if the id is null, or if the vector is null, zero, or has a
    null or non-finite component. Rows are deduplicated by id, keeping the greatest vector. Among many
    identical vectors only the smallest ids can appear in a result, so only those are compared.
    Vectors of the most common length are hashed; any others are kept for exact search.
    """
    valid_vectors = _select_valid_vectors(embeddings)
    dimension_counts = valid_vectors.groupBy(
        size("embedding").alias("dimensions")
    ).count()
    dimensions, num_rows = dimension_counts.orderBy(
        desc("count"), "dimensions"
    ).first() or (1, 0)
    skewed, non_skewed = split_skewed_keys(valid_vectors, col("embedding"), count + 1)
    capped_duplicates = top_n_per_group(
        skewed, ["embedding"], [col("vec_id")], count + 1, "place"
    ).drop("place")
    vectors = materialize(non_skewed.unionByName(capped_duplicates))
    if num_rows < 2:
        return NeighbourIndex(
            vectors,
            num_rows,
            dimensions,
            count,
            Prober(PStableLSH(dimensions, 1, 1, 1.0, seed), 1),
        )
    lsh_vectors = _filter_by_dimensions(vectors, dimensions)
    sample = (
        lsh_vectors.orderBy(xxhash64("vec_id", lit(seed))).limit(sample_rows).toArrow()
    )
    ground_truth = _find_exact_neighbours(lsh_vectors, sample, count)
    tuning_data = (
        as_matrix(sample["embedding"]),
        ground_truth["query_id"].to_numpy(),
        as_matrix(ground_truth["embedding"]),
    )
    return NeighbourIndex(
        vectors,
        num_rows,
        dimensions,
        count,
        tune_prober(*tuning_data, num_rows, tables, recall, seed),
    )


def search(
    index: NeighbourIndex, queries: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Find the approximate nearest neighbours of each query (``vec_id``, ``embedding``), excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact distance as ``score``; ties go to the
    smaller id. Only vectors of the same length are compared. A query whose probes return too few candidates,
    or whose length isn't hashed, falls back to exact search over all vectors of that length, so it gets fewer
    results only if no more exist. Queries that would be invalid for indexing get no results.
    """
    queries = materialize(_select_valid_vectors(queries))
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_cells = max(
        parallelism, math.ceil(2 * index.rows * index.prober.hashes.tables / tile_rows)
    )
    entries = _build_index_entries(index, num_cells)
    probes = _build_probes(
        _filter_by_dimensions(queries, index.dimensions), index.prober, num_cells
    )
    lsh_results = materialize(_find_nearest(entries, probes, index.count, tile_rows))

    complete_ids = lsh_results.filter(col("rank") == index.count).selectExpr(
        "query_id AS vec_id"
    )
    fallback_queries = queries.join(complete_ids, "vec_id", "anti")
    if fallback_queries.isEmpty():
        return lsh_results
    cell_expr = "bigint(size(embedding)) AS cell"
    fallback_entries = index.vectors.selectExpr("*", cell_expr, "0L AS bucket")
    exact_results = _find_nearest(
        fallback_entries,
        fallback_queries.selectExpr("*", cell_expr, "array(0L) AS buckets"),
        index.count,
        tile_rows,
    )
    return lsh_results.join(
        complete_ids.toDF("query_id"), "query_id", "semi"
    ).unionByName(exact_results)


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    typed = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast(vector_type(embeddings))
    )
    return deduplicate_by_id(
        typed.toDF("vec_id", "embedding")
        .filter("vec_id IS NOT NULL")
        .filter(is_valid_embedding())
    )


def _filter_by_dimensions(vectors: DataFrame, dimensions: int) -> DataFrame:
    return vectors.filter(size("embedding") == dimensions)


def _build_index_entries(index: NeighbourIndex, num_cells: int) -> DataFrame:
    """Return one row per hashed vector and hash table, with its ``bucket`` and that bucket's ``cell``."""
    lsh = index.prober.hashes
    keyed = map_batches(
        _filter_by_dimensions(index.vectors, index.dimensions),
        lambda batch: [
            batch["vec_id"],
            batch["embedding"],
            list(lsh.keys(as_matrix(batch["embedding"]))),
        ],
        f"vec_id long, embedding {vector_type(index.vectors)}, buckets array<long>",
    )
    entries = keyed.select("vec_id", "embedding", explode("buckets").alias("bucket"))
    return entries.withColumn("cell", pmod("bucket", lit(num_cells)))


def _build_probes(queries: DataFrame, prober: Prober, num_cells: int) -> DataFrame:
    """Return one row per query and probed ``cell``, with the ``buckets`` to probe in that cell."""

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for start in range(0, batch.num_rows, _QUERY_BATCH_SIZE):
                chunk = batch.slice(start, _QUERY_BATCH_SIZE)
                buckets = prober.buckets(as_matrix(chunk["embedding"])).reshape(
                    chunk.num_rows, -1
                )
                buckets = np.take_along_axis(
                    buckets, (buckets % num_cells).argsort(axis=1), axis=1
                )
                starts = np.flatnonzero(
                    np.diff(buckets % num_cells, axis=1, prepend=-1)
                )
                bucket_lists = pa.ListArray.from_arrays(
                    np.append(starts, buckets.size), buckets.ravel()
                )
                yield [
                    *chunk.take(starts // buckets.shape[1]).columns,
                    buckets.ravel()[starts] % num_cells,
                    bucket_lists,
                ]

    return map_stream(
        queries,
        generate_probes,
        f"vec_id long, embedding {vector_type(queries)}, cell long, buckets array<long>",
    )


def _find_nearest(
    entries: DataFrame, probes: DataFrame, count: int, tile_rows: int
) -> DataFrame:
    """Cogroup every query block with every vector tile in its cell, then merge the top-k results."""

    def count_splits(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(F.count("*") / tile_rows).alias(count_col))

    def assign_split(count_col: str) -> Column:
        return pmod(xxhash64("vec_id"), col(count_col))

    def explode_splits(count_col: str) -> Column:
        return explode(expr(f"sequence(0L, {count_col} - 1)"))

    layout = LookupTable(
        count_splits(entries, "tiles").join(count_splits(probes, "blocks"), "cell"),
        ["cell"],
    )
    tiles = layout.attach(entries, "inner").withColumns(
        {"tile": assign_split("tiles"), "block": explode_splits("blocks")}
    )
    blocks = layout.attach(probes, "inner").withColumns(
        {"tile": explode_splits("tiles"), "block": assign_split("blocks")}
    )
    group_keys = ["cell", "tile", "block"]
    candidates = (
        tiles.drop("tiles", "blocks")
        .groupBy(group_keys)
        .cogroup(blocks.drop("tiles", "blocks").groupBy(group_keys))
        .applyInArrow(
            lambda tile, block: _probe_tile(tile, block, count),
            "query_id long, vec_id long, score double",
        )
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    return _rank_top_k(deduplicated, count).select(
        "query_id", "rank", "vec_id", "score"
    )


def _rank_top_k(candidates: DataFrame, count: int) -> DataFrame:
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return candidates.withColumn("rank", row_number().over(nearest_first)).filter(
        col("rank") <= count
    )


class _Reranker:
    """Accumulates candidate query-vector pairs and keeps the ``count`` nearest vectors per query."""

    def __init__(self, queries: pa.Table, vectors: pa.Table, count: int):
        self._count = count
        self.query_ids = queries["vec_id"].to_numpy()
        self._queries = as_matrix(queries["embedding"])
        self.ids = vectors["vec_id"].to_numpy()
        self._vectors = as_matrix(vectors["embedding"])
        self._query_norms, self._norms = (self._queries**2).sum(axis=1), (
            self._vectors**2
        ).sum(axis=1)
        self._bounds = np.full(len(queries), np.inf)
        self._pairs = [np.empty((2, 0), np.int64)]

    def offer(self, query_idx: np.ndarray, vector_idx: np.ndarray) -> None:
        """Add all query-vector pairs, pruning those that cannot be in the top-k. ``vector_idx`` must be distinct."""
        for start in range(0, len(query_idx), _QUERY_BATCH_SIZE):
            chunk = query_idx[start : start + _QUERY_BATCH_SIZE]
            norms = self._query_norms[chunk, None] + self._norms[vector_idx]
            sq_distances = (
                norms - 2 * self._queries[chunk] @ self._vectors[vector_idx].T
            )
            error = _ROUNDING_TOLERANCE * norms
            # The query itself may be among the vectors, so the bound must cover count + 1 of them.
            if len(vector_idx) > self._count:
                upper_bounds = np.partition(sq_distances + error, self._count, axis=1)[
                    :, self._count
                ]
                self._bounds[chunk] = np.fmin(self._bounds[chunk], upper_bounds)
            rows, columns = np.nonzero(
                ~(sq_distances - error > self._bounds[chunk, None])
            )
            self._pairs.append(np.stack([chunk[rows], vector_idx[columns]]))
            if len(rows) > 4 * self._count * len(chunk):
                self._pairs[-1] = np.stack(self._best_of(*self._pairs[-1])[:2])

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query row indices, vector row indices and exact distances of the top-k pairs."""
        return self._best_of(*np.concatenate(self._pairs, axis=1))

    def _best_of(
        self, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        distances = np.empty(len(query_idx))
        for start in range(0, len(query_idx), TILE_ROWS):
            chunk = slice(start, start + TILE_ROWS)
            distances[chunk] = np.sqrt(
                (
                    (self._queries[query_idx[chunk]] - self._vectors[vector_idx[chunk]])
                    ** 2
                ).sum(axis=1)
            )
        order = np.lexsort([self.ids[vector_idx], distances, query_idx])
        sorted_query_idx = query_idx[order]
        ids = self.ids[vector_idx[order]]
        keep_mask = ids != self.query_ids[sorted_query_idx]
        keep_mask[1:] &= (sorted_query_idx[1:] != sorted_query_idx[:-1]) | (
            ids[1:] != ids[:-1]
        )
        order = order[keep_mask]
        sorted_query_idx = sorted_query_idx[keep_mask]
        order = order[
            np.arange(len(order)) - np.searchsorted(sorted_query_idx, sorted_query_idx)
            < self._count
        ]
        return query_idx[order], vector_idx[order], distances[order]


def _group_by_key(keys: np.ndarray, values: np.ndarray) -> dict[int, np.ndarray]:
    order = keys.argsort()
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(
        zip(unique_keys.tolist(), np.split(values[order], starts[1:]), strict=False)
    )


def _probe_tile(tile: pa.Table, block: pa.Table, count: int) -> pa.Table:
    """For each query in ``block``, return the nearest vectors in ``tile`` from the buckets it probes."""
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    if not (tile.num_rows and block.num_rows):
        return schema.empty_table()
    reranker = _Reranker(block, tile, count)
    buckets = tile["bucket"].to_numpy()
    probes = block["buckets"].combine_chunks()
    probe_keys = probes.flatten().to_numpy()
    probe_query_idx = probes.value_parent_indices().to_numpy()
    is_hit = np.isin(probe_keys, buckets)
    queries_by_bucket = _group_by_key(probe_keys[is_hit], probe_query_idx[is_hit])
    vectors_by_bucket = _group_by_key(buckets, np.arange(len(buckets)))
    # Process large buckets first: their distance bounds prune most candidates in the small ones.
    for bucket in sorted(
        queries_by_bucket, key=lambda bucket: -len(vectors_by_bucket[bucket])
    ):
        reranker.offer(queries_by_bucket[bucket], vectors_by_bucket[bucket])
    query_idx, vector_idx, distances = reranker.best()
    return pa.table(
        [reranker.query_ids[query_idx], reranker.ids[vector_idx], distances],
        schema=schema,
    )


def _find_exact_neighbours(
    vectors: DataFrame, sample: pa.Table, count: int
) -> pa.Table:
    """Find the ``count`` nearest vectors to each ``sample`` row by brute force. ``query_id`` is the row index."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        top_k_batches, result = [], []
        for batch in batches:
            candidates = pa.Table.from_batches([*top_k_batches, batch])
            reranker = _Reranker(sample, candidates, count)
            reranker.offer(np.arange(len(sample)), np.arange(len(candidates)))
            query_idx, vector_idx, distances = reranker.best()
            top_k_batches = candidates.take(np.unique(vector_idx)).to_batches()
            result = [
                query_idx,
                distances,
                *(
                    column.combine_chunks()
                    for column in candidates.take(vector_idx).columns
                ),
            ]
        yield result

    schema = (
        f"query_id long, score double, vec_id long, embedding {vector_type(vectors)}"
    )
    return _rank_top_k(
        map_stream(vectors.select("vec_id", "embedding"), scan_partition, schema), count
    ).toArrow()
