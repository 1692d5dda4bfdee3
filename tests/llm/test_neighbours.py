"""Tests multiprobe LSH nearest-neighbour search against brute force."""

import math
from dataclasses import replace

import numpy as np
import pytest

from tallydock.llm import queries
from tallydock.llm.neighbours import build_index, search
from tallydock.llm.probing import Prober, perturbations
from tallydock.llm.projections import PStableLSH
from tests.llm.support import data_dir, table

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results, vectors, query_ids):
    """Return recall@10, asserting that each query has ten ordered results with exact distances."""
    hits = 0
    for query in query_ids:
        distances = {
            other: math.dist(vectors[query], vector)
            for other, vector in vectors.items()
            if other != query
        }
        ranked = sorted(
            (row for row in results if row.query_id == query), key=lambda row: row.rank
        )
        assert [row.rank for row in ranked] == list(range(1, 11))
        assert [row.score for row in ranked] == pytest.approx(
            [distances[row.vec_id] for row in ranked], rel=1e-12
        )
        assert ranked == sorted(ranked, key=lambda row: (row.score, row.vec_id))
        nearest_ids = sorted(sorted(distances), key=distances.get)[:10]
        hits += sum(row.vec_id in nearest_ids for row in ranked)
    assert len(results) == 10 * len(query_ids)
    return hits / len(results)


def test_recall_on_corpus(spark):
    rows = queries.read_table(spark, data_dir(0.1), "embeddings").collect()
    vectors = {row.vec_id: row.embedding for row in rows}
    results = queries.find_nearest_neighbours(spark, data_dir(0.1)).collect()
    assert (
        compute_recall(
            results, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
        )
        >= 0.9
    )


def test_recall_with_skewed_clusters_and_small_tiles(spark):
    rng = np.random.default_rng(3)
    points = 50 * rng.normal(size=(40, 16))[rng.integers(40, size=1500)] + rng.normal(
        size=(1500, 16)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings = table(spark, vectors.items(), SCHEMA)
    results = search(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), tile_rows=32
    ).collect()
    assert compute_recall(results, vectors, range(0, 1500, 20)) >= 0.9
    assert sorted(row.vec_id for row in results if row.query_id == 1200) == list(
        range(0, 30, 3)
    )


def test_falls_back_to_brute_force_with_too_few_candidates(spark):
    vectors = dict(enumerate(np.random.default_rng(4).normal(size=(60, 8)).tolist()))
    embeddings = table(spark, vectors.items(), SCHEMA)
    narrow_bucket_index = replace(
        build_index(embeddings), prober=Prober(PStableLSH(8, 1, 8, 0.01, 0), 1)
    )
    assert (
        compute_recall(
            search(narrow_bucket_index, embeddings, tile_rows=16).collect(),
            vectors,
            vectors,
        )
        == 1
    )


def test_finds_neighbours_for_vectors_of_less_common_dimension(spark):
    rng = np.random.default_rng(6)
    common = dict(enumerate(rng.normal(size=(80, 8)).tolist()))
    rare = dict(enumerate(rng.normal(size=(30, 3)).tolist(), start=100))
    embeddings = table(spark, [*common.items(), *rare.items(), (200, [1.0])], SCHEMA)
    results = search(build_index(embeddings), embeddings, tile_rows=16).collect()
    assert (
        compute_recall(
            [row for row in results if row.query_id in common], common, common
        )
        >= 0.9
    )
    assert (
        compute_recall(
            [row for row in results if row.query_id not in common], rare, rare
        )
        == 1
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (3, [1.0, 2.0]),
        (2, [2.0, 1.0]),
        (9, [1.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [
        (100, None),
        (200, [0.0, 0.0]),
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [-math.inf, 1.0]),
        (7, [1.0]),
    ]
    embeddings = table(spark, rows, SCHEMA)
    results = search(
        build_index(embeddings), embeddings.filter("vec_id % 100 = 0")
    ).collect()
    assert sorted(map(tuple, results)) == [
        (0, 1, 9, 0.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, 1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    embeddings = table(spark, rows, SCHEMA)
    assert search(build_index(embeddings), embeddings).isEmpty()


def test_perturbations_are_distinct_and_cover_every_neighbouring_bucket():
    assert (
        len(np.unique(perturbations(3, 100), axis=0))
        == len(perturbations(3, 100))
        == 3**3
    )


def test_earlier_probes_have_higher_hit_rates():
    rng = np.random.default_rng(5)
    query_vectors = rng.normal(size=(2000, 16))
    lsh = PStableLSH(16, 4, 6, 3.0, 0)
    target_keys = lsh.keys(query_vectors + rng.normal(0, 0.25, query_vectors.shape))
    hit_rates = (
        Prober(lsh, 32).buckets(query_vectors) == target_keys[:, :, None]
    ).mean(axis=(0, 1))[[0, 1, 3, 9, 31]]
    assert (np.diff(hit_rates) < 0).all()
