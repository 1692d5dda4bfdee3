"""Tests that embedding clusters match brute-force pairwise cosine similarity."""

import math
from unittest.mock import Mock

import numpy as np
import pytest

from tallydock.llm import embedding_dedup
from tallydock.llm.embedding_dedup import CosineLSH, cluster_embeddings
from tallydock.operators.scaling import BROADCAST_LIMIT_SETTING
from tallydock.session import session_defaults
from tests.llm.support import reference_connected_components, table

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def assert_groups_match_reference(spark, vectors, labels, tile_rows):
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    roots = reference_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )

    embeddings = table(
        spark,
        zip(range(len(labels)), vectors.tolist(), labels.tolist(), strict=True),
        SCHEMA,
    )
    actual = cluster_embeddings(
        embeddings, recall=0.999999, tile_rows=tile_rows
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (i, adjacency[i].sum(), roots[i], roots[i] == i) for i in roots
    ]


def make_clustered_vectors():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 32))
    vectors = centres[
        np.append(np.zeros(120, int), rng.integers(60, size=200))
    ] + rng.normal(0, 0.25, (320, 32))
    vectors = np.concatenate([vectors, vectors[:20], vectors[:5], 7 * vectors[200:210]])
    return vectors, (rng.random(len(vectors)) < 0.2).astype(int)


@pytest.mark.parametrize("tile_rows", [16, 256])
def test_clusters_and_degrees_match_brute_force(spark, tile_rows):
    assert_groups_match_reference(spark, *make_clustered_vectors(), tile_rows)


def test_clusters_match_brute_force_without_broadcast(spark):
    with session_defaults(spark, {BROADCAST_LIMIT_SETTING: "64"}):
        assert_groups_match_reference(spark, *make_clustered_vectors(), 16)


def test_long_chain_uses_per_bucket_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    chain = [rng.normal(size=32)]
    for _ in range(300):
        chain.append(chain[-1] / np.linalg.norm(chain[-1]) + rng.normal(0, 0.045, 32))
    vectors = np.concatenate(
        [chain, rng.normal(size=32) + rng.normal(0, 0.1, (50, 32))]
    )
    shared_buckets_spy = Mock(wraps=embedding_dedup._shared_buckets)
    monkeypatch.setattr(embedding_dedup, "_shared_buckets", shared_buckets_spy)
    assert_groups_match_reference(spark, vectors, np.zeros(len(vectors), int), 8)
    assert shared_buckets_spy.call_args.args[0].count() >= len(chain)


@pytest.mark.parametrize("count", [500, 10**9])
def test_lsh_meets_target_recall_at_threshold(count):
    rng = np.random.default_rng(2)
    a = normalize_vectors(rng.normal(size=(2000, 64)))
    noise = rng.normal(size=(2000, 64))
    b = 0.93 * a + math.sqrt(1 - 0.93**2) * normalize_vectors(
        noise - (noise * a).sum(axis=1, keepdims=True) * a
    )
    lsh = CosineLSH.tuned(count, 0.93, 0.999, seed=0)
    bit_flips = np.bitwise_count(
        (lsh.sketches(a) ^ lsh.sketches(b)).view(np.uint64)
    ).sum(axis=1)
    assert (
        (lsh.keys(a) == lsh.keys(b)).any(axis=1) & (bit_flips <= lsh.max_flips)
    ).mean() >= 0.995


def test_invalid_and_incomparable_vectors_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(2 * invalid_vectors)]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e300, 1e298], 1),
        (3, [1e-300, -0.0], 1),
    ]
    rows += [(4, [1.0, 0.0, 0.0], 1)]
    rows += [
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0], 2),
        (None, [1.0, 0.0], 1),
    ]
    actual = {
        row.vec_id: row[1:]
        for row in cluster_embeddings(table(spark, rows, SCHEMA)).collect()
    }
    assert actual == {
        vec_id: (2, 1, vec_id == 1) if vec_id in (1, 2, 3) else (0, vec_id, True)
        for vec_id, *_ in rows
    }


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(table(spark, [], SCHEMA)).isEmpty()
