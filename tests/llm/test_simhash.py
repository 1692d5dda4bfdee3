"""Tests that SimHash clusters match brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tallydock.llm import queries
from tallydock.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    link_fingerprints,
    plan_buckets,
    cluster_by_simhash,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    data_dir,
    documents,
    generate_text,
    reference_connected_components,
    table,
)


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_pairs(fingerprints, radius=4):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "a b c d e", "a " * 70_000 + generate_text(1, 50)],
    ids=lambda t: repr(t)[:12],
)
def test_fingerprints_match_reference(text):
    assert compute_simhash(
        (text or "").encode()
    ) % 2**64 == compute_reference_fingerprint(text)


def test_corpus_clusters_match_brute_force(spark):
    docs = queries.read_table(spark, data_dir(0.001), "documents").collect()
    fingerprints = {doc.doc_id: compute_reference_fingerprint(doc.text) for doc in docs}
    roots = reference_connected_components(fingerprints, find_near_pairs(fingerprints))
    actual = queries.group_similar_documents(spark, data_dir(0.001)).collect()
    assert sorted(map(tuple, actual)) == [
        (doc, f"{fingerprints[doc]:016x}", roots[doc]) for doc in sorted(fingerprints)
    ]


@pytest.mark.parametrize("tile_rows", [3, 1024])
def test_bucketing_and_tile_pruning_preserve_connected_components(spark, tile_rows):
    rng = random.Random(2)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), bit_flips))
        for centre in [*centres, *[centres[5]] * 60]
        for bit_flips in (0, 2, 4, 5)
    }
    signed = {value - (value >> 63 << 64): value for value in fingerprints}
    edges = find_near_pairs(signed)
    actual = link_fingerprints(
        table(spark, [(value,) for value in signed], "fingerprint long"),
        tile_rows=tile_rows,
    )
    assert dict(actual.collect()) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize("count", [10, 10**6, 10**9, 10**11])
def test_similar_fingerprints_share_a_bucket_at_any_scale(count):
    masks, num_buckets = plan_buckets(count, 4, 8192)
    rng = random.Random(count)
    for _ in range(300):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)
    assert count / num_buckets <= 3 * 8192


def test_clusters_edge_case_rows_and_keeps_one_per_cluster(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 80)
    unique_text = generate_text(3, 80)
    rows = [(5, text), (5, text), (9, text.upper() + " more"), (None, text)]
    rows += [(7, None), (8, " "), (5, other_text), (None, unique_text)]
    docs = documents(spark, rows)
    clusters = sorted(
        (row.doc_id or 0, row.component_id or 0)
        for row in cluster_by_simhash(docs).collect()
    )
    assert clusters == [(0, 0), (0, 5), (5, 5), (5, 5), (5, 5), (7, 7), (8, 7), (9, 5)]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(5, text), (5, other_text), (7, None), (None, unique_text)]
    assert sorted(
        ((row.doc_id, row.text) for row in deduped_df.collect()), key=str
    ) == sorted(expected, key=str)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(documents(spark, [])).isEmpty()
