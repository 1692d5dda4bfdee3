"""Tests that paragraph clusters match brute-force Jaccard similarity and duplicate passages are removed."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from tallydock.llm import queries
from tallydock.llm.minhash import LSHBanding
from tallydock.llm.passage_dedup import (
    PassageRules,
    cluster_paragraphs,
    remove_repeated_passages,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    data_dir,
    documents,
    generate_text,
    reference_connected_components,
    words,
)


def extract_ngrams(text, n):
    tokens = text.encode().lower().split()
    return {tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)}


def run_passage_dedup(spark, rows):
    return remove_repeated_passages(documents(spark, rows)).collect()


def test_bands_are_tuned_for_recall_at_threshold():
    banding = LSHBanding.tuned(0.8, 0.998)
    assert (
        banding.collision_chance(0.8) >= 0.998 and banding.collision_chance(0.2) < 0.02
    )


@pytest.mark.parametrize("tile_rows", [4, 128])
def test_clusters_match_brute_force(spark, tile_rows):
    rng, texts = random.Random(1), []
    for i in range(240):
        tokens = words(0 if i < 90 else i % 40, 70)
        for _ in range(rng.randint(0, 3)):
            tokens[rng.choice([0, 3, 20, 45, 69])] = rng.choice("abc")
        texts.append(" ".join(tokens))
    ngrams = [extract_ngrams(text, 5) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(240), 2)
        if len(ngrams[a] & ngrams[b]) / len(ngrams[a] | ngrams[b]) >= 0.8
    ]

    rules = PassageRules(recall=0.99999, tile_rows=tile_rows)
    actual = (
        cluster_paragraphs(documents(spark, enumerate(texts)), rules)
        .select("doc_id", "kept_in")
        .collect()
    )
    assert dict(actual) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_removes_entire_near_duplicate_paragraph(spark):
    shared = words(1, 100)
    edited = " ".join(
        [*shared[:30], "edited", *shared[31:65], "twice", *shared[66:]]
    ).upper()
    rows = [
        (1, f"{generate_text(2, 60)}\n{' '.join(shared)}"),
        (2, f"é😀 {generate_text(3, 60)}\r\n{edited}\n{generate_text(4, 60)}"),
    ]
    first, second = sorted(run_passage_dedup(spark, rows))
    assert (first.text, first.removed_words, first.removed) == (rows[0][1], 0, [])
    assert (second.text, second.removed_words) == (rows[1][1].replace(edited, ""), 100)
    assert [rows[1][1][span.start : span.end] for span in second.removed] == [edited]


def test_detects_duplicate_passages_within_paragraphs_and_across_lines(spark):
    rows = []
    for i in range(120):
        passage = words(i // 2, 50)
        passage.insert(i % 50, "\n" * (i % 3))
        rows.append(
            (
                i,
                f"{generate_text(1000 + i, i)} {' '.join(passage)} {generate_text(2000 + i, 90)}",
            )
        )
    for row in run_passage_dedup(spark, rows):
        assert (
            40 <= row.removed_words <= 50 if row.doc_id % 2 else row.removed_words == 0
        )
        assert row.text.startswith(generate_text(1000 + row.doc_id, row.doc_id))
        assert row.text.endswith(generate_text(2000 + row.doc_id, 90))


def test_removes_long_duplicates_from_corpus_and_preserves_unique_text(spark):
    docs = (
        queries.read_table(spark, data_dir(0.01), "documents")
        .orderBy("doc_id")
        .collect()
    )
    results = {
        row.doc_id: row
        for row in queries.remove_repeated_passages(spark, data_dir(0.01)).collect()
    }
    seen = defaultdict(set)
    for doc in docs:
        ngram_hashes = {
            n: set(map(hash, extract_ngrams(doc.text, n))) for n in (10, 50)
        }
        assert results[doc.doc_id].removed_words or ngram_hashes[50].isdisjoint(
            seen[50]
        )
        assert results[doc.doc_id].text == doc.text or not ngram_hashes[10].isdisjoint(
            seen[10]
        )
        for n, hashes in ngram_hashes.items():
            seen[n] |= hashes


def test_preserves_edge_case_rows_and_short_or_intra_document_duplicates(spark):
    long_text = generate_text(1, 30_000)
    rows = [
        *enumerate(2 * EDGE_CASE_TEXTS),
        (None, long_text),
        (50, f"{long_text}\n{long_text}"),
        (50, long_text),
        (50, long_text),
    ]
    actual = [
        (row.doc_id, row.text)
        for row in run_passage_dedup(spark, [*rows, (51, long_text), (51, "other")])
    ]
    assert sorted(actual, key=str) == sorted([*rows, (51, ""), (51, "other")], key=str)


def test_empty_input_returns_no_rows(spark):
    assert run_passage_dedup(spark, []) == []
