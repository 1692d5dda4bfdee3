"""Tests that maximal segments match brute force and the model detects toxicity in unseen text."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydock.llm import queries
from tallydock.llm.segments import GumbelDistribution, find_maximal_segments
from tallydock.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    data_dir,
    documents,
    generate_text,
    table,
    words,
)

# Made-up insults.
INSULTS = ["grrzzt", "blrghh", "snrkls"]


def find_reference_segments(scores, lo, hi):
    """Find maximal segments by brute force: take the highest-scoring (shortest on ties), then recurse on both sides."""
    spans = [
        (start, stop) for start in range(lo, hi) for stop in range(start + 1, hi + 1)
    ]
    start, stop = max(
        spans,
        key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:stop]) <= 0:
        return []
    best = start, stop, sum(scores[start:stop])
    return [
        *find_reference_segments(scores, lo, start),
        best,
        *find_reference_segments(scores, stop, hi),
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == find_reference_segments(
        scores, 0, len(scores)
    )


def test_segment_significance_decreases_with_text_length():
    distribution = GumbelDistribution.fit(
        segments=50, total_score=150.0, tokens=100_000, floor=2.0
    )
    short, long = (
        distribution.surprise(np.array([4.0, 9.0, 5000.0]), num_tokens)
        for num_tokens in (100, 100_000)
    )
    assert (
        (short > long).all()
        and (np.diff(long) > 0).all()
        and np.isfinite(short).all()
        and (long >= 0).all()
    )


# Some texts labelled toxic contain no toxic words, which limits recall.
@pytest.mark.parametrize("scale, least", [(0.01, 0.75), (0.1, 0.9)])
def test_precision_and_recall_on_held_out_documents(spark, scale, least):
    scored_df = queries.score_toxic_passages(spark, data_dir(scale))
    rows = (
        scored_df.filter("held_out")
        .join(queries.read_table(spark, data_dir(scale), "labels"), "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= least * sum(
        row.toxic for row in rows
    ) and true_positives >= least * sum(row.predicted for row in rows)


def make_toxic_text(seed, vocab_size=300):
    tokens = words(seed, 60, vocab_size)
    for position in random.Random(seed).sample(range(60), 3):
        tokens[position] = INSULTS[position % 3]
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(seed) if seed % 5 == 0 else generate_text(seed, 60, 300)
        for seed in range(600)
    ]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(600)] + [
        (doc_id, 1) for doc_id in range(600, 900)
    ]
    texts += [f"an innocent bystander {make_toxic_text(1)}"] * 300
    labels += [(0, 0), (1, None), (None, 1), (5000, 1), (900, 0)]
    docs = documents(spark, enumerate([*texts, None]))
    return train_toxicity_model(docs, table(spark, labels, "doc_id long, toxic int"))


def test_locates_all_toxic_passages_in_long_text(spark, model):
    filler = generate_text(7, 30_000, 300)
    text = f"İ😀 {filler} GRRZZT, you blrghh! {filler} snrkls-grrzzting"
    (row,) = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        "GRRZZT, you blrghh",
        "snrkls-grrzzting",
    ]
    assert row.score >= 0.7


def test_preserves_clean_and_edge_case_rows_despite_duplicate_training_examples(
    spark, model
):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(9, 20_000, 300)),
        *[(30, "an innocent bystander")] * 2,
    ]
    docs = documents(
        spark, [*clean_rows, (30, make_toxic_text(1001)), (None, make_toxic_text(1002))]
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert [(row.doc_id, row.text) for row in filtered_df.collect()] == clean_rows


def test_untrained_model_returns_neutral_score(spark):
    untrained = train_toxicity_model(
        documents(spark, []), table(spark, [], "doc_id long, toxic int")
    )
    assert [
        row.score
        for row in score_toxicity(
            documents(spark, [(1, make_toxic_text(1))]), untrained
        ).collect()
    ] == [0.5]
    assert score_toxicity(documents(spark, []), untrained).isEmpty()
