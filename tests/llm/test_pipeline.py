"""Tests that each pipeline stage processes the output of the previous stage."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tallydock.llm import queries
from tallydock.llm.frames import materialize
from tallydock.llm.tokens import ID_FORMAT
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    data_dir,
    physical_plan,
    generate_text,
    table,
    token_ids,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_pipeline_stages(spark, docs, input_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, input_dir)
        assert name == "packing" or result.dtypes == docs.dtypes
        assert name != "secret_scan" or not re.search(
            "Python|Arrow|Pandas", physical_plan(result)
        )
        docs = materialize(result)
        results[name] = docs.collect()
    return results.values()


def reassemble_documents(pieces):
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        tokens_by_doc[piece.doc_id, piece["copy"]] += np.frombuffer(
            piece.ids, ID_FORMAT
        ).tolist()
    return Counter((doc_id, *tokens) for (doc_id, _), tokens in tokens_by_doc.items())


def test_pipeline_applies_every_stage_end_to_end(spark):
    input_dir = data_dir(0.01)
    labels = dict(
        queries.read_table(spark, input_dir, "labels")
        .select("doc_id", "toxic")
        .collect()
    )
    non_toxic, deduped, redacted, mixed, pieces = run_pipeline_stages(
        spark, queries.read_table(spark, input_dir, "documents"), input_dir
    )

    retained_counts = Counter(labels.get(row.doc_id) for row in non_toxic)
    label_counts = Counter(labels.values())
    assert (
        retained_counts[0] >= 0.98 * label_counts[0]
        and retained_counts[1] <= 0.2 * label_counts[1]
    )
    assert set(deduped) < set(non_toxic) and len({row.text for row in deduped}) == len(
        deduped
    ) > 0.8 * len(non_toxic)
    assert {row.doc_id for row in redacted} == {row.doc_id for row in deduped}
    changed = set(redacted) - set(deduped)
    assert changed and all(
        "<SECRET>" in row.text and row.n_chars == len(row.text) for row in changed
    )
    assert not any(re.search("[0-9a-f]{32}", row.text) for row in redacted)
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 2
    word_counts = [
        sum(len(row.text.split()) for row in rows) for rows in (redacted, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)
    assert reassemble_documents(pieces) == Counter(
        (row.doc_id, *token_ids(row.text)) for row in mixed
    )
    assert Counter(corpus_pipeline.run_pipeline(spark, input_dir).collect()) == Counter(
        pieces
    )


def test_every_stage_handles_edge_case_rows(spark):
    rows = [
        (9000 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    # Dummy password, not a real credential.
    rows += [
        (None, generate_text(1, 20_000), "en", "web", 3),
        *[(9100, "my password = hunter2hunter2", "en", "web", 28)] * 3,
    ]
    non_toxic, deduped, redacted, mixed, pieces = run_pipeline_stages(
        spark, table(spark, rows, SCHEMA), data_dir(0.001)
    )
    assert (len(non_toxic), len(deduped), len(redacted)) == (
        len(rows),
        len(rows) - 4,
        len(rows) - 4,
    )
    assert [row[:5] for row in set(redacted) - set(deduped)] == [
        (9100, "my password = <SECRET>", "en", "web", 22)
    ]
    assert reassemble_documents(pieces) == Counter(
        (row.doc_id, *token_ids(row.text)) for row in mixed
    )


def test_every_stage_handles_empty_input(spark):
    assert not any(
        run_pipeline_stages(spark, table(spark, [], SCHEMA), data_dir(0.001))
    )
