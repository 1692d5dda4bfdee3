"""Tests that source mixing meets its water-filling targets regardless of partitioning."""

import random
from collections import Counter

import pytest

from tallydock.llm import queries
from tallydock.llm.mixing import cyclic_weights, named_weights, plan_mix
from tests.llm.support import data_dir, table

SCHEMA = "doc_id long, text string, source string"


def compute_water_filling_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        uncapped = [name for name in names if name not in targets]
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining_budget * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        capped = {
            name: 2 * sizes[name] for name in uncapped if shares[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets |= capped


def assert_valid_mix(report, rows):
    doc_sizes = {doc_id: len((text or "").encode().split()) for doc_id, text, _ in rows}
    doc_sources = {doc_id: source for doc_id, _, source in rows}
    sizes = {
        source: sum(doc_sizes[doc] for doc, _, src in rows if src == source)
        for source in set(doc_sources.values())
    }
    assert Counter(row.doc_id for row in report) == Counter(
        doc_id for doc_id, *_ in rows
    )
    for source, target in compute_water_filling_targets(sizes).items():
        group = [row for row in report if doc_sources[row.doc_id] == source]
        assert all(
            (row.size, row.source_size) == (doc_sizes[row.doc_id], sizes[source])
            for row in group
        )
        assert all(
            row.target == pytest.approx(target)
            and row.taken in (0, row.size, 2 * row.size)
            for row in group
        )
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2 + 1e-6
        )


def test_corpus_mix_meets_targets(spark):
    rows = (
        queries.read_table(spark, data_dir(0.01), "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_valid_mix(queries.mix_sources(spark, data_dir(0.01)).collect(), rows)


def test_handles_edge_case_rows_and_source_skew(spark):
    rng = random.Random(1)
    sources = [None, "", "1", "B", "a", "é", "\uffff", "😀", *["hot"] * 8]
    rows = [
        (i, "w\u00a0w\x0b" * rng.randint(4, 40), rng.choice(sources))
        for i in range(600)
    ]
    rows += [
        (700, None, "wordless"),
        (701, " ", "wordless"),
        (702, "x", "a"),
        (702, "x", "a"),
        (None, "y z", "B"),
    ]
    docs = table(spark, rows, SCHEMA)
    mix = plan_mix(docs, cyclic_weights([5, 2, 1]), 1.5, 2)
    report = mix.report().collect()
    assert_valid_mix(report, rows)

    mixed_df = mix.apply(docs)
    assert mixed_df.columns == docs.columns
    planned_counts = Counter(row.doc_id for row in report for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_counts
    rerun = plan_mix(
        table(spark, rows[::-1], SCHEMA, partitions=1),
        cyclic_weights([5, 2, 1]),
        1.5,
        2,
    )
    assert Counter(rerun.report().collect()) == Counter(report)


def test_meets_target_with_duplicate_doc_ids(spark):
    docs = table(spark, [(7, f"text {i}", "web") for i in range(100)], SCHEMA)
    report = plan_mix(docs, cyclic_weights([1]), 1.5, 2).report().collect()
    assert Counter(row.copies for row in report) == {1: 50, 2: 50}


def test_meets_targets_when_most_rows_are_duplicates(spark):
    rows = [
        (7, "said over and over", source, i % 9)
        for source in ("web", None)
        for i in range(90)
    ]
    rows += [(i, "said just this once", "web", 0) for i in range(10, 20)]

    def count_mixed_rows(rows, partitions):
        docs = table(spark, rows, f"{SCHEMA}, position int", partitions)
        mix = plan_mix(docs, named_weights({"web": 10, None: 9}), 1.5, 2)
        assert Counter(row.copies for row in mix.report().collect()) == {1: 95, 2: 95}
        return Counter(row[:4] for row in mix.apply(docs).collect())

    mixed_counts = count_mixed_rows(rows, 3)
    assert Counter(source for _, _, source, _ in mixed_counts.elements()) == {
        "web": 150,
        None: 135,
    }
    assert all(
        count <= mixed_counts[row] <= 2 * count for row, count in Counter(rows).items()
    )
    assert count_mixed_rows(rows[::-1], 1) == mixed_counts


def test_weighted_sources_are_capped_when_budget_exceeds_caps(spark):
    docs = table(spark, [(1, "a b", "books"), (2, "c", None), (3, "d", "spam")], SCHEMA)
    report = plan_mix(docs, named_weights({"books": 9, None: 1}), 10, 3).report()
    assert {row.doc_id: (row.target, row.taken) for row in report.collect()} == {
        1: (6, 6),
        2: (3, 3),
        3: (0, 0),
    }


def test_empty_input_returns_empty_mix(spark):
    assert (
        plan_mix(table(spark, [], SCHEMA), cyclic_weights([1]), 1.5, 2)
        .report()
        .isEmpty()
    )
