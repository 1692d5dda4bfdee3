"""Tests that sequence packing is lossless and produces full sequences and balanced training steps."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydock.llm import queries
from tallydock.llm.packing import (
    TIERS,
    assemble_sequences,
    balance_steps,
    fill_windows,
    pack_documents,
)
from tallydock.llm.tokens import ID_FORMAT, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    data_dir,
    documents,
    generate_text,
    token_ids,
)


def run_packing(docs, **options):
    return pack_documents(
        docs, tokenizer_path(queries.TOKENIZER), queries.END_ID, **options
    )


def group_contiguous_pieces(pieces, key_fn, offset_col):
    """Group pieces by `key_fn` in `offset_col` order, asserting that each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[key_fn(piece)].append(piece)
    for group in groups.values():
        assert [piece[offset_col] for piece in group] == [
            0,
            *accumulate(piece.length for piece in group[:-1]),
        ]
    return groups


def test_packs_corpus_losslessly_with_minimal_padding(spark):
    ids = {
        doc.doc_id: token_ids(doc.text)
        for doc in queries.read_table(spark, data_dir(0.001), "documents").collect()
    }
    pieces = queries.pack_sequences(spark, data_dir(0.001)).collect()
    for piece in pieces:
        tokens = np.array(ids[piece.doc_id], ID_FORMAT)
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(tokens),
            zlib.crc32(tokens[piece.start :][: piece.length]),
        )
    by_doc = group_contiguous_pieces(pieces, lambda piece: piece.doc_id, "start")
    assert {
        doc: group[-1].start + group[-1].length for doc, group in by_doc.items()
    } == {doc: len(ids[doc]) for doc in ids}
    last_pieces = [
        group[-1]
        for group in group_contiguous_pieces(
            pieces, lambda piece: piece.sequence_id, "offset"
        ).values()
    ]
    assert sorted(last.tier - last.offset - last.length for last in last_pieces)[
        :-1
    ] == [0] * (len(last_pieces) - 1)
    assert len({last.tier for last in last_pieces}) > 1


def test_edge_case_and_duplicate_rows_round_trip_regardless_of_partitioning(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, generate_text(1, 4000))] * 2,
        (20, generate_text(2, 30)),
        (None, "a"),
        (None, "b"),
    ]
    options = {"tiers": (8, 32), "step_tokens": 64, "pool_docs": 4}
    packed_df = run_packing(documents(spark, rows), **options)
    pieces = packed_df.collect()
    restored = [
        (
            doc_id,
            np.frombuffer(b"".join(piece.ids for piece in group), ID_FORMAT).tolist(),
        )
        for (doc_id, _), group in group_contiguous_pieces(
            pieces, lambda piece: (piece.doc_id, piece["copy"]), "start"
        ).items()
    ]
    assert sorted(restored, key=str) == sorted(
        ((doc_id, token_ids(text)) for doc_id, text in rows), key=str
    )
    assert Counter(pieces) == Counter(
        run_packing(documents(spark, rows[::-1], partitions=1), **options).collect()
    )

    by_sequence = group_contiguous_pieces(
        pieces, lambda piece: piece.sequence_id, "offset"
    )
    sequences = assemble_sequences(packed_df).collect()
    assert {row.sequence_id: row.ids for row in sequences} == {
        sequence_id: b"".join(piece.ids for piece in group)
        for sequence_id, group in by_sequence.items()
    }
    step_sizes = Counter((row.step_id, row.tier) for row in sequences)
    assert len(step_sizes) == len({step for step, _ in step_sizes})
    assert all(size * tier <= 64 for (_, tier), size in step_sizes.items())


def test_empty_input_returns_no_pieces(spark):
    assert run_packing(documents(spark, [])).isEmpty()


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 32), max_size=60))
def test_at_most_one_padded_window_and_one_split_per_window(lengths):
    windows = [
        (size, window)
        for size, group in fill_windows(lengths, [4, 8, 32]).items()
        for window in group
    ]
    padding = [size - sum(piece.length for piece in window) for size, window in windows]
    assert min(padding, default=0) >= 0 and np.count_nonzero(padding) <= 1
    pieces = [piece for _, window in windows for piece in window]
    packed_positions = sorted(
        (item, start + offset)
        for length, item, start in pieces
        for offset in range(length)
    )
    assert packed_positions == [
        (item, offset)
        for item, length in enumerate(lengths)
        for offset in range(length)
    ]
    assert len(pieces) <= len(lengths) + len(windows)


def test_gaps_in_long_windows_are_filled_from_shorter_tiers():
    windows = fill_windows([13, 3, 4, 2, 2], [4, 16])
    assert {
        size: [[piece.length for piece in window] for window in group]
        for size, group in windows.items()
    } == {
        16: [[13, 3]],
        4: [[4], [2, 2]],
    }


def test_steps_have_nearly_equal_attention_cost():
    rng = random.Random(1)
    windows = fill_windows([rng.randint(1, 2048) for _ in range(2000)], TIERS)[2048]
    steps = balance_steps(windows, 16)
    costs = [
        sum(piece.length**2 for window in step for piece in window)
        for step in steps
        if len(step) == 16
    ]
    assert sum(map(len, steps)) == len(windows) and len(costs) >= len(steps) - 1
    assert max(costs) < 1.01 * min(costs)


def test_skewed_doc_ids_are_distributed_across_pools_with_little_padding(spark):
    rows = [(None, generate_text(i, 20 + 9 * (i % 7))) for i in range(200)]
    rows += [(1, generate_text(1, 45))] * 200 + [
        (2 + i // 2, generate_text(i, 30)) for i in range(200)
    ]
    docs = documents(spark, rows)
    pieces = pack_documents(
        docs,
        tokenizer_path(queries.TOKENIZER),
        queries.END_ID,
        (32, 128),
        pool_docs=150,
    ).collect()

    encoded = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        encoded[piece.doc_id, piece.copy] += np.frombuffer(piece.ids, "<u4").tolist()
        sequence_lengths[piece.sequence_id, piece.tier] += piece.length
    actual = Counter((doc_id, tuple(ids)) for (doc_id, _), ids in encoded.items())
    assert actual == Counter((doc_id, tuple(token_ids(text))) for doc_id, text in rows)
    assert sum(length < tier for (_, tier), length in sequence_lengths.items()) <= 8
    for hot_key in (None, 1):
        assert {copy for doc_id, copy in encoded if doc_id == hot_key} == set(
            range(200)
        )
        assert (
            len(
                {piece.sequence_id >> 32 for piece in pieces if piece.doc_id == hot_key}
            )
            == 4
        )
