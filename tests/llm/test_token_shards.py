"""Tests that token shards round-trip losslessly and lookups match a linear scan."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard

from tallydock.llm import queries
from tallydock.llm.token_shards import TokenStore
from tallydock.llm.tokens import ID_FORMAT, tokenizer_path
from tallydock.llm.wavelet import Shard, WaveletMatrix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    data_dir,
    documents,
    generate_text,
    token_ids,
)


def write_shards(spark, output_dir, rows, **options):
    store = TokenStore(spark, str(output_dir / "token store"))
    return store.write(
        documents(spark, rows),
        tokenizer_path(queries.TOKENIZER),
        queries.END_ID,
        **options,
    )


@pytest.mark.parametrize(
    "size, distinct",
    [(1, 1), (511, 2), (512, 1), (1024, 3), (5000, 256), (400_000, 70_000)],
)
def test_access_rank_and_select_match_linear_scan(size, distinct):
    ids = 3 * np.random.default_rng(size).integers(distinct, size=size, dtype=np.uint32)
    matrix = Shard.from_bytes(
        Shard([7], np.array([size]), WaveletMatrix.of(ids)).to_bytes()
    ).tokens
    positions = np.unique(np.linspace(0, size - 1, 2000).astype(np.int64))
    assert (matrix.decode() == ids).all() and (
        matrix.access(positions) == ids[positions]
    ).all()
    for token in {ids[0], ids[-1], ids.max()}:
        occurrences = np.flatnonzero(ids == token)
        assert (
            matrix.rank(token, positions) == np.searchsorted(occurrences, positions)
        ).all()
        assert (
            matrix.select(token, np.arange(matrix.count(token))).tolist()
            == occurrences.tolist()
        )
    assert matrix.count(1) == 0


def test_shard_is_compressed_and_corruption_is_detected():
    ids = np.array(token_ids(generate_text(1, 20_000)), np.uint16)
    content = Shard([1], np.array([len(ids)]), WaveletMatrix.of(ids)).to_bytes()
    assert len(content) < 0.75 * ids.nbytes
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(content[:9000] + bytes([content[9000] ^ 1]) + content[9001:])


def test_corpus_round_trips_in_order(spark):
    docs = (
        queries.read_table(spark, data_dir(0.001), "documents")
        .orderBy("doc_id")
        .collect()
    )
    ids = [np.array(token_ids(doc.text), ID_FORMAT) for doc in docs]
    starts = [0, *accumulate(map(len, ids[:-1]))]
    expected = list(
        zip(
            (doc.doc_id for doc in docs),
            starts,
            map(len, ids),
            map(zlib.crc32, ids),
            strict=True,
        )
    )
    assert (
        sorted(map(tuple, queries.write_token_shards(spark, data_dir(0.001)).collect()))
        == expected
    )


def test_edge_case_rows_are_stored_and_searchable(spark, tmp_path):
    rows = [
        (None, "no id"),
        (-5, generate_text(1, 3000)),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "one twice"),
        (50, "one twice"),
    ]
    store = write_shards(spark, tmp_path, rows[::-1], shard_tokens=20)
    stored = store.documents().orderBy("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, ID_FORMAT).tolist()) for row in stored
    ] == [(doc_id, token_ids(text)) for doc_id, text in rows]

    tokens = [
        (doc_id, offset, token)
        for doc_id, text in rows
        for offset, token in enumerate(token_ids(text))
    ]
    query_token = token_ids("one")[0]
    occurrences = [
        (pos, doc_id, offset)
        for pos, (doc_id, offset, token) in enumerate(tokens)
        if token == query_token
    ]
    assert sorted(map(tuple, store.find(query_token).collect())) == occurrences
    assert dict(store.count([query_token, 99_999]).collect()) == {
        query_token: len(occurrences),
        99_999: 0,
    }
    assert dict(store.tokens_between(2, 10**9).collect()) == {
        pos: tokens[pos][2] for pos in range(2, len(tokens))
    }


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    assert write_shards(spark, tmp_path, []).documents().isEmpty()
    with pytest.raises(FileExistsError):
        write_shards(spark, tmp_path, [(1, "late")])
