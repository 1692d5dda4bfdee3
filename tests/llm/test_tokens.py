"""Tests that word-by-word encoding produces the same token IDs as the reference tokenizer."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydock.llm import tokens
from tallydock.llm.queries import END_ID, TOKENIZER
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, token_ids

CHARACTERS = st.sampled_from(" \n\t'sSJ.,!Σ\u0301\u00a0") | st.characters(codec="utf-8")


def load_encoder(name):
    return tokens.Encoder(
        Path(tokens.tokenizer_path(name)).read_text(encoding="utf-8"), END_ID
    )


def encode_texts(encoder, texts):
    return [ids.tolist() for ids in encoder.encode(pa.array(["skipped", *texts])[1:])]


@pytest.fixture(scope="module")
def encoder():
    return load_encoder(TOKENIZER)


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_matches_tokenizer_on_edge_case_texts(name):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert encode_texts(load_encoder(name), texts) == [
        token_ids(text, name) for text in texts
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text(CHARACTERS), min_size=1, max_size=4))
def test_matches_tokenizer_on_arbitrary_text(encoder, texts):
    assert encode_texts(encoder, texts) == list(map(token_ids, texts))


def test_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 40_000)
    for seed in range(4):
        assert encode_texts(encoder, [generate_text(seed, 2000)]) == [
            token_ids(generate_text(seed, 2000))
        ]
