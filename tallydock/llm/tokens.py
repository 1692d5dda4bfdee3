"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallydock.llm.tiles import list_offsets

# The dtype that operators use to serialize token ids in binary columns.
ID_FORMAT = np.dtype("<u4")

# Larger batches contain more duplicate words, which makes them cheaper to encode.
TEXT_BATCH_BYTES = 8 << 20

# Word cache size limit, and Python's per-entry overhead on top of the word and its token ids.
_MEMORY_BYTES = 96 << 20
_BYTES_PER_WORD = 130
_WORD_BATCH_SIZE = 512
_PUNCTUATION = '.,;:!?")#$%&*'
_PROBE_TEXT = (
    " It's 12  o'clock,\tisn't IT?!\r\nÉté\x0bà\x0cl'eau \u0301x - A b" + _PUNCTUATION
)


def _word_by_word(
    texts: pa.StringArray, encode: Callable[[pa.StringArray], pa.BinaryArray]
) -> pa.BinaryArray:
    """Encode each distinct word once with ``encode``, then concatenate the results for each text."""
    words = pc.ascii_split_whitespace(texts)
    indexed = words.flatten().dictionary_encode()
    encoded_words = pa.ListArray.from_arrays(
        list_offsets(words), encode(indexed.dictionary).take(indexed.indices)
    )
    return pc.binary_join(encoded_words, b"")


def _normalize_words(words: pa.StringArray) -> pa.StringArray:
    """Lowercase ASCII alphabetic words and split off trailing punctuation, leaving fewer distinct words to encode."""
    stripped = pc.ascii_rtrim(words, _PUNCTUATION)
    has_trailing_punct = pc.not_equal(stripped, words)
    words = pc.if_else(pc.ascii_is_alpha(stripped), pc.ascii_lower(words), words)
    separated = pc.replace_substring_regex(
        words.filter(has_trailing_punct), f"([A-Za-z])([{_PUNCTUATION}]+)$", r"\1 \2"
    )
    return pc.replace_with_mask(words, has_trailing_punct, separated)


class Encoder:
    """Encodes full texts without special tokens and appends ``end_id`` to each.

    If the tokenizer ignores case, discards whitespace and splits words from punctuation, each distinct word
    is encoded once and cached. This produces the same ids several times faster.
    """

    def __init__(self, definition: str, end_id: int):
        self.end_id = end_id
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.dtype = np.dtype(
            "<u2"
            if max(self._tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16
            else "<u4"
        )
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        probe = " ".join(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        self._by_word = self._encode_by_word(pa.array([probe]))[
            0
        ].tolist() == self._ids(probe)

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Return the token ids for each text. ``texts`` must not contain nulls."""
        if self._by_word:
            token_arrays = self._encode_by_word(texts)
        else:
            token_arrays = [
                np.array(self._ids(text), self.dtype) for text in texts.to_pylist()
            ]
        end_token = np.array([self.end_id], self.dtype)
        return [np.concatenate([ids, end_token]) for ids in token_arrays]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_by_word(self, texts: pa.StringArray) -> list[np.ndarray]:
        encoded = _word_by_word(
            texts, lambda words: _word_by_word(_normalize_words(words), self._look_up)
        )
        return [np.frombuffer(ids, self.dtype) for ids in encoded.to_pylist()]

    def _look_up(self, distinct_words: pa.StringArray) -> pa.BinaryArray:
        words = distinct_words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self._known.get, words)), pa.binary())
        cache_misses = words[ids.is_null().to_numpy(zero_copy_only=False)].tolist()
        self._learn(cache_misses)
        ids = pc.replace_with_mask(
            ids,
            ids.is_null(),
            pa.array(list(map(self._known.get, cache_misses)), pa.binary()),
        )
        # Evict the newest entries first, since words seen early tend to be the most frequent.
        while self._known_bytes > _MEMORY_BYTES:
            self._known_bytes -= _BYTES_PER_WORD + sum(map(len, self._known.popitem()))
        return ids

    def _learn(self, words: list[bytes]) -> None:
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            decoded_words = list(map(bytes.decode, batch))
            encoding = self._tokenizer.encode(
                decoded_words, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, self.dtype).tobytes()
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * self.dtype.itemsize
            )
            self._known.update(
                zip(
                    batch,
                    (ids[begin:end] for begin, end in pairwise(offsets.tolist())),
                    strict=True,
                )
            )
            self._known_bytes += (
                _BYTES_PER_WORD * len(batch) + sum(map(len, batch)) + len(ids)
            )


class SharedEncoder:
    """Reads a tokenizer file once and broadcasts it. Each Python worker caches its own :class:`Encoder`."""

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.dtype = Encoder(definition, end_id).dtype
        self._shared: Broadcast = spark.sparkContext.broadcast(
            {"definition": definition, "end_id": end_id}
        )

    @property
    def local(self) -> Encoder:
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"], state["end_id"])
        return state["encoder"]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to tokenizer file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
