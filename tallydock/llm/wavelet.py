"""A wavelet matrix (Claude, Navarro and Ordonez 2015) over token ids, and the shard file format.

Ids are encoded by frequency rank, so the upper bit planes are mostly zero and compress well.
Each plane holds one bit of every token, in the order produced by stably sorting on the planes above.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np
import zstandard

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS

# The header holds these magic bytes and the counts of tokens, documents, documents with a null id, and
# distinct token ids. One Zstandard frame follows, with the document ids and lengths, the alphabet and
# the planes, all as little-endian 64-bit integers.
_MAGIC = b"TDWAVE01"
_HEADER = "<8s4Q"


class BitPlane:
    """A bit vector supporting rank and select, indexed by one cumulative popcount per 512-bit block."""

    def __init__(self, words: np.ndarray, size: int):
        self.words, self.size = words, size
        self._blocks = words.reshape(-1, _BLOCK_WORDS)
        popcounts = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        self._ones_before = popcounts.cumsum() - popcounts
        self.zeros = size - int(popcounts.sum())

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.packbits(bits, bitorder="little")
        padding = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8 - len(packed)
        return cls(np.pad(packed, (0, padding)).view("<u8"), len(bits))

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            self.words.view(np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (self.words.view(np.uint8)[positions >> 3] >> (positions & 7)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, offset = np.divmod(positions, _BLOCK_BITS)
        mask_widths = (
            (offset[:, None] - 64 * np.arange(_BLOCK_WORDS))
            .clip(0, 64)
            .astype(np.uint64)
        )
        masks = np.where(
            mask_widths == 64,
            ~np.uint64(0),
            (np.uint64(1) << mask_widths) - np.uint64(1),
        )
        return self._ones_before[block] + np.bitwise_count(
            self._blocks[block] & masks
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self._blocks)) - self._ones_before
        )
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        block_bytes = (self._blocks[block] if bit else ~self._blocks[block]).view(
            np.uint8
        )
        remaining = (ranks - block_ranks[block])[:, None]
        row_idx = np.arange(len(ranks))
        cumulative_counts = np.bitwise_count(block_bytes).cumsum(axis=1, dtype=np.int16)
        byte_idx = (cumulative_counts <= remaining).sum(axis=1)
        byte = block_bytes[row_idx, byte_idx][:, None]
        remaining = (
            remaining
            - cumulative_counts[row_idx, byte_idx][:, None]
            + np.bitwise_count(byte)
        )
        bit_idx = (
            np.unpackbits(byte, axis=1, bitorder="little").cumsum(axis=1, dtype=np.int8)
            <= remaining
        ).sum(axis=1)
        return block * _BLOCK_BITS + byte_idx * 8 + bit_idx

    def descend(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map the ``positions`` of tokens with the given ``bits`` to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


@dataclass(frozen=True)
class WaveletMatrix:
    """A non-empty sequence of token ids supporting access, rank and select without a full decode."""

    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, token_ids: np.ndarray) -> WaveletMatrix:
        counts = np.bincount(token_ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code.take(token_ids), []
        for level in reversed(range(_num_levels(len(alphabet)))):
            bits = (codes & (1 << level)) != 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet, planes)

    def __len__(self) -> int:
        return self.planes[0].size

    def decode(self) -> np.ndarray:
        """Decode all token ids by inverting the stable sorts, starting from the last plane."""
        codes = np.zeros(len(self), np.min_scalar_type(len(self.alphabet)))
        for level, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            parent_codes = np.empty_like(codes)
            parent_codes[np.flatnonzero(~bits)] = codes[: plane.zeros]
            parent_codes[np.flatnonzero(bits)] = codes[plane.zeros :] | (1 << level)
            codes = parent_codes
        return self.alphabet.astype(np.uint32).take(codes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at ``positions``."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = 2 * codes + bits
            positions = plane.descend(bits, positions)
        return self.alphabet[codes]

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each of ``positions``."""
        bits = self._bits_of(token)
        if bits is None:
            return np.zeros_like(positions)
        leaf_positions = self._sink(bits, np.append(0, positions))
        return leaf_positions[1:] - leaf_positions[0]

    def count(self, token: int) -> int:
        return int(self.rank(token, np.array([len(self)]))[0])

    def select(self, token: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of ``token`` for the given zero-based ``ranks``, which must be below its count."""
        bits = self._bits_of(token)
        positions = self._sink(bits, np.zeros(1, np.int64)) + ranks
        for bit, plane in zip(reversed(bits), reversed(self.planes), strict=True):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _bits_of(self, token: int) -> list[int] | None:
        code = np.flatnonzero(self.alphabet == token)
        return (
            [int(code[0]) >> level & 1 for level in reversed(range(len(self.planes)))]
            if len(code)
            else None
        )

    def _sink(self, bits: list[int], positions: np.ndarray) -> np.ndarray:
        for bit, plane in zip(bits, self.planes, strict=True):
            positions = plane.descend(bit, positions)
        return positions


@dataclass(frozen=True)
class Shard:
    """Consecutive documents, with null ids first, and their concatenated ``tokens``."""

    doc_ids: list[int | None]
    lengths: np.ndarray
    tokens: WaveletMatrix

    @property
    def starts(self) -> np.ndarray:
        return self.lengths.cumsum() - self.lengths

    def to_bytes(self) -> bytes:
        non_null_ids = np.array(
            [doc_id for doc_id in self.doc_ids if doc_id is not None], np.int64
        )
        counts = (
            len(self.tokens),
            len(self.doc_ids),
            len(self.doc_ids) - len(non_null_ids),
            len(self.tokens.alphabet),
        )
        metadata = np.concatenate(
            [non_null_ids, self.lengths, self.tokens.alphabet]
        ).astype("<i8")
        body = b"".join(
            [
                metadata.tobytes(),
                *(plane.words.tobytes() for plane in self.tokens.planes),
            ]
        )
        frame = zstandard.ZstdCompressor(level=1, write_checksum=True).compress(body)
        return struct.pack(_HEADER, _MAGIC, *counts) + frame

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        if not content.startswith(_MAGIC):
            raise ValueError("not a token shard")
        _, num_tokens, num_docs, num_null_ids, alphabet_size = struct.unpack_from(
            _HEADER, content
        )
        body = np.frombuffer(
            zstandard.decompress(content[struct.calcsize(_HEADER) :]), "<i8"
        )
        non_null_ids, lengths, alphabet, words = np.split(
            body, np.cumsum([num_docs - num_null_ids, num_docs, alphabet_size])
        )
        planes = [
            BitPlane(plane, num_tokens)
            for plane in words.view("<u8").reshape(_num_levels(alphabet_size), -1)
        ]
        return cls(
            [None] * num_null_ids + non_null_ids.tolist(),
            lengths,
            WaveletMatrix(alphabet, planes),
        )


def _num_levels(alphabet_size: int) -> int:
    return max(1, (alphabet_size - 1).bit_length())
