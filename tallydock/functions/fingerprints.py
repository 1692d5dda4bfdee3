"""Row fingerprints for comparing rows without shuffling their full contents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, sha2, struct, to_json, unhex

from tallydock.functions.names import quoted


def row_hashes(columns: Sequence[str]) -> tuple[Column, Column]:
    """Return two differently seeded 64-bit row hashes, cheap enough to compute on every scan.

    ``xxhash64`` skips nulls, so ``(null, 'a')`` and ``('a', null)`` would collide without the null flags.
    """
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in map(quoted, columns))
    return expr(f"xxhash64(1, {hash_args})"), expr(f"xxhash64(2, {hash_args})")


def row_digest(columns: Sequence[str]) -> Column:
    """Return the 32-byte SHA-256 digest of a row. Use this where a hash collision would cause data loss."""
    return unhex(sha2(to_json(struct(*map(quoted, columns))), 256))
