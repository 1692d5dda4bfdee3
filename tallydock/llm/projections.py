"""Euclidean hashing by quantised Gaussian projections (Datar, Immorlica, Indyk and Mirrokni 2004)."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from tallydock.operators.scaling import LookupTable, max_row_per_key


def is_valid_embedding() -> Column:
    """Whether ``embedding`` has a direction: it is not null, empty or zero, and every component is finite."""
    finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    return expr(f"coalesce({finite} AND exists(embedding, x -> x != 0), false)")


def vector_type(embeddings: DataFrame) -> str:
    """The type in which to move ``embedding`` around: single precision only if that loses nothing."""
    return (
        "array<float>"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )


def split_skewed_keys(
    rows: DataFrame, key: Column, limit: int
) -> tuple[DataFrame, DataFrame]:
    """The rows that may share their ``key`` with ``limit`` or more others, and the rest. Only keys are shuffled."""
    keyed = rows.withColumn("crowd", xxhash64(key))
    crowds = LookupTable(
        keyed.groupBy("crowd").count().filter(col("count") > limit).select("crowd"),
        ["crowd"],
    )
    crowded, others = crowds.sift(keyed)
    return crowded.drop("crowd"), others.drop("crowd")


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """The greatest row of each ``vec_id``, null included. A vector whose id is unique stays where it is."""
    repeated, unique = split_skewed_keys(vectors, col("vec_id"), 1)
    return unique.unionByName(max_row_per_key(repeated, ["vec_id"], []))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more vectors of the same length as the rows of a matrix of doubles."""
    whole = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return whole.flatten().to_numpy().astype(np.float64).reshape(len(whole), -1)


def collision_chance(distance: float, width: float) -> float:
    """How likely two points at this distance fall into the same slot of one projection."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -(ratio**2) / 2
    )


def quantize(values: np.ndarray) -> np.ndarray:
    """Round to multiples of 2**-20. Sums of products of such small numbers are exact in any order."""
    return np.round(values * 2.0**20) / 2.0**20


class PStableLSH:
    """``tables`` hash tables, each keyed by the slots of a vector on ``depth`` random lines."""

    def __init__(
        self, dimensions: int, tables: int, depth: int, width: float, seed: int
    ):
        random = np.random.RandomState(seed)
        self.tables = tables
        self.depth = depth
        self.width = width
        self._lines = quantize(random.standard_normal((dimensions, tables * depth)))
        self._shifts = random.uniform(size=(tables, depth))
        self._table_keys = random.randint(-(2**63), 2**63, tables, np.int64)
        # A key is linear in the slots, so a move to the next slot adds that line's step to it.
        self.steps = random.randint(-(2**63), 2**63, (tables, depth), np.int64)

    def positions(self, vectors: np.ndarray) -> np.ndarray:
        """By vector, table and line, the projection in units of one slot."""
        projected = (vectors @ self._lines).reshape(
            len(vectors), self.tables, self.depth
        )
        return np.nan_to_num(projected / self.width + self._shifts).clip(
            -(2.0**62), 2.0**62
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """By vector and table, the 64-bit key of its bucket."""
        return (np.floor(self.positions(vectors)).astype(np.int64) * self.steps).sum(
            axis=2
        ) + self._table_keys
