"""Near-duplicate document detection using SimHash (Charikar 2002) and exact Hamming distance search.

Distinct fingerprints are grouped into tiles by population count. Pairs of tiles are compared using
XOR and popcount. A pair is skipped if its population counts differ by more than the radius, since
it cannot contain a match.

This pruning alone is still quadratic, so a large corpus is first hashed into buckets of a few thousand
fingerprints. Any two fingerprints within the radius share a bucket, so no matches are missed.
"""

from __future__ import annotations

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from tallydock.llm.components import find_component_roots
from tallydock.llm.frames import map_batches, materialize, text_or_empty
from tallydock.llm.tiles import Comparison, find_links, assign_tile

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
RADIUS = 4
TILE_ROWS = 1024
TILES_PER_BUCKET = 8

_VOTE_BATCH_SIZE = np.iinfo(np.uint16).max
_ROW_KEY_TYPE = "struct<unnamed: boolean, doc_id: long, version: long>"


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise majority vote of the XXH64 hashes of a UTF-8 text's shingles, as a signed integer.

    Words are split on ASCII whitespace and A-Z is lowercased. Text with fewer than ``shingle_words`` words
    forms one shingle, text with no words hashes to zero, and tied bits resolve to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "little", signed=True
    )


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Documents are linked if their fingerprints differ in at most ``radius`` bits. Null and empty texts
    hash to zero and are linked as usual. Duplicate rows are preserved. Null ids are ignored when taking
    the minimum, so ``component_id`` is null only if every id in the cluster is null.
    """
    members = _assign_clusters(docs, shingle_words, radius, tile_rows)
    component_ids = materialize(
        members.groupBy("root").agg(F.min("identity.doc_id").alias("component_id"))
    )
    return members.join(component_ids, "root").select(
        "identity.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by :func:`cluster_by_simhash`.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the row's values.
    """
    members = _assign_clusters(docs, shingle_words, radius, tile_rows)
    canonical_keys = (
        members.groupBy("root")
        .agg(F.min("identity").alias("identity"))
        .select("identity")
    )
    keyed_df = docs.select(struct("*").alias("row"), _row_key())
    dedup_window = Window.partitionBy("identity").orderBy(
        xxhash64(to_json(col("row").dropFields("text")))
    )
    deduplicated_df = keyed_df.withColumn(
        "repeat", row_number().over(dedup_window)
    ).filter("repeat = 1")
    return deduplicated_df.join(canonical_keys, "identity", "semi").select("row.*")


def plan_buckets(
    num_fingerprints: int, radius: int, bucket_rows: int
) -> tuple[list[int], int]:
    """Return the bit masks and number of buckets per mask that minimise pairwise comparisons.

    If the 64 bits are split into ``radius + k`` blocks, fingerprints within the radius match on at least
    ``k`` blocks. There is one mask per combination of ``k`` blocks. When ``k`` is 0, the only mask is zero.
    """

    def count_buckets(k: int) -> int:
        return max(
            1,
            min(
                math.ceil(num_fingerprints / bucket_rows),
                2 ** (k * (BITS // max(1, radius + k))),
            ),
        )

    best_k = min(range(5), key=lambda k: math.comb(radius + k, k) / count_buckets(k))
    blocks = [
        sum(1 << bit for bit in range(offset, BITS, radius + best_k))
        for offset in range(radius + best_k)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(blocks, best_k)], np.uint64
    )
    return masks.view(np.int64).tolist(), count_buckets(best_k)


def link_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Map each ``fingerprint`` within ``radius`` bits of another to ``root``, its connected component's minimum."""
    nodes = materialize(fingerprints.selectExpr("fingerprint AS node").distinct())
    masks, buckets_per_mask = plan_buckets(
        nodes.count(), radius, tile_rows * TILES_PER_BUCKET
    )
    bucket_ids = [
        pmod(xxhash64(col("node").bitwiseAND(mask)), lit(buckets_per_mask))
        + mask_index * buckets_per_mask
        for mask_index, mask in enumerate(masks)
    ]
    bucketed_df = nodes.select(
        "node",
        bit_count("node").alias("ones"),
        explode(array(*bucket_ids)).alias("bucket"),
    )

    def count_tiles_up_to(delta: int) -> Column:
        popcount_window = (
            Window.partitionBy("bucket")
            .orderBy("ones")
            .rangeBetween(Window.unboundedPreceding, delta)
        )
        return coalesce(F.sum("tiles").over(popcount_window), lit(0))

    tile_counts = bucketed_df.groupBy("bucket", "ones").agg(
        ceil(count("*") / tile_rows).alias("tiles")
    )
    layout = tile_counts.withColumns(
        {
            "first_tile": count_tiles_up_to(-1),
            "first_partner": count_tiles_up_to(-radius - 1),
            "last_partner": count_tiles_up_to(radius) - 1,
        }
    )
    tiled_df = bucketed_df.join(materialize(layout), ["bucket", "ones"]).withColumns(
        {
            "tile": col("first_tile") + assign_tile(col("tiles")),
            "member": struct("node"),
        }
    )

    def make_hamming_comparison(members: pa.StructArray) -> Comparison:
        bits = members.field("node").to_numpy().view(np.uint64)
        return (
            lambda _, left, right: np.bitwise_count(bits[left, None] ^ bits[right])
            <= radius
        )

    return find_component_roots(find_links(tiled_df, make_hamming_comparison)).toDF(
        "fingerprint", "root"
    )


def _row_key() -> Column:
    """Build a key that distinguishes documents with null or duplicate ids and sorts by id, nulls last."""
    doc_id = col("doc_id").cast("long")
    fields = (
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64(text_or_empty()).alias("version"),
    )
    # Match the materialized type exactly so that joins on this key avoid a cast and an extra shuffle.
    return struct(*fields).cast(_ROW_KEY_TYPE).alias("identity")


def _assign_clusters(
    docs: DataFrame, shingle_words: int, radius: int, tile_rows: int
) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and ``root`` (the fingerprint that identifies its cluster)."""

    def compute_fingerprints(batch: pa.RecordBatch) -> list:
        return [
            batch["identity"],
            [
                compute_simhash(text, shingle_words)
                for text in batch["text"].to_pylist()
            ],
        ]

    texts = docs.select(_row_key(), text_or_empty().cast("binary").alias("text"))
    members = materialize(
        map_batches(
            texts, compute_fingerprints, f"identity {_ROW_KEY_TYPE}, fingerprint long"
        )
    )
    linked_df = members.join(
        link_fingerprints(members, radius, tile_rows), "fingerprint", "left"
    )
    return linked_df.withColumn("root", coalesce("root", "fingerprint"))
