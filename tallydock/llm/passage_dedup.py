"""Deduplicate passages across documents using MinHash LSH on paragraphs.

Exact duplicate paragraphs are collapsed first. The distinct paragraphs are banded, candidate pairs are
verified by the exact Jaccard similarity of their shingles, and connected components form the clusters.
Each cluster is kept in the document with the smallest id and marked as a duplicate everywhere else.

Paragraph-level matching misses a passage copied into the middle of an otherwise unique paragraph. To detect
these, each run of words is also represented by its MinHash window, and identical windows form clusters.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)

from tallydock.llm.components import find_component_roots
from tallydock.llm.frames import (
    rows_to_columns,
    map_batches,
    iter_rows,
    materialize,
    text_or_empty,
)
from tallydock.llm.minhash import LSHBanding, HashedWords, jaccard
from tallydock.llm.tiles import Comparison, find_links, list_offsets, assign_tile

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Composite key that distinguishes rows with the same id but different text.
_ROW_KEY = ["doc_id", "version"]
_ROW_KEY_SCHEMA = "doc_id long, version int"
_TEXT_BATCH_BYTES = 1 << 20
# When sizing tiles, a paragraph counts as one extra row per this many words.
_WORDS_PER_PLACE = 512


@dataclass(frozen=True)
class PassageRules:
    """Settings for duplicate passage detection.

    Paragraphs match when the Jaccard similarity of their ``shingle_words``-word shingles reaches ``similarity``;
    a pair exactly at that threshold is found with probability ``recall``. A verbatim passage of ``passage_words``
    words is always found at any position, though up to ``passage_words - min_words`` words may remain at either
    end. Overlapping or adjacent duplicate spans are merged, and no span shorter than ``min_words`` is removed.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    recall: float = 0.998
    passage_words: int = 50
    min_words: int = 40
    tile_rows: int = 128

    def __post_init__(self) -> None:
        if not 0 < self.min_words <= self.passage_words or self.shingle_words < 1:
            raise ValueError(
                "word counts must be positive, and min_words at most passage_words"
            )


DEFAULT_RULES = PassageRules()


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = DEFAULT_RULES
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``removed_words`` count and ``removed`` spans.

    A span has a ``start`` and an exclusive ``end``, in code points of the original text. Text duplicated only
    within one document, or between rows with the same id, is kept. Rows with null or empty text or a null id
    are returned unchanged and are excluded from matching.
    """
    paragraphs = cluster_paragraphs(docs, rules).filter("doc_id > kept_in")
    duplicates = paragraphs.select(*_ROW_KEY, "start", "end").unionByName(
        _find_repeated_windows(docs, rules)
    )
    spans_by_doc = materialize(
        duplicates.groupBy(_ROW_KEY).agg(
            collect_set(struct("start", "end")).alias("marks")
        )
    )

    def remove_spans(batch: pa.RecordBatch) -> list:
        return rows_to_columns(
            (doc_id, *_remove_marked_spans(text, spans or [], rules.min_words))
            for doc_id, text, spans in iter_rows([batch])
        )

    marked_docs = (
        _with_version(docs)
        .join(spans_by_doc, _ROW_KEY, "left")
        .select("doc_id", "text", "marks")
    )
    schema = "doc_id long, text string, removed_words long, removed array<struct<start: long, end: long>>"
    return map_batches(marked_docs, remove_spans, schema)


def cluster_paragraphs(
    docs: DataFrame, rules: PassageRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``doc_id``, ``start`` and ``end`` word offsets and cluster of each exact or near-duplicate paragraph.

    ``cluster_id`` is arbitrary, ``kept_in`` is the cluster's smallest document id, and ``version`` is a hash
    of the document's text.
    """
    banding = LSHBanding.tuned(rules.similarity, rules.recall)
    band_cols = [f"band_{band}" for band in range(banding.bands)]
    digest_cols = ["digest_high", "digest_low"]

    def hash_paragraphs(batch: pa.RecordBatch) -> list:
        words = HashedWords(batch["text"].to_pylist())
        starts = words.paragraph_bounds[:-1]
        ends = words.paragraph_bounds[1:]
        if not len(starts):
            return []
        row_idx, word_offsets = words.locate(starts)
        band_keys = banding.keys(*words.shingles(starts, ends, rules.shingle_words))
        locations = [
            *batch.select(_ROW_KEY).take(row_idx).columns,
            word_offsets,
            word_offsets + ends - starts,
        ]
        return [*locations, *words.digests(starts, ends), *band_keys]

    schema = ", ".join(
        [
            _ROW_KEY_SCHEMA,
            *(f"{name} long" for name in ["start", "end", *digest_cols, *band_cols]),
        ]
    )
    paragraphs = materialize(
        map_batches(
            _select_keyed_texts(docs), hash_paragraphs, schema, _TEXT_BATCH_BYTES
        )
    )
    # first() picks an arbitrary row, but all values come from that same row.
    representative_cols = [
        first(name).alias(name) for name in [*_ROW_KEY, "start", "end", *band_cols]
    ]
    deduplicated = paragraphs.groupBy(digest_cols).agg(
        F.min("doc_id").alias("kept_in"),
        count("*").alias("copies"),
        *representative_cols,
    )
    nodes = materialize(deduplicated.withColumn("node", monotonically_increasing_id()))

    roots = _link_similar_paragraphs(docs, nodes, band_cols, rules)
    clustered = materialize(
        nodes.join(roots, "node", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .selectExpr(*digest_cols, "kept_in", "coalesce(root, node) AS cluster_id")
    )
    canonical_docs = materialize(
        clustered.groupBy("cluster_id").agg(F.min("kept_in").alias("kept_in"))
    )
    clusters = clustered.drop("kept_in").join(canonical_docs, "cluster_id")
    return paragraphs.join(clusters, digest_cols).select(
        *_ROW_KEY, "start", "end", "cluster_id", "kept_in"
    )


def _with_version(docs: DataFrame) -> DataFrame:
    columns = (
        col("doc_id").cast("long"),
        F.hash(text_or_empty()),
        col("text").cast("string"),
    )
    return docs.select(*columns).toDF(*_ROW_KEY, "text")


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    valid_docs = _with_version(docs).filter("doc_id IS NOT NULL AND text IS NOT NULL")
    return valid_docs.withColumn("text", col("text").cast("binary"))


def _link_similar_paragraphs(
    docs: DataFrame, nodes: DataFrame, band_cols: list[str], rules: PassageRules
) -> DataFrame:
    """Return the connected component ``root`` of each distinct paragraph (``node``) that has a near duplicate.

    The first pass compares paragraphs within each tile of a bucket. That is enough to connect a large group of
    near duplicates, since each band tiles it differently. The second pass compares the tiles of oversized buckets
    with each other, skipping pairs within the bucket's largest component, where more edges would be redundant.
    """
    entries = nodes.select(
        "node",
        expr(f"1 + (end - start) DIV {_WORDS_PER_PLACE} AS places"),
        explode(array(*band_cols)).alias("bucket"),
    )
    bucket_sizes = entries.groupBy("bucket").agg(
        F.sum("places").alias("all_places"), F.max("places").alias("most")
    )
    collision_buckets = materialize(
        bucket_sizes.filter("all_places > most").drop("most")
    )
    candidates = materialize(entries.join(collision_buckets, "bucket"))
    shingles = _fetch_shingle_sets(
        docs, nodes.join(candidates, "node", "semi"), rules.shingle_words
    )

    def find_verified_edges(tiled: DataFrame) -> DataFrame:
        members = tiled.join(shingles, "node").withColumn(
            "member", struct("node", "shingles")
        )
        return find_links(
            members,
            lambda flat_members: _make_jaccard_comparison(
                flat_members, rules.similarity
            ),
        ).select("node", "root")

    tile = assign_tile(ceil(col("all_places") / rules.tile_rows))
    self_paired = candidates.withColumns(
        {"tile": tile, "first_partner": tile, "last_partner": tile}
    )
    roots = find_component_roots(find_verified_edges(self_paired))

    skewed = candidates.filter(col("all_places") > rules.tile_rows).join(
        roots, "node", "left"
    )
    skewed = skewed.withColumn("root", coalesce("root", "node"))
    component_sizes = skewed.groupBy("bucket", "root").agg(
        F.sum("places").alias("places")
    )
    layout = component_sizes.groupBy("bucket").agg(
        max_by("root", "places").alias("main"),
        ceil(F.max("places") / rules.tile_rows).alias("main_tiles"),
        ceil((F.sum("places") - F.max("places")) / rules.tile_rows).alias(
            "other_tiles"
        ),
    )
    unresolved_buckets = materialize(layout.filter("other_tiles > 0"))
    if unresolved_buckets.isEmpty():
        return roots
    in_main = col("root") == col("main")
    other_tiles = col("other_tiles")
    tiled = skewed.join(unresolved_buckets, "bucket").withColumns(
        {
            "tile": when(
                in_main, other_tiles + assign_tile(col("main_tiles"))
            ).otherwise(assign_tile(other_tiles)),
            "first_partner": lit(0).cast("long"),
            "last_partner": when(in_main, other_tiles).otherwise(
                other_tiles + col("main_tiles")
            )
            - 1,
        }
    )
    return find_component_roots(roots.unionByName(find_verified_edges(tiled)))


def _fetch_shingle_sets(
    docs: DataFrame, paragraphs: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the distinct ``shingles`` of each paragraph ``node`` from its source document."""
    spans_by_doc = paragraphs.groupBy(_ROW_KEY).agg(
        collect_list(struct("node", "start", "end")).alias("wanted")
    )

    def compute_shingles(batch: pa.RecordBatch) -> list:
        words = HashedWords(batch["text"].to_pylist())
        spans = batch["wanted"].flatten()
        doc_offsets = np.repeat(
            words.text_bounds[:-1], np.diff(list_offsets(batch["wanted"]))
        )
        starts, ends = (
            doc_offsets + spans.field(name).to_numpy() for name in ("start", "end")
        )
        hashes, counts = words.shingles(starts, ends, shingle_words)
        return [
            spans.field("node"),
            list(map(np.unique, np.split(hashes.view(np.int64), counts.cumsum()[:-1]))),
        ]

    texts = _select_keyed_texts(docs).join(spans_by_doc, _ROW_KEY)
    shingle_sets = map_batches(
        texts, compute_shingles, "node long, shingles array<long>", _TEXT_BATCH_BYTES
    )
    return materialize(shingle_sets.dropDuplicates(["node"]))


def _make_jaccard_comparison(members: pa.StructArray, threshold: float) -> Comparison:
    shingle_sets = members.field("shingles")
    shingles = shingle_sets.flatten().to_numpy()
    offsets = list_offsets(shingle_sets)
    sizes = np.diff(offsets)

    def compare(_: int, left: slice, right: slice) -> np.ndarray:
        start, end = left.start, right.stop
        relative_slices = slice(0, left.stop - start), slice(
            right.start - start, end - start
        )
        return (
            jaccard(
                shingles[offsets[start] : offsets[end]],
                sizes[start:end],
                *relative_slices,
            )
            >= threshold
        )

    return compare


def _find_repeated_windows(docs: DataFrame, rules: PassageRules) -> DataFrame:
    """Return the ``start`` and ``end`` word offsets of anchored windows also found in a document with a smaller id."""

    def hash_windows(batch: pa.RecordBatch) -> list:
        words = HashedWords(batch["text"].to_pylist())
        positions, *digest = words.anchored_windows(
            rules.min_words, rules.passage_words
        )
        row_idx, word_offsets = words.locate(positions)
        return [*batch.select(_ROW_KEY).take(row_idx).columns, word_offsets, *digest]

    # Windows are cheaper to compute twice than to materialize.
    schema = f"{_ROW_KEY_SCHEMA}, start long, digest long, check int"
    windows = map_batches(
        _select_keyed_texts(docs), hash_windows, schema, _TEXT_BATCH_BYTES
    )
    doc_id_ranges = windows.groupBy("digest", "check").agg(
        F.min("doc_id").alias("kept_in"), F.max("doc_id").alias("last")
    )
    shared_digests = materialize(doc_id_ranges.filter("last > kept_in").drop("last"))
    duplicates = windows.join(shared_digests, ["digest", "check"]).filter(
        "doc_id > kept_in"
    )
    return duplicates.select(
        *_ROW_KEY, "start", (col("start") + rules.min_words).alias("end")
    )


def _remove_marked_spans(
    text: str | None, marked_spans: list[dict], min_words: int
) -> tuple[str | None, int, list[tuple[int, int]]]:
    """Merge the marked word spans and remove those of at least ``min_words`` words.

    Returns the remaining text, the number of words removed, and the removed spans in code points.
    """
    merged_spans: list[list[int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in marked_spans):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1][1] = max(merged_spans[-1][1], end)
        else:
            merged_spans.append([start, end])
    merged_spans = [
        [start, end] for start, end in merged_spans if end - start >= min_words
    ]
    if not merged_spans:
        return text, 0, []
    word_bounds = [word.span() for word in _WORD_PATTERN.finditer(text)]
    removed_spans = [
        (word_bounds[start][0], word_bounds[end - 1][1]) for start, end in merged_spans
    ]
    retained_spans = zip(
        [0, *(end for _, end in removed_spans)],
        [*(start for start, _ in removed_spans), len(text)],
        strict=True,
    )
    return (
        "".join(text[start:end] for start, end in retained_spans),
        sum(end - start for start, end in merged_spans),
        removed_spans,
    )
