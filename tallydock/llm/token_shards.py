"""Store a tokenized corpus in compressed wavelet-matrix files that also serve as its search index.

A store is a directory of shard files and a Parquet ``manifest`` that lists them. Each file gets its final
name only once fully written, and the manifest is written last, so an executor failure never exposes
partial output to readers. Positions are global token offsets over all documents in ascending ``doc_id`` order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from tallydock.llm.frames import (
    rows_to_columns,
    map_stream,
    iter_rows,
    materialize,
    select_texts,
)
from tallydock.llm.tokens import ID_FORMAT, TEXT_BATCH_BYTES, SharedEncoder
from tallydock.llm.wavelet import Shard, WaveletMatrix
from tallydock.storage import Folder

SHARD_TOKENS = 1 << 21

_MANIFEST = "manifest"
_POSITION_BATCH_SIZE = 1 << 16


class TokenStore:
    """Reads and writes token shards in the directory ``path``, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder.at(spark, path)

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> TokenStore:
        """Tokenize ``docs``, append ``end_id`` to each, and write the shards. A committed store is never overwritten.

        A shard is closed at the first document boundary at or after ``shard_tokens``, so no document is split.
        Null or empty text is encoded as just ``end_id``. Null ids sort first, and rows with duplicate ids are
        all stored, ordered by text hash. Empty input produces a store with no shards.
        """
        if self.folder.exists(f"{_MANIFEST}/_SUCCESS"):
            raise FileExistsError(f"{self.folder.uri} already holds token shards")
        folder = self.folder
        encoder = SharedEncoder(self.spark, tokenizer_file, end_id)

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            partition_id = TaskContext.get().partitionId()
            token_offset = 0
            documents = (
                document
                for batch in batches
                for document in zip(
                    batch["doc_id"].to_pylist(),
                    encoder.local.encode(batch["text"]),
                    strict=True,
                )
            )
            for shard_index, shard in enumerate(_build_shards(documents, shard_tokens)):
                filename = f"shard-{partition_id:07d}-{shard_index:05d}.wavelet"
                size = folder.write(filename, [shard.to_bytes()])
                yield rows_to_columns(
                    [
                        (
                            partition_id,
                            filename,
                            token_offset,
                            len(shard.tokens),
                            len(shard.doc_ids),
                            size,
                        )
                    ]
                )
                token_offset += len(shard.tokens)

        # The input partition id is only a salt that spreads heavily duplicated rows across partitions.
        sort_cols = ["doc_id", "version", "origin"]
        texts = select_texts(docs).withColumns(
            {"version": xxhash64("text"), "origin": spark_partition_id()}
        )
        sorted_df = (
            texts.repartitionByRange(*sort_cols)
            .sortWithinPartitions(sort_cols)
            .select("doc_id", "text")
        )
        schema = "part int, file string, start long, n_tokens long, n_docs long, n_bytes long"
        shards = materialize(
            map_stream(sorted_df, write_partition, schema, TEXT_BATCH_BYTES)
        )

        totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
        offset = (F.sum("total").over(Window.orderBy("part")) - col("total")).alias(
            "before"
        )
        manifest_df = shards.join(totals.select("part", offset), "part").withColumn(
            "start", expr("start + before")
        )
        manifest_df.drop("part", "before").write.parquet((folder / _MANIFEST).uri)
        return self

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, its ``start`` position, and its token, document and byte counts."""
        return self.spark.read.parquet((self.folder / _MANIFEST).pattern)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""

        def decode_documents(shard: Shard, shard_start: int) -> Iterator[list]:
            token_arrays = np.split(
                shard.tokens.decode().astype(ID_FORMAT, copy=False), shard.starts[1:]
            )
            yield [
                shard.doc_ids,
                shard_start + shard.starts,
                shard.lengths,
                [ids.tobytes() for ids in token_arrays],
            ]

        return self._over_shards(
            decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[start, end)``. Only overlapping shards are read."""

        def read_tokens(shard: Shard, shard_start: int) -> Iterator[list]:
            for positions in _iter_position_batches(
                max(start - shard_start, 0), min(end - shard_start, len(shard.tokens))
            ):
                yield [shard_start + positions, shard.tokens.access(positions)]

        overlaps = (col("start") < end) & (col("start") + col("n_tokens") > start)
        return self._over_shards(read_tokens, "position long, token long", overlaps)

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each given ``token``, using two rank queries per shard and bit plane."""
        unique_ids = sorted(set(tokens))
        counts = self._over_shards(
            lambda shard, _: [[unique_ids, list(map(shard.tokens.count, unique_ids))]],
            "token long, occurrences long",
        )
        return counts.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))

    def find(self, token: int) -> DataFrame:
        """Return the ``position``, ``doc_id`` and in-document ``offset`` of every occurrence of ``token``."""

        def find_occurrences(shard: Shard, shard_start: int) -> Iterator[list]:
            doc_starts = shard.starts
            doc_ids = pa.array(shard.doc_ids, pa.int64())
            for ranks in _iter_position_batches(0, shard.tokens.count(token)):
                positions = shard.tokens.select(token, ranks)
                doc_indices = np.searchsorted(doc_starts, positions, side="right") - 1
                yield [
                    shard_start + positions,
                    doc_ids.take(doc_indices),
                    positions - doc_starts[doc_indices],
                ]

        return self._over_shards(
            find_occurrences, "position long, doc_id long, offset long"
        )

    def _over_shards(
        self,
        shard_fn: Callable[[Shard, int], Iterable[list]],
        schema: str,
        condition: Column | str = "true",
    ) -> DataFrame:
        folder = self.folder

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for filename, shard_start, size in iter_rows(batches):
                yield from shard_fn(
                    Shard.from_bytes(b"".join(folder.read(filename, size=size))),
                    shard_start,
                )

        # Set the partition count explicitly, since AQE would size tasks by the small manifest rather than the shards.
        num_tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        shards = (
            self.manifest()
            .filter(condition)
            .select("file", "start", "n_bytes")
            .repartition(num_tasks, "file")
        )
        return map_stream(shards, process_partition, schema)


def _iter_position_batches(start: int, end: int) -> Iterator[np.ndarray]:
    for batch_start in range(start, end, _POSITION_BATCH_SIZE):
        yield np.arange(batch_start, min(batch_start + _POSITION_BATCH_SIZE, end))


def _build_shards(
    documents: Iterator[tuple[int | None, np.ndarray]], shard_tokens: int
) -> Iterator[Shard]:
    while True:
        doc_ids, token_arrays, num_tokens = [], [], 0
        for doc_id, token_ids in documents:
            doc_ids.append(doc_id)
            token_arrays.append(token_ids)
            num_tokens += len(token_ids)
            if num_tokens >= shard_tokens:
                break
        if not token_arrays:
            return
        yield Shard(
            doc_ids,
            np.array(list(map(len, token_arrays)), np.int64),
            WaveletMatrix.of(np.concatenate(token_arrays)),
        )
