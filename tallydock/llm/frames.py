"""Helpers for materializing intermediate tables and mapping Python functions over DataFrames in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallydock.session import session_defaults
from tallydock.storage import Folder
from tallydock.workspace import scratch_folder

BATCH_BYTES = 4 << 20

# Arrow batches default to 64 MB, and both the JVM and the Python worker hold multiple copies of each.
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Upstream shuffle files are no longer needed once a table has been written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, so that the data survives executor loss.

    Unlike a checkpoint, the table is compressed and supports column pruning on downstream reads.
    """
    spark = df.sparkSession
    folder = Folder.at(spark, scratch_folder(spark, "table"))
    with session_defaults(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(folder.uri)
    return spark.read.schema(df.schema).parquet(folder.pattern)


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null text becomes an empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches until each fits in ``max_bytes`` or has a single row. Empty batches are dropped."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            midpoint = batch.num_rows // 2
            yield from split_batches(
                [batch.slice(0, midpoint), batch.slice(midpoint)], max_bytes
            )
        elif batch.num_rows:
            yield batch


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def rows_to_columns(rows: Iterable[tuple]) -> list[tuple]:
    return list(zip(*rows, strict=True))


def map_stream(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream each partition in small batches through ``func``, which yields lists of columns matching ``schema``.

    Sets the session's Arrow batch byte limit if it isn't already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        conf.set(_ARROW_BATCH_BYTES_SETTING, str(7 << 20))
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(split_batches(batches, max_bytes)):
            if columns:
                yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused across tasks, so release memory that the executor needs.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like :func:`map_stream`, but ``func`` maps a single batch to a single list of columns."""
    return map_stream(df, lambda batches: map(func, batches), schema, max_bytes)
