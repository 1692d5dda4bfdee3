"""SparkSession setup and job execution helpers."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

# Default number of output partitions, such as accepted and rejected rows, that a task writes concurrently.
MAX_OPEN_WRITERS = 3

_tuning_lock = Lock()
_tuning_ref_counts: WeakKeyDictionary[SparkSession, Counter[str]] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it comes from ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("tallydock")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Recording the call site of every column expression takes longer than building it.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # The JVM does not JIT-compile generated methods larger than this.
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        # A load reuses a few hundred generated classes; Spark caches only 100 by default.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Clean up unreferenced checkpoints so they don't accumulate in long-running streams.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where tasks share the driver's disk and JVM memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session config defaults within a ``with`` block, preserving values set by the user.

    Blocks may overlap across threads; each setting is reference-counted and unset when its last block exits.
    """
    with _tuning_lock:
        ref_counts = _tuning_ref_counts.setdefault(spark, Counter())
        managed_keys = [
            key
            for key in settings
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
        ref_counts.update(managed_keys)
    try:
        yield
    finally:
        with _tuning_lock:
            ref_counts.subtract(managed_keys)
            for key in managed_keys:
                if not ref_counts[key]:
                    spark.conf.unset(key)


def concurrent_output_writers(
    spark: SparkSession, max_open_writers: int = MAX_OPEN_WRITERS
) -> AbstractContextManager[None]:
    """Within a ``with`` block, let each task of a partitioned write keep up to ``max_open_writers`` files open.

    By default, a task sorts all of its rows by partition before writing. A task that exceeds the limit
    still falls back to sorting its remaining rows.
    """
    # Add one because Spark falls back to sorting as soon as the writer limit is reached.
    return session_defaults(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(max_open_writers + 1)}
    )


def iter_concurrent_results(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> Iterator[T]:
    """Run independent Spark actions concurrently so that small jobs don't leave executors idle.

    Yields results in submission order as they become available, and raises at the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]:
            yield future.result()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Like :func:`iter_concurrent_results`, but wait for all of the results."""
    return list(iter_concurrent_results(spark, actions))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame inlined in the query plan from a few rows of job metadata, such as table names."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def force_evaluation(df: DataFrame) -> None:
    """Evaluate ``df`` on the executors and discard the result."""
    df.write.format("noop").mode("append").save()
