"""Skew-resistant joins, rankings and aggregations that stay balanced when one key holds a third of all rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallydock.functions.names import quoted
from tallydock.workspace import materialize

# Session setting: maximum estimated size at which a lookup table is broadcast.
BROADCAST_LIMIT_SETTING = "spark.tallydock.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20
# Session setting: target number of rows per task in high-cardinality aggregations.
TASK_ROWS_SETTING = "spark.tallydock.aggregateRowsPerTask"
DEFAULT_TASK_ROWS = 500_000

# A key with more than 1 / NUM_SALTS of all rows is hot, and is split into salt buckets of that size.
NUM_SALTS = 1024
# Number of hash buckets for counting keys. Bounds the data collected to the driver to detect hot keys.
KEY_SLOTS = 1 << 16

_SALT_COLUMN = "_salt"
# Bloom filter sizing: bits set per key within one 64-bit word, and maximum bytes per word once broadcast.
_BITS_PER_KEY = 3
_BYTES_PER_WORD = 64


def ensure_parallelism(rows: DataFrame, *partition_cols: str | Column) -> DataFrame:
    """Repartition a scan across all cores if it has fewer partitions than cores; otherwise return it unchanged."""
    return (
        rows.repartition(_default_parallelism(rows), *partition_cols)
        if _has_few_partitions(rows)
        else rows
    )


def is_clustered_by(scan: DataFrame, key: str) -> bool:
    """Return whether a scan has enough parallelism and is already clustered by ``key``.

    If so, a write partitioned by key produces few files without a shuffle. Only the key column is read.
    """
    if _has_few_partitions(scan):
        return False
    task_key_pairs = scan.select(spark_partition_id().alias("task"), key).distinct()
    num_files, num_tasks, num_keys = task_key_pairs.agg(
        F.count("*"), *map(approx_count_distinct, task_key_pairs.columns)
    ).collect()[0]
    return num_tasks >= _default_parallelism(scan) / 2 and num_files <= 2 * (
        num_tasks + num_keys
    )


def _default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _has_few_partitions(scan: DataFrame) -> bool:
    return scan.rdd.getNumPartitions() < _default_parallelism(scan)


def _salt() -> Column:
    """Salt by partition ID. Unlike a row hash it spreads identical rows, and unlike ``rand`` it is stable on retry."""
    return spark_partition_id() % NUM_SALTS


class LookupTable:
    """A table with at most one row per join key, for joining to large, possibly skewed DataFrames.

    The table is materialized once and broadcast if its estimated size allows. Otherwise it uses a
    shuffle join with hot keys salted; only their lookup rows are replicated. ``known_small`` skips
    the size check, for rows bounded by a DataFrame that already passed :func:`fits_broadcast`.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], known_small: bool = False):
        self.keys = list(keys)
        self.rows = rows if known_small else materialize(rows)
        self.is_small = known_small or fits_broadcast(self.rows)

    def attach(
        self, facts: DataFrame, how: str = "left", tasks: int | None = None
    ) -> DataFrame:
        """Join ``facts`` to the table on its keys: ``left``, ``inner``, ``semi`` or ``anti``.

        For a shuffle join, ``tasks`` sets the number of partitions and defaults to the session setting.
        """
        if self.is_small:
            return facts.join(broadcast(self.rows), self.keys, how)
        num_salts = salt_bucket_count(facts, self._key_hash())
        salted = facts.withColumn(_SALT_COLUMN, spark_partition_id() % num_salts)
        if tasks is not None:
            salted = salted.repartition(tasks, *self.keys, _SALT_COLUMN)
        replicas = self.rows.withColumn(
            _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
        )
        return salted.join(
            replicas.hint("merge"), [*self.keys, _SALT_COLUMN], how
        ).drop(_SALT_COLUMN)

    def sift(self, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``facts`` into possible matches and definite non-matches, without a shuffle.

        The split is exact for a small table. A large table uses a Bloom filter sized to the broadcast
        limit: at the default limit, the false positive rate is about 5% for ten million keys.
        """
        if self.is_small:
            return self.attach(facts, "semi"), self.attach(facts, "anti")
        words, word_index, bitmask = self._bloom_filter
        probed = facts.join(broadcast(words), word_index == col("_word"), "left")
        may_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        return probed.filter(may_match).drop(*words.columns), probed.filter(
            ~may_match
        ).drop(*words.columns)

    def matching(self, facts: DataFrame) -> DataFrame:
        """Semi-join ``facts`` to the table. Only the possible matches from :meth:`sift` are shuffled."""
        candidates, _ = self.sift(facts)
        return candidates if self.is_small else self.attach(candidates, "semi")

    def _key_hash(self) -> Column:
        return xxhash64(*(col(key).cast("string") for key in self.keys))

    @cached_property
    def _bloom_filter(self) -> tuple[DataFrame, Column, Column]:
        """The Bloom filter's non-zero words, plus expressions for a key's word index and bitmask."""
        key_hash = self._key_hash()
        num_words = max(1, _broadcast_limit(self.rows) // _BYTES_PER_WORD)
        word_index = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
        bit_positions = (
            shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        masks = (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in bit_positions
        )
        bitmask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
        return (
            materialize(
                self.rows.groupBy(word_index.alias("_word")).agg(
                    bit_or(bitmask).alias("_bits")
                )
            ),
            word_index,
            bitmask,
        )


def salt_bucket_count(rows: DataFrame, key_hash: Column) -> Column:
    """Return an expression for the number of salt buckets a key needs: 1 unless the key is hot.

    One pass over the keys gives exact counts per hash bucket. Fewer than ``NUM_SALTS`` extra salts are assigned
    in total, so a table replicated once per salt grows by at most about ``NUM_SALTS / KEY_SLOTS``.
    """
    bucket, counts = _count_rows_per_bucket(rows, key_hash)
    rows_per_salt = max(1, sum(counts.values()) / NUM_SALTS)
    hot_bucket_salts = {
        bucket_id: math.ceil(count / rows_per_salt)
        for bucket_id, count in counts.items()
        if count > rows_per_salt
    }
    if not hot_bucket_salts:
        return lit(1)
    salt_counts = expr(
        f"map({', '.join(f'{bucket_id}, {num_salts}' for bucket_id, num_salts in hot_bucket_salts.items())})"
    )
    return when(bucket.isin(*hot_bucket_salts), salt_counts[bucket]).otherwise(1)


def _count_rows_per_bucket(
    rows: DataFrame, key_hash: Column
) -> tuple[Column, dict[int, int]]:
    """Return the hash bucket expression and the row count of each non-empty bucket."""
    bucket = pmod(key_hash, lit(KEY_SLOTS)).cast("int")
    bucket_ids, counts = (
        rows.groupBy(bucket.alias("slot")).count().toArrow().to_pydict().values()
    )
    return bucket, dict(zip(bucket_ids, counts, strict=True))


def aggregate_high_cardinality(
    rows: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``aggregate(rows)`` over high-cardinality ``keys``. Each key must be aggregated independently.

    Spark runs a partial aggregation before the shuffle, so with nearly unique keys a task buffers its entire
    input. To avoid that, rows are first repartitioned by key, with the partition count based on the row count.
    Only hot keys are aggregated map-side, since they would skew a partition and do benefit from it.
    """
    rows_per_task = int(
        rows.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))
    )
    bucket, counts = _count_rows_per_bucket(rows, xxhash64(*keys))
    total_rows = sum(counts.values())
    if total_rows <= rows_per_task:
        return aggregate(rows)
    num_partitions = max(
        _default_parallelism(rows), math.ceil(total_rows / rows_per_task)
    )
    hot_buckets = [
        bucket_id
        for bucket_id, count in counts.items()
        if count > max(rows_per_task, total_rows / NUM_SALTS)
    ]
    unskewed_result = aggregate(
        rows.filter(~bucket.isin(hot_buckets)).repartition(num_partitions, *keys)
    )
    return (
        unskewed_result.unionByName(aggregate(rows.filter(bucket.isin(hot_buckets))))
        if hot_buckets
        else unskewed_result
    )


def _broadcast_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan ``rows`` and return whether a conservative estimate of their hash table size fits the broadcast limit."""
    size_exprs = [f"{32 + 16 * len(rows.columns)}L"]
    for name, sql_type in rows.dtypes:
        if sql_type in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif sql_type.startswith(("array", "map", "struct")):
            size_exprs.append(
                f"coalesce(4L * octet_length(to_json({quoted(name)})), 0)"
            )
    return rows.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").collect()[0][
        0
    ] <= _broadcast_limit(rows)


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregations: Mapping[str, tuple[str, Column]],
) -> DataFrame:
    """Add group aggregates to every row, like a window function, without moving a group into one partition.

    ``aggregations`` maps each new column to a function (``"min"``, ``"max"`` or ``"sum"``) and its
    input. Groups are salted by a hash of ``salt_by``, which should distinguish rows within a group.
    Only the partial aggregates are combined in one task, and the result is joined back per salt.
    Null keys are grouped like any other key.
    """
    salted_keys = ["_group", _SALT_COLUMN]
    salted = rows.withColumns(
        {"_group": struct(*keys), _SALT_COLUMN: pmod(xxhash64(salt_by), lit(NUM_SALTS))}
    )
    partial_totals = salted.groupBy(salted_keys).agg(
        *(
            call_function(func, value).alias(name)
            for name, (func, value) in aggregations.items()
        )
    )
    group_window = Window.partitionBy("_group")
    group_totals = partial_totals.withColumns(
        {
            name: call_function(func, col(name)).over(group_window)
            for name, (func, _) in aggregations.items()
        }
    )
    return salted.join(group_totals, salted_keys).drop(*salted_keys)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, with a 1-based rank in ``rank_col``.

    Spark also applies a rank limit before the shuffle, but a group would still receive ``n`` rows
    from every input partition. A salted first pass reduces that to ``n`` per salt.
    """

    def take_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    top_per_salt = take_top_n(
        rows.withColumn(_SALT_COLUMN, _salt()), *keys, _SALT_COLUMN
    ).drop(_SALT_COLUMN, rank_col)
    return take_top_n(top_per_salt, *keys)


def drop_local_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side step and shuffles every duplicate of a key to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def with_global_row_number(
    rows: DataFrame, order_by: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number ordered by a unique column, avoiding a single-partition sort."""
    partitioned = materialize(
        rows.repartitionByRange(order_by).withColumn("_range", spark_partition_id())
    )
    partition_sizes = dict(partitioned.groupBy("_range").count().collect())
    cumulative_counts = [0]
    for index in range(max(partition_sizes, default=0)):
        cumulative_counts.append(cumulative_counts[-1] + partition_sizes.get(index, 0))
    offsets = expr(f"array({', '.join(f'{count}L' for count in cumulative_counts)})")
    local_row_number = F.row_number().over(
        Window.partitionBy("_range").orderBy(order_by)
    )
    return partitioned.withColumn(
        output_col, offsets[col("_range")] + local_row_number
    ).drop("_range")


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Return the greatest row per key by ``order_by`` (nulls lowest), with the key's ``aggregations`` appended.

    The remaining columns break ties, so the result is deterministic. Using an aggregate lets Spark
    reduce hot keys before the shuffle.
    """
    sort_cols = [
        name for name in dict.fromkeys([*order_by, *rows.columns]) if name not in keys
    ]
    max_row = F.max(struct(*map(quoted, sort_cols))).alias("_greatest")
    aggregated = rows.groupBy(*keys).agg(max_row, *aggregations)
    aggregate_cols = aggregated.columns[len(keys) + 1 :]
    return aggregated.select("*", "_greatest.*").selectExpr(
        *map(quoted, rows.columns + aggregate_cols)
    )
