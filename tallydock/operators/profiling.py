"""Profile loaded and raw tables for data quality issues, candidate keys and skew."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    median,
    percentile_approx,
    sha2,
    when,
)

from tallydock.functions.fingerprints import row_hashes
from tallydock.functions.names import quoted, sql_array, sql_text
from tallydock.functions.values import DATE
from tallydock.operators.frames import summarize_columns
from tallydock.operators.scaling import (
    aggregate_high_cardinality,
    top_n_per_group,
    with_global_row_number,
)
from tallydock.session import create_literal_df
from tallydock.tables import BATCH_COLUMN

# 2**14 registers give distinct counts a standard error of about 0.8%.
SKETCH_PRECISION = 14
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000
# Number of counters in the frequent-items sketch; the count error is under 0.1% of the row count.
TRACKED_VALUES = 4000

# Each batch's row count is compared with the median of up to this many preceding batches.
BASELINE_BATCHES = 8
LOW_VOLUME, HIGH_VOLUME = 0.5, 1.5
LATE_AFTER_DAYS = 7


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, non-null count and maximum (bigint and double only), plus the table's row count."""
    dtypes = dict(df.dtypes)

    def build_metrics(name: str) -> dict[str, str]:
        max_sql = (
            f"max({quoted(name)})" if dtypes[name] in ("bigint", "double") else "NULL"
        )
        return {
            "column_type": sql_text(dtypes[name]),
            "table_rows": "count(*)",
            "non_null_values": f"count({quoted(name)})",
            "largest_number": f"double({max_sql})",
        }

    return summarize_columns(df, df.columns, build_metrics)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ``occurrences`` of each ``value`` (cast to string) per ``column_name``, including nulls."""
    values_sql = ", ".join(f"string({quoted(name)})" for name in columns)
    cells = df.selectExpr(f"posexplode(array({values_sql})) AS (position, value)")
    counts = cells.groupBy("position", "value").agg(count("*").alias("occurrences"))
    names_sql = f"array({', '.join(map(sql_text, columns))})"
    return counts.selectExpr(
        f"{names_sql}[position] AS column_name", "value", "occurrences"
    )


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact null, empty, padded and distinct counts, plus the min, max and mode, per string column."""
    placeholders = create_literal_df(
        df.sparkSession,
        [(name, None, 0) for name in columns],
        "column_name string, value string, occurrences bigint",
    )

    def count_rows_where(condition: str, name: str):
        return expr(f"sum(IF({condition}, occurrences, 0)) AS {name}")

    return (
        value_counts(df, columns)
        .unionByName(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum("occurrences").alias("row_count"),
            count_rows_where("value IS NULL", "null_values"),
            count_rows_where("value = ''", "empty_values"),
            count_rows_where(
                "startswith(value, ' ') OR endswith(value, ' ')", "padded_values"
            ),
            count("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            expr(
                "min(IF(value IS NULL, NULL, struct(-occurrences, value))).value AS top_value"
            ),
            expr("max(IF(value IS NULL, 0, occurrences)) AS top_count"),
        )
    )


def check_candidate_keys(
    df: DataFrame, candidates: Sequence[Sequence[str]], content_columns: Sequence[str]
) -> DataFrame:
    """Check each candidate key for nulls, duplicates and conflicts.

    A duplicate key *conflicts* if its rows differ in ``content_columns``. After the keys are counted, one scan
    covers all candidates and a second handles any hot keys. Only keys and 128-bit hashes are shuffled.
    """
    key_columns = list(
        dict.fromkeys(name for candidate in candidates for name in candidate)
    )
    labels = [",".join(candidate) for candidate in candidates]

    def key_sql(label: str, candidate: Sequence[str]) -> str:
        has_null = " OR ".join(f"{quoted(name)} IS NULL" for name in candidate)
        values = (
            f"IF({name in candidate}, {quoted(name)}, NULL) AS {quoted(name)}"
            for name in key_columns
        )
        return f"struct({labels.index(label)} AS candidate_no, {has_null} AS has_null, {', '.join(values)})"

    group_columns = ["candidate_no", *map(quoted, key_columns)]

    def aggregate_by_key(keyed_rows: DataFrame) -> DataFrame:
        return keyed_rows.groupBy(*group_columns, "has_null").agg(
            count("*").alias("key_rows"),
            expr(
                "min(hash_1) != max(hash_1) OR min(hash_2) != max(hash_2) AS conflicts"
            ),
        )

    hash_1, hash_2 = row_hashes(content_columns)
    hashed = df.select(
        *map(quoted, key_columns), hash_1.alias("hash_1"), hash_2.alias("hash_2")
    )
    exploded = hashed.selectExpr(
        "hash_1",
        "hash_2",
        f"inline(array({', '.join(map(key_sql, labels, candidates))}))",
    )
    key_stats = aggregate_high_cardinality(
        exploded, group_columns, aggregate_by_key
    ).selectExpr(
        f"{sql_array(labels)}[candidate_no] AS candidate",
        "has_null",
        "key_rows",
        "conflicts",
    )
    placeholders = create_literal_df(
        df.sparkSession,
        [(label, True, 0, False) for label in labels],
        "candidate string, has_null boolean, key_rows bigint, conflicts boolean",
    )
    return (
        key_stats.unionByName(placeholders)
        .groupBy("candidate")
        .agg(
            expr("sum(IF(has_null, key_rows, 0)) AS null_rows"),
            expr("count_if(NOT has_null) AS distinct_keys"),
            expr("count_if(NOT has_null AND key_rows > 1) AS repeated_keys"),
            expr("count_if(NOT has_null AND conflicts) AS conflicting_keys"),
            expr("max(IF(has_null, 0, key_rows)) AS most_rows"),
        )
        .withColumn("is_key", expr("null_rows = 0 AND repeated_keys = 0"))
    )


def estimate_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's distinct count per batch and for the whole table (reported with a null batch).

    The table-level estimate merges the per-batch HyperLogLog sketches, so the data is scanned once.
    """
    # Hash the values first because the sketch ignores empty strings.
    sketches = ", ".join(
        f"struct({sql_text(name)} AS column_name, count({column}) AS filled,"
        f" hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {SKETCH_PRECISION}) AS sketch)"
        for name, column in zip(columns, map(quoted, columns), strict=True)
    )
    return (
        df.groupBy(BATCH_COLUMN)
        .agg(expr(f"array({sketches}) AS sketches"))
        .selectExpr(BATCH_COLUMN, "inline(sketches)")
        .groupingSets(
            [["column_name", BATCH_COLUMN], ["column_name"]],
            "column_name",
            BATCH_COLUMN,
        )
        .agg(
            F.sum("filled").alias("non_null_values"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute the non-null ``value_count`` and the named approximate quantiles for each group."""
    group_stats = (
        df.filter(col(value_column).isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").alias("value_count"),
            percentile_approx(
                value_column, list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("estimates"),
            F.min(value_column).alias("lowest"),
            F.max(value_column).alias("highest"),
        )
    )
    # The sketch stores doubles, which can round a large sentinel to a value that isn't in the data.
    # Use the exact min or max when the estimate matches it.
    quantile_exprs = (
        f"CASE double(estimates[{i}]) WHEN double(highest) THEN highest WHEN double(lowest) THEN lowest"
        f" ELSE estimates[{i}] END AS {name}"
        for i, name in enumerate(quantiles)
    )
    return group_stats.selectExpr(*keys, "value_count", *quantile_exprs)


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0075
) -> DataFrame:
    """Return the values, including null, whose estimated share of a column is at least ``min_share``.

    Each task keeps a fixed-size sketch per column, so the shuffle stays small even if all values are distinct.
    """

    def build_metrics(name: str) -> dict[str, str]:
        top_k_sql = f"approx_top_k({quoted(name)}, {math.ceil(2 / min_share)}, {TRACKED_VALUES})"
        return {
            "top": f"CAST({top_k_sql} AS array<struct<item: string, count: bigint>>)",
            "table_rows": "count(*)",
        }

    return (
        summarize_columns(df, columns, build_metrics)
        .selectExpr(
            "column_name", "inline(top) AS (key_value, estimated_rows)", "table_rows"
        )
        .filter(col("estimated_rows") >= col("table_rows") * min_share)
    )


def sample_for_audit(df: DataFrame, id_column: str, sample_size: int) -> DataFrame:
    """Sample ``sample_size`` rows per batch, ordered by a hash of the id so the sample is deterministic."""
    sort_keys = [sha2(col(id_column).cast("string"), 256), col(id_column)]
    sample = top_n_per_group(df, [BATCH_COLUMN], sort_keys, sample_size, "draw_no")
    return sample.join(
        df.groupBy(BATCH_COLUMN).agg(count("*").alias("batch_rows")), BATCH_COLUMN
    )


def check_batch_health(df: DataFrame, date_column: str) -> DataFrame:
    """Compare each batch's volume with the preceding batches and count its undated and late-arriving rows."""
    daily_counts = (
        df.groupBy(BATCH_COLUMN, date_column)
        .agg(count("*").alias("day_rows"))
        .withColumns(
            {"day": DATE.read(date_column), "delivered": DATE.read(BATCH_COLUMN)}
        )
    )
    late_rows_sql = f"IF(delivered IS NULL, NULL, IF(datediff(delivered, day) > {LATE_AFTER_DAYS}, day_rows, 0))"
    batch_stats = daily_counts.groupBy(BATCH_COLUMN).agg(
        F.sum("day_rows").alias("row_count"),
        expr("sum(IF(day IS NULL, day_rows, 0)) AS undated_rows"),
        expr(f"sum({late_rows_sql}) AS late_rows"),
    )
    numbered = with_global_row_number(batch_stats, BATCH_COLUMN, "position")
    baselines = (
        numbered.selectExpr(
            f"explode(sequence(position + 1, position + {BASELINE_BATCHES})) AS position",
            "row_count",
        )
        .groupBy("position")
        .agg(median("row_count").alias("usual_rows"))
    )
    row_count = col("row_count")
    baseline_count = col("usual_rows")
    volume = (
        when(baseline_count.isNull(), "unknown")
        .when(row_count < baseline_count * LOW_VOLUME, "low")
        .when(row_count > baseline_count * HIGH_VOLUME, "high")
        .otherwise("normal")
    )
    return (
        numbered.join(baselines, "position", "left")
        .withColumn("volume", volume)
        .drop("position")
    )
