"""Infer column types from values, both for cataloging CSV files and for all-string tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, expr, get, min_by, struct

from tallydock.functions.names import quoted, sql_text
from tallydock.functions.values import (
    DATE,
    DAY_FIRST_DATE_FORMAT,
    INTEGER,
    ISO_DATE_FORMAT,
    NUMBER,
    rank_to_type_sql,
    type_rank_sql,
)
from tallydock.operators.frames import count_matching_values, summarize_columns
from tallydock.tables import BATCH_COLUMN, TEXT_WIDTH
from tallydock.workspace import materialize

# Minimum percentage of non-null values that must be dates for a string column to count as a date column.
MIN_DATE_PERCENT = 90

MAX_SAMPLE_ROWS = 50_000

# Spark types whose standard SQL name isn't just the upper-cased one.
SQL_TYPE_NAMES = {
    "double": "DOUBLE PRECISION",
    "float": "REAL",
    "timestamp_ntz": "TIMESTAMP",
}

LAYOUT_HEADER_SQL = "from_json(layout, 'array<string>') AS header"

_LAYOUT_KEY = ["table_name", "layout"]
# An aggregation has a fixed number of columns, so records of any width are split into slices of this many fields.
_RUN_FIELDS = 32


def compute_column_stats(records: DataFrame) -> DataFrame:
    """Compute mergeable type inference statistics for each column position in each table's layouts.

    Each row holds, for a table, layout, batch and position, an observed ``type_rank`` and partial aggregates
    of the layout's ``files``, ``first_path`` and non-ragged ``data_rows``. A task keeps only the maximum
    rank per position, so its memory use doesn't grow with the number or variety of records.
    """
    rank_sql = f"IF(record_no = 0, 0, {type_rank_sql('value')})"
    slice_starts = f"sequence(0, greatest(size(fields) - 1, 0), {_RUN_FIELDS})"
    rank_slices = f"transform({slice_starts}, start -> transform(slice(fields, start + 1, {_RUN_FIELDS}), value -> {rank_sql}))"
    max_ranks = array_compact(
        array(*(F.max(get("ranks", offset)) for offset in range(_RUN_FIELDS)))
    )
    counts = expr("count_if(record_no = 0) AS files"), expr(
        "count_if(record_no > 0) AS data_rows"
    )
    # Use an outer explode: for a plain one, Spark infers a filter that would evaluate the ranks again.
    slice_stats = (
        records.filter("NOT is_ragged")
        .selectExpr("*", f"posexplode_outer({rank_slices}) AS (run, ranks)")
        .groupBy(
            *_LAYOUT_KEY,
            BATCH_COLUMN,
            expr("IF(record_no = 0, file_path, NULL) AS first_path"),
            "run",
        )
        .agg(max_ranks.alias("ranks"), *counts)
    )
    # min() on strings uses a sort-based aggregate, so merge across files before exploding to one row per column.
    merged = slice_stats.groupBy(*_LAYOUT_KEY, BATCH_COLUMN, "run", "ranks").agg(
        F.min("first_path").alias("first_path"),
        F.sum("files").alias("files"),
        F.sum("data_rows").alias("data_rows"),
    )
    # These rows compress so well that Spark would otherwise run the whole explode in a single task.
    repartitioned = merged.repartition(
        records.sparkSession.sparkContext.defaultParallelism, *_LAYOUT_KEY, BATCH_COLUMN
    )
    return repartitioned.selectExpr(
        "*", "posexplode_outer(ranks) AS (place, type_rank)"
    ).selectExpr(
        "* EXCEPT (run, ranks, place, type_rank)",
        f"run * {_RUN_FIELDS} + place AS position",
        "type_rank",
    )


def merge_evidence(evidence: DataFrame) -> DataFrame:
    """Merge partial column statistics into one row per table, layout, batch and position."""
    return evidence.groupBy(*_LAYOUT_KEY, BATCH_COLUMN, "position").agg(
        *_stats_aggregates()
    )


def _stats_aggregates() -> list[Column]:
    aggregations = {
        "type_rank": "max",
        "files": "sum",
        "first_path": "min",
        "data_rows": "sum",
    }
    return [
        expr(f"{function}({name}) AS {name}") for name, function in aggregations.items()
    ]


def infer_file_layouts(evidence: DataFrame) -> DataFrame:
    """Return one row per table and ``header``, with its inferred ``column_types`` and file statistics."""
    column_stats = (
        merge_evidence(evidence)
        .groupBy(*_LAYOUT_KEY, "position")
        .agg(*_stats_aggregates(), F.count("*").alias("batches"))
    )
    type_struct = f"struct(position, {rank_to_type_sql('type_rank')} AS type)"
    return (
        column_stats.groupBy(
            *_LAYOUT_KEY, "first_path", "files", "batches", "data_rows"
        )
        .agg(expr(f"sort_array(collect_list({type_struct})).type AS column_types"))
        .selectExpr("*", LAYOUT_HEADER_SQL)
    )


def most_common_layouts(layouts: DataFrame) -> DataFrame:
    """Return each table's most common layout, breaking ties by the smallest path."""
    layout_columns = [name for name in layouts.columns if name != "table_name"]
    sort_key = struct(-col("files"), "first_path")
    top_layout = min_by(struct(*layout_columns), sort_key).alias("main")
    return layouts.groupBy("table_name").agg(top_layout).select("table_name", "main.*")


def infer_schema(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits every value in each string column."""
    conditions = {
        "non_null_values": "value IS NOT NULL",
        "integer_values": INTEGER.accepts_sql("value"),
        "number_values": NUMBER.accepts_sql("value"),
    }
    return count_matching_values(df, columns, conditions).selectExpr(
        "column_no",
        "column_name",
        "CASE non_null_values WHEN 0 THEN 'string' WHEN integer_values THEN 'bigint'"
        " WHEN number_values THEN 'double' ELSE 'string' END AS column_type",
        "non_null_values",
        "integer_values",
        "number_values",
    )


def preview_formats(
    df: DataFrame,
    columns: Sequence[str],
    max_rows: int = MAX_SAMPLE_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Estimate the fraction of nulls, integers, numbers and dates in each string column from a sample.

    A table with at most ``max_rows`` rows is used in full. Larger tables are sampled uniformly,
    targeting 90% of the limit, which keeps the standard error under 0.0025 at the default. An
    oversized sample is redrawn rather than truncated.
    """
    row_count = df.count()
    if row_count > max_rows:
        population = df.selectExpr(*map(quoted, columns))
        samples = (
            materialize(population.sample(0.9 * max_rows / row_count, seed + attempt))
            for attempt in count()
        )
        df = next(sample for sample in samples if sample.count() <= max_rows)
    conditions = {"null_share": "value IS NULL"}
    conditions |= {
        f"{value_format.name}_share": value_format.accepts_sql("value")
        for value_format in (INTEGER, NUMBER, DATE)
    }
    share_exprs = (
        f"{name} / greatest(sampled_rows, 1) AS {name}" for name in conditions
    )
    counts = count_matching_values(df, columns, {"sampled_rows": "true", **conditions})
    return counts.selectExpr("column_name", "sampled_rows", *share_exprs)


def infer_date_columns(df: DataFrame) -> DataFrame:
    """Detect which string columns contain dates and report the most common format of each."""

    def is_date_sql(separator: str) -> str:
        return f"octet_length(value) = {len(ISO_DATE_FORMAT)} AND contains(value, '{separator}') AND {DATE.accepts_sql('value')}"

    string_columns = [name for name, sql_type in df.dtypes if sql_type == "string"]
    conditions = {
        "non_null_values": "value IS NOT NULL",
        "day_first_values": is_date_sql("/"),
        "iso_values": is_date_sql("-"),
    }
    is_date = f"non_null_values > 0 AND (day_first_values + iso_values) * 100 >= non_null_values * {MIN_DATE_PERCENT}"
    main_format = f"IF(day_first_values > iso_values, '{DAY_FIRST_DATE_FORMAT}', '{ISO_DATE_FORMAT}')"
    return count_matching_values(df, string_columns, conditions).selectExpr(
        "column_name",
        *conditions,
        f"{is_date} AS is_date",
        f"IF({is_date}, {main_format}, NULL) AS main_format",
    )


def text_width(max_bytes: int) -> int:
    """Return the default text width, doubled until it fits ``max_bytes``."""
    return 1 << (max(max_bytes, TEXT_WIDTH) - 1).bit_length()


def derive_column_definitions(
    df: DataFrame, declared_widths: Mapping[str, int]
) -> DataFrame:
    """Derive a SQL type wide enough for each column's data and count rows exceeding the declared width.

    Many databases measure ``VARCHAR`` in bytes, so the width is doubled until it fits the longest
    value in UTF-8.
    """
    dtypes = dict(df.dtypes)

    def build_metrics(name: str) -> dict[str, str]:
        column = quoted(name)
        is_string = dtypes[name] == "string"
        length_metrics = {
            "max_chars": f"coalesce(max(length({column})), 0)",
            "max_bytes": f"coalesce(max(octet_length({column})), 0)",
            "over_width_rows": f"count_if(length({column}) > {declared_widths.get(name, TEXT_WIDTH)})",
        }
        if is_string:
            return {"fixed_type": "NULL", **length_metrics}
        fixed_type = SQL_TYPE_NAMES.get(dtypes[name], dtypes[name].upper())
        return {
            "fixed_type": sql_text(fixed_type),
            **dict.fromkeys(length_metrics, "NULL"),
        }

    width = f"shiftleft(1L, length(bin(greatest(int(max_bytes), {TEXT_WIDTH}) - 1)))"
    return summarize_columns(df, df.columns, build_metrics).selectExpr(
        "column_no",
        "column_name",
        f"coalesce(fixed_type, 'VARCHAR(' || {width} || ')') AS sql_type",
        "int(max_chars) AS max_chars",
        "int(max_bytes) AS max_bytes",
        "bigint(over_width_rows) AS over_width_rows",
    )


def create_statements(definitions: DataFrame) -> DataFrame:
    """Generate a standard SQL ``CREATE TABLE`` ``statement`` for each ``table_name`` in the column definitions."""

    def quote_identifier_sql(name: str) -> str:
        return f"""'"' || replace({name}, '"', '""') || '"'"""

    column_struct = f"struct(column_no, {quote_identifier_sql('column_name')} || ' ' || sql_type AS definition)"
    column_list = (
        f"array_join(sort_array(collect_list({column_struct})).definition, ', ')"
    )
    statement = f"'CREATE TABLE ' || {quote_identifier_sql('table_name')} || ' (' || {column_list} || ')' AS statement"
    return definitions.groupBy("table_name").agg(expr(statement))
