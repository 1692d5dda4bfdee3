"""Header detection, header validation and schema drift checks for source files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    bool_or,
    col,
    count,
    expr,
    size,
    when,
)

from tallydock.functions.names import sql_array, sql_text
from tallydock.functions.values import DATE, ID, NUMBER
from tallydock.sources.csv_files import has_header_sql, parse_records
from tallydock.tables import TableSpec

# Minimum percentage of non-null values that must be numbers, dates or ids for a column to count as typed.
MIN_TYPED_PERCENT = 90


def has_valid_names() -> Column:
    """Check that the header is present and has no null or duplicate column names."""
    return expr(
        "size(array_distinct(array_compact(header))) = size(header) AND header IS NOT NULL"
    )


def invalid_names_sql(declared_columns: Sequence[str]) -> str:
    """Build a SQL expression for the header names that are null, undeclared or duplicates of an earlier name."""
    return (
        f"filter(header, (name, i) -> name IS NULL OR NOT array_contains({sql_array(declared_columns)}, name)"
        " OR array_position(header, name) <= i)"
    )


def find_header_mismatches(headers: DataFrame, table: TableSpec) -> DataFrame:
    """Return files that can't be read by position because their header doesn't match the table schema."""
    return headers.filter(f"NOT {has_header_sql(table.column_names)}").select(
        "file_path", "header"
    )


def find_rejected_files(headers: DataFrame, table: TableSpec) -> DataFrame:
    """Return files that can't be read by column name, along with the offending names."""
    invalid_names = headers.selectExpr(
        "file_path", f"{invalid_names_sql(table.column_names)} AS offending_names"
    )
    return invalid_names.filter("size(offending_names) > 0")


def column_name_map(headers: DataFrame) -> DataFrame:
    """Map the source names at each header position to warehouse column names and flag collisions."""
    header_variants = headers.groupBy("table_name", "header_names", "header").agg(
        count("*").alias("files")
    )
    source_names = header_variants.selectExpr(
        "*", "posexplode_outer(header_names) AS (position, source_name)"
    )
    columns = source_names.filter("position IS NOT NULL").selectExpr(
        "table_name",
        "position + 1 AS column_no",
        "source_name",
        "header[position] AS column_name",
        "files",
        "size(filter(header, name -> name = header[position])) > 1 AS collides",
    )
    return columns.groupBy("table_name", "column_no", "source_name", "column_name").agg(
        F.sum("files").alias("files"), bool_or("collides").alias("collides")
    )


def detect_headers(chunks: DataFrame) -> DataFrame:
    """Detect whether each file has a header by looking for text in the first row of a numeric, id or date column.

    Ids wrapped in apostrophes count as typed; otherwise dimension exports would look all-string and
    their headers would go undetected. A file with no typed column is reported as ``undecided``.
    """
    return classify_headers(parse_records(chunks, keep_empty=True)).drop(
        "titled_columns"
    )


def classify_headers(records: DataFrame) -> DataFrame:
    """Detect headers from parsed records, as described in :func:`detect_headers`.

    Also returns ``titled_columns``, the number of typed columns with text in the first row.
    """
    is_typed_value = " OR ".join(
        value_format.accepts_sql("value") for value_format in (NUMBER, DATE, ID)
    )
    cells = records.selectExpr(
        "file_path",
        "record_no",
        "posexplode_outer(IF(is_ragged, NULL, fields)) AS (position, value)",
    ).selectExpr("*", f"value IS NOT NULL AND ({is_typed_value}) AS is_typed")
    column_stats = cells.groupBy("file_path", "position").agg(
        expr("count_if(record_no > 0 AND value IS NOT NULL) AS filled"),
        expr("count_if(record_no > 0 AND is_typed) AS typed"),
        expr(
            "bool_or(record_no = 0 AND value IS NOT NULL AND NOT is_typed) AS starts_with_word"
        ),
        count("record_no").alias("cells"),
    )
    is_typed_column = f"filled > 0 AND typed * 100 >= filled * {MIN_TYPED_PERCENT}"
    file_stats = column_stats.groupBy("file_path").agg(
        expr(f"int(count_if({is_typed_column})) AS typed_columns"),
        expr(f"count_if({is_typed_column} AND starts_with_word) AS titled_columns"),
        # Each record has one cell at position 0 or, if it is ragged, one with a null position.
        expr("sum(IF(coalesce(position, 0) = 0, cells, 0)) AS records"),
    )
    return file_stats.withColumn("has_header", expr("titled_columns > 0")).selectExpr(
        "file_path",
        "typed_columns",
        "titled_columns",
        "CASE WHEN has_header THEN 'header' WHEN typed_columns > 0 THEN 'no_header' ELSE 'undecided' END AS verdict",
        "records - int(has_header) AS data_rows",
    )


def detect_header_drift(headers: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Report how the header of each file in ``tables`` differs from the expected column names."""
    expected_entries = ", ".join(
        f"{sql_text(table.name)}, {sql_array(table.column_names)}" for table in tables
    )
    files = headers.selectExpr(
        "file_path",
        "table_name",
        f"map({expected_entries})[table_name] AS expected",
        "coalesce(transform(header, name -> coalesce(name, '')), array()) AS names",
    ).filter("expected IS NOT NULL")
    missing = array_except("expected", "names")
    extra = array_except("names", "expected")
    status = (
        when(size("names") == 0, "empty")
        .when(size(array_distinct("names")) < size("names"), "repeated")
        .when(size(extra) > 0, "extra")
        .when(size(missing) > 0, "missing")
        .when(col("names") != col("expected"), "reordered")
        .otherwise("same")
    )
    return files.select(
        "file_path",
        "table_name",
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        status.alias("status"),
    )
