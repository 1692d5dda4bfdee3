"""Load files into a single table of string columns, evolving its schema as new columns appear."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, expr, posexplode, when

from tallydock.operators.csv_scan import as_columns, fields_by_name, locate_names
from tallydock.operators.headers import has_valid_names
from tallydock.operators.profiling import describe_columns
from tallydock.session import create_literal_df
from tallydock.sinks.warehouse import Warehouse, escape_reserved_column
from tallydock.sources.csv_files import CsvFiles, is_regular_data, parse_records
from tallydock.tables import BATCH_COLUMN


def column_history_table_name(table: str) -> str:
    """Return the name of the table that tracks which of ``table``'s columns each delivery contained."""
    return f"{table}_columns"


def append_delivery(
    warehouse: Warehouse,
    table_name: str,
    files: CsvFiles,
    required_column: str,
    delivery_id: str,
) -> None:
    """Append well-formed records by header name, adding new columns without rewriting existing files.

    Only files with ``required_column`` are loaded, so a headerless file's first record isn't mistaken
    for column names. Appending the same ``delivery_id`` again is a no-op.
    """
    if warehouse.has_load(table_name, delivery_id):
        return
    has_valid_header = has_valid_names() & array_contains("header", required_column)
    column_stats = (
        files.headers(table_name)
        .groupBy("header")
        .agg(count("*").alias("files"), F.min(BATCH_COLUMN).alias("first_batch"))
        .select(
            "*",
            posexplode(when(has_valid_header, col("header"))).alias(
                "position", "column_name"
            ),
        )
        .groupBy("column_name")
        .agg(
            *map(
                expr,
                (
                    "sum(files) AS files",
                    "min(first_batch) AS first_batch",
                    "min(position) AS position",
                ),
            )
        )
    )
    columns = sorted(
        column_stats.collect(), key=lambda column: (column.position, column.column_name)
    )
    column_names = [column.column_name for column in columns]
    records = parse_records(
        locate_names(files.chunks(table_name).filter(has_valid_header), column_names)
    ).filter(is_regular_data())
    rows = records.selectExpr(
        BATCH_COLUMN,
        *as_columns(
            fields_by_name([escape_reserved_column(column) for column in column_names])
        ),
    )
    history_rows = create_literal_df(
        warehouse.spark,
        [
            (
                c.column_name,
                escape_reserved_column(c.column_name),
                c.files,
                c.first_batch,
            )
            for c in columns
        ],
        "column_name string, stored_as string, files bigint, first_batch string",
    )
    staged = warehouse.stage_all(
        {
            column_history_table_name(table_name): history_rows.coalesce(1),
            table_name: rows,
        }
    )
    warehouse.publish_appended(staged, delivery_id)


def column_history(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Return each delivered column's file count, first batch, and current null and non-null counts."""
    null_stats = describe_columns(warehouse.read(table_name)).selectExpr(
        "column_name AS stored_as",
        "non_null_values",
        "table_rows - non_null_values AS null_values",
    )
    return (
        warehouse.read(column_history_table_name(table_name))
        .groupBy("column_name", "stored_as")
        .agg(F.sum("files").alias("files"), F.min("first_batch").alias("first_batch"))
        .join(null_stats, "stored_as")
        .drop("stored_as")
    )
