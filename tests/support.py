"""Helpers for building small test inputs and comparing results regardless of row order."""

from __future__ import annotations

import io
import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tallydock.session import create_literal_df
from tallydock.sources.archive import ARCHIVED_FILE_SCHEMA, FileArchive
from tallydock.sources.csv_files import DEFAULT_OPTIONS, ReadOptions
from tallydock.tables import RAW_RECORD_SCHEMA, SALES, SALES_COLUMNS

DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "VARCHAR[]": "array<string>",
}

INJECTED_FAILURE_MESSAGE = "failed on purpose"
TYPED_SALES_SCHEMA = SALES.with_batch().plain_schema
SALES_HEADER = ",".join(SALES_COLUMNS)

# A synthetic sale that matches the declared schema; tests override individual columns.
DEFAULT_SALE = {
    "category": "Phones",
    "subcategory": "Budget",
    "product_family": "Alpha",
    "key_product": "Alpha 2",
    "sku": "ALP-10001",
    "description": "Alpha 2 slate",
    "grade": "B",
    "country_id": 7,
    "cost_currency": "USD",
    "cost_per_device": 60,
    "sales_date": "02/01/2025",
    "sold_currency": "GBP",
    "price_sold_per_device": 100,
    "status": "Delivered",
    "customer_id": 12,
    "quantity": 2,
    "sales_order_id": 500,
    "serial": 9001,
    "bin_id": "K01-1",
    "partition_0": "2025-01-06",
}


def get_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_sales_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build a typed sales DataFrame with one row per mapping of ``DEFAULT_SALE`` overrides."""
    return create_literal_df(
        spark,
        [tuple({**DEFAULT_SALE, **override}.values()) for override in overrides],
        TYPED_SALES_SCHEMA,
    )


def make_raw_sales_df(
    spark: SparkSession, *overrides: Mapping, first_id: int = 1
) -> DataFrame:
    """Like :func:`make_sales_df`, but with string values, sequential IDs and a fixed default ``received_at``."""
    defaults = {name: str(value) for name, value in DEFAULT_SALE.items()}
    rows = (
        {
            "record_id": record_id,
            "received_at": datetime(2026, 1, 5, 9),
            **defaults,
            **override,
        }
        for record_id, override in enumerate(overrides, start=first_id)
    )
    return create_literal_df(
        spark, [tuple(row.values()) for row in rows], RAW_RECORD_SCHEMA
    )


def make_sale_csv_line(**overrides) -> str:
    """Format a sale as a CSV line. Override values are inserted verbatim, without quoting."""
    return ",".join(str({**DEFAULT_SALE, **overrides}[name]) for name in SALES_COLUMNS)


def make_sales_csv(*overrides: Mapping) -> str:
    """Build sales CSV text with a header and one line per mapping of column overrides."""
    return "".join(
        f"{line}\n"
        for line in (
            SALES_HEADER,
            *(make_sale_csv_line(**override) for override in overrides),
        )
    )


def make_archive(
    spark: SparkSession,
    texts: Mapping[str, str],
    options: ReadOptions = DEFAULT_OPTIONS,
) -> FileArchive:
    rows = [(path, datetime(2026, 3, 1), text) for path, text in texts.items()]
    return FileArchive(create_literal_df(spark, rows, ARCHIVED_FILE_SCHEMA), options)


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Append a row that fails the task evaluating it with ``INJECTED_FAILURE_MESSAGE``."""
    first_column, *other_columns = df.dtypes
    exprs = [
        f"CAST(raise_error('{INJECTED_FAILURE_MESSAGE} ' || id) AS {first_column[1]})",
        *(f"CAST(NULL AS {t})" for _, t in other_columns),
    ]
    return df.union(df.sparkSession.range(1, numPartitions=1).selectExpr(*exprs))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def write_files(folder: Path, texts: Mapping[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for path, text in texts.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())
    return str(folder)


def read_files_recursively(folder: Path | str) -> dict[str, bytes]:
    return {
        str(p.relative_to(folder)): p.read_bytes()
        for p in Path(folder).rglob("*")
        if p.is_file()
    }


def to_sorted_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic order, converting list values to tuples too."""
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        (
            tuple(tuple(v) if isinstance(v, list) else v for v in row)
            for row in collected
        ),
        key=_row_sort_key,
    )


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (value is None, f"{value + 0.0:.6e}" if isinstance(value, float) else "")
        for value in row
    ]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance to allow for summation order."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    if len(actual_rows) == len(expected_rows) and all(
        map(_rows_equal, actual_rows, expected_rows)
    ):
        return
    unexpected = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    raise AssertionError(
        f"{len(actual_rows)} rows instead of {len(expected_rows)}\nunexpected: {list(unexpected)[:5]}\nmissing: {list(missing)[:5]}"
    )


def _rows_equal(one: tuple, other: tuple) -> bool:
    return len(one) == len(other) and all(map(_values_equal, one, other))


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per Parquet file in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual_df`` matches the schema and rows of ``sql`` run on the tables in ``data_dir``."""
    expected = connect_duckdb(data_dir).sql(sql)
    expected_types = [
        DUCKDB_TYPES.get(str(sql_type), str(sql_type).lower())
        for sql_type in expected.types
    ]
    assert actual_df.dtypes == list(
        zip(expected.columns, expected_types, strict=True)
    ), (actual_df.dtypes, expected.columns, expected_types)
    assert_rows_equal(actual_df, expected.fetchall())
