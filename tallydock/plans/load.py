"""Full refreshes: load catalog tables or validated files into the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallydock.functions.names import quoted, sql_text
from tallydock.operators.csv_scan import (
    REJECT_COLUMNS,
    screen_by_name,
    screen_by_position,
)
from tallydock.operators.headers import find_rejected_files
from tallydock.operators.reconcile import count_rows
from tallydock.operators.validation import (
    ORIGINAL_VALUES,
    REASONS,
    ValidationResult,
    align_columns,
    restore_original_values,
    conform_schema,
    flag_invalid_rows,
)
from tallydock.session import (
    iter_concurrent_results,
    run_concurrently,
    session_defaults,
)
from tallydock.sinks.warehouse import TableFiles, Warehouse, rejects_table_name
from tallydock.sources.catalog import (
    Catalog,
    catalog_scan,
    catalog_table_names,
    indexed_files,
    indexed_records,
    is_crawled,
)
from tallydock.sources.csv_files import CsvFiles, filter_by_tables
from tallydock.tables import BATCH_COLUMN, DECLARED_TABLES, TableSpec

log = logging.getLogger(__name__)

LOADED = "loaded"
SKIPPED = "skipped"
MISSING_SOURCE = "missing_source"

# Whole-stage code generation puts all column validations into one Java method, which for a wide
# table is too large for the JVM to compile. Disabling it makes Spark generate many small methods.
_WIDE_ROW_SETTINGS = {"spark.sql.codegen.wholeStage": "false"}


def rejected_files_table_name(table: str) -> str:
    """Return the name of the table listing files that could not be mapped to the columns of ``table``."""
    return f"{table}_refused_files"


def stage_rows(
    warehouse: Warehouse, name: str, rows: DataFrame, table: TableSpec
) -> list[TableFiles]:
    """Validate ``rows`` against ``table``, and stage the rejects and the target table ``name`` in one scan.

    The target table is returned last, so once it is published its ``load_id`` marks both as complete.
    """
    validated_df = flag_invalid_rows(rows, table)
    rejects, accepted = _stage_valid_and_rejected(
        warehouse, name, validated_df, rows.columns, validated_df.columns
    )
    if ORIGINAL_VALUES in validated_df.columns:
        rejects = warehouse.stage(
            rejects.name, restore_original_values(warehouse.read_staged(rejects))
        )
    return [rejects, accepted]


def stage_screened(
    warehouse: Warehouse,
    table: TableSpec,
    screened: DataFrame,
    lineage: Sequence[str] = (),
) -> list[TableFiles]:
    """Stage already validated file records, like :func:`stage_rows`. Both tables keep the ``lineage`` columns."""
    reject_columns = list(dict.fromkeys([*REJECT_COLUMNS, *lineage]))
    return _stage_valid_and_rejected(
        warehouse,
        table.name,
        screened,
        [*table.column_names, BATCH_COLUMN, *lineage],
        reject_columns,
    )


def stage_concurrently(
    warehouse: Warehouse, writes: Iterable[Callable[[], list[TableFiles]]]
) -> list[TableFiles]:
    """Run staging functions concurrently and return all staged tables in order."""
    with session_defaults(warehouse.spark, _WIDE_ROW_SETTINGS):
        return [
            table
            for staged in run_concurrently(warehouse.spark, writes)
            for table in staged
        ]


def replace_table(warehouse: Warehouse, table: TableSpec, rows: DataFrame) -> None:
    """Rebuild one declared table from ``rows``. If the write fails, the old table stays readable."""
    warehouse.publish(_stage_conformed(warehouse, table, rows))


def load_files(
    files: CsvFiles | Catalog, warehouse: Warehouse, tables: Sequence[TableSpec]
) -> None:
    """Rebuild declared tables from their source files. Nothing is published unless all writes succeed."""
    validated_dfs = {
        table: screen_by_position(files.records(table.name), table) for table in tables
    }
    writes = [
        partial(stage_screened, warehouse, table, df)
        for table, df in validated_dfs.items()
    ]
    warehouse.publish(stage_concurrently(warehouse, writes))


def count_loaded_rows(
    warehouse: Warehouse,
    loaded_tables: Sequence[str],
    listed_tables: Sequence[str] = (),
) -> DataFrame:
    """Return ``target_rows`` and ``rejected_rows`` per table; counts are null for those only in ``listed_tables``."""
    return count_rows(
        warehouse.spark,
        listed_tables,
        target_rows={name: warehouse.read(name) for name in loaded_tables},
        rejected_rows={
            name: warehouse.read(rejects_table_name(name)) for name in loaded_tables
        },
    )


def load_files_by_name(files: CsvFiles, warehouse: Warehouse, table: TableSpec) -> None:
    """Rebuild one declared table from files that may reorder, capitalize or omit its columns."""
    validated_df = screen_by_name(files.chunks(table.name), table)
    rejected_files = {
        rejected_files_table_name(table.name): find_rejected_files(
            files.headers(table.name), table
        )
    }
    writes = [
        partial(warehouse.stage_all, rejected_files),
        partial(stage_screened, warehouse, table, validated_df),
    ]
    warehouse.publish(stage_concurrently(warehouse, writes))


def find_available_tables(
    spark: SparkSession, database: str, tables: Sequence[TableSpec]
) -> list[TableSpec]:
    """Return the ``tables`` with a source in ``database``: indexed files if it was crawled, otherwise a table."""
    if is_crawled(spark, database):
        files_df = filter_by_tables(
            indexed_files(spark, database), [table.name for table in tables]
        )
        names = [name for (name,) in files_df.select("table_name").distinct().collect()]
    else:
        names = catalog_table_names(spark, database)
    for table in tables:
        if table.name not in names:
            log.warning(
                "%s has nothing for %s, which is left as it is", database, table.name
            )
    return [table for table in tables if table.name in names]


def validate_catalog_table(
    spark: SparkSession, database: str, table: TableSpec
) -> ValidationResult:
    """Read ``table`` from the catalog ``database`` and split it into valid and rejected rows.

    A crawled table's view uses inferred types, which turn ``007`` into 7, and omits nonconforming files and
    records. The declared schema is therefore applied to the raw file text instead.
    """
    if not is_crawled(spark, database):
        return conform_schema(
            catalog_scan(spark, database, table.name), table.with_batch()
        )
    if not find_available_tables(spark, database, [table]):
        raise LookupError(f"{database} has no files for {table.name}")
    validated_df = screen_by_position(
        indexed_records(spark, database, table.name), table
    )
    accepted_df = validated_df.filter(f"{REASONS} IS NULL").selectExpr(
        *map(quoted, table.with_batch().column_names)
    )
    return ValidationResult(
        accepted_df,
        validated_df.filter(f"{REASONS} IS NOT NULL").select(*REJECT_COLUMNS),
    )


def stage_declared(
    warehouse: Warehouse, database: str, table: TableSpec
) -> list[TableFiles]:
    """Stage the valid and rejected rows, as defined by :func:`validate_catalog_table`, in one scan."""
    spark = warehouse.spark
    if is_crawled(spark, database):
        return stage_screened(
            warehouse,
            table,
            screen_by_position(indexed_records(spark, database, table.name), table),
        )
    return _stage_conformed(warehouse, table, catalog_scan(spark, database, table.name))


def load_tables(
    database: str,
    warehouse: Warehouse,
    tables: Sequence[TableSpec] = DECLARED_TABLES,
    load_id: str | None = None,
) -> dict[str, str]:
    """Rebuild each declared table from the table of that name in the catalog ``database``.

    Tables are staged concurrently but published in order, stopping at the first failure. To
    resume, call again with the same ``load_id``: it is stored with each completed table, and those
    are skipped. Undeclared tables are ignored.

    Returns the status of each table: ``loaded``, ``missing_source``, or ``skipped``.
    """
    available_tables = find_available_tables(warehouse.spark, database, tables)
    statuses, writes = {}, []
    for table in tables:
        if load_id is not None and warehouse.has_load(table.name, load_id):
            statuses[table.name] = SKIPPED
        elif table in available_tables:
            writes.append(partial(stage_declared, warehouse, database, table))
            statuses[table.name] = LOADED
        else:
            statuses[table.name] = MISSING_SOURCE
    for staged in iter_concurrent_results(warehouse.spark, writes):
        warehouse.publish(staged, load_id)
    return statuses


def load_inferred(database: str, warehouse: Warehouse) -> list[str]:
    """Rebuild a warehouse table for each table in the catalog ``database``, using the catalog's schema."""
    names = catalog_table_names(warehouse.spark, database)
    with session_defaults(warehouse.spark, _WIDE_ROW_SETTINGS):
        warehouse.replace_all(
            {name: catalog_scan(warehouse.spark, database, name) for name in names}
        )
    return names


def _stage_conformed(
    warehouse: Warehouse, table: TableSpec, rows: DataFrame
) -> list[TableFiles]:
    target_spec = table.with_batch()
    return stage_rows(
        warehouse, table.name, align_columns(rows, target_spec), target_spec
    )


def _stage_valid_and_rejected(
    warehouse: Warehouse,
    name: str,
    screened: DataFrame,
    columns: Sequence[str],
    reject_columns: Sequence[str],
) -> list[TableFiles]:
    route = expr(
        f"IF({REASONS} IS NULL, {sql_text(name)}, {sql_text(rejects_table_name(name))})"
    )
    with session_defaults(warehouse.spark, _WIDE_ROW_SETTINGS):
        return warehouse.stage_routed(
            screened, route, {rejects_table_name(name): reject_columns, name: columns}
        )
