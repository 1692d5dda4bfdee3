"""Catalog that exposes landed files as typed tables, queryable by database and table name.

Files of the same table can have different headers and ragged records, so a plain CSV table over a
landing folder would misalign columns. Instead, the catalog parses each landed file once into a
Parquet index with one string column per field. Each table is a view that filters records by header
and casts their fields, so schema changes require no data rewrite and queries benefit from column
pruning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallydock.functions.names import quoted, sql_text
from tallydock.operators.inference import compute_column_stats, merge_evidence
from tallydock.session import run_concurrently
from tallydock.sinks.warehouse import PARTITION_COLUMN, Warehouse
from tallydock.sources.csv_files import FILE_ID_COLUMNS, CsvFiles, has_header_sql
from tallydock.tables import BATCH_COLUMN, TableSpec
from tallydock.workspace import materialize, unique_name

# Backing tables: the record index, the indexed files, the column statistics for type inference,
# and the files that a crawl classified as headerless.
RECORDS = "records"
FILES = "indexed_files"
EVIDENCE = "column_evidence"
HEADERLESS_FILES = "headerless_files"

# Number of leading fields stored as separate columns. The remaining fields go in an array column.
NUM_FIELD_COLUMNS = 32
# Max tables a task writes at once, as each needs write buffers. Files are assigned to tasks by size, not table.
MAX_OPEN_TABLES = 16

_RECORD_COLUMNS = (*FILE_ID_COLUMNS, "layout", "record_no", "is_ragged")
_METADATA_FILE = "_tables.json"
_TABLE_DIGEST_LENGTH = 24


@dataclass(frozen=True)
class FileTable:
    """A table defined by ``spec`` and backed by the subset of its files that match ``header``.

    If ``takes_headerless`` is set, headerless files with the same field count are included and
    repeated header rows are filtered out.
    """

    spec: TableSpec
    header: tuple[str, ...]
    takes_headerless: bool = False

    @classmethod
    def declared(cls, spec: TableSpec) -> FileTable:
        """Create a table over the files whose header exactly matches the declared columns."""
        return cls(spec, tuple(spec.column_names))


class Catalog:
    """Catalog for ``database``, with its record index and crawl reports stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.database = database
        self.store = Warehouse(spark, root, _storage_database_name(database))
        location = sql_text((self.store.root / "_views").uri)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {location}"
        )

    def index(self, files: CsvFiles) -> None:
        """Incrementally update the index to contain exactly the records of ``files``.

        Changes are detected by size and modification time. Only new files are parsed, except that
        a table with a modified or deleted file is fully reindexed.
        """
        store, run_id = self.store, unique_name("crawl")
        listing = files.manifest().selectExpr(
            "file_path", "table_name", "size_bytes", "string(modified_at) AS version"
        )
        retained_partitions, retained_stats = {}, None
        if self._is_indexed():
            indexed = store.read(FILES)
            stale_tables = materialize(
                indexed.join(listing, listing.columns, "anti")
                .select("table_name")
                .distinct()
            )
            files_to_index = listing.join(
                indexed.join(stale_tables, "table_name", "anti"), "file_path", "anti"
            )
            stale_digests = {_table_digest(name) for (name,) in stale_tables.collect()}
            files = files.restricted_to(files_to_index)
            if not stale_digests and files.manifest().isEmpty():
                store.attach()
                return
            partitions = store.describe(RECORDS).folders
            retained_partitions = {
                p: partitions[p]
                for p in partitions
                if p[:_TABLE_DIGEST_LENGTH] not in stale_digests
            }
            retained_stats = store.read(EVIDENCE).join(
                stale_tables, "table_name", "anti"
            )

        partition_key = expr(
            f"left(sha2(table_name, 256), {_TABLE_DIGEST_LENGTH}) || '-{run_id}'"
        )
        records = _flatten_fields(files.records()).withColumn(
            PARTITION_COLUMN, partition_key
        )
        stage_records = partial(
            store.stage, RECORDS, records, "table_name", MAX_OPEN_TABLES
        )
        staged_records, staged_files = run_concurrently(
            self.spark, [stage_records, partial(store.stage, FILES, listing)]
        )
        stats = compute_column_stats(
            _with_fields_array(store.read_staged(staged_records))
        )
        stats = merge_evidence(
            stats if retained_stats is None else stats.unionByName(retained_stats)
        )
        index = replace(
            staged_records, folders={**retained_partitions, **staged_records.folders}
        )
        store.publish([index, store.stage(EVIDENCE, stats), staged_files], run_id)

    def records(self, table: str | None = None) -> DataFrame:
        """Return the indexed records for ``table``, or for all tables if omitted."""
        return indexed_records(self.spark, self.database, table)

    def tables(self) -> list[FileTable]:
        metadata = self.store.root.read_note(_METADATA_FILE) or {}
        return [
            FileTable(
                TableSpec.from_dict(entry["table"]),
                tuple(entry["header"]),
                entry.get("takes_headerless", False),
            )
            for entry in metadata.values()
        ]

    def publish(self, tables: Sequence[FileTable]) -> None:
        """Publish ``tables`` as views, replacing all previously published tables."""
        metadata = {
            table.spec.name: {
                "table": table.spec.as_dict(),
                "header": table.header,
                "takes_headerless": table.takes_headerless,
            }
            for table in tables
        }
        for existing in self.tables():
            if existing.spec.name not in metadata:
                self.spark.sql(
                    f"DROP VIEW IF EXISTS {quoted(self.database, existing.spec.name)}"
                )
        self.store.root.write_note(_METADATA_FILE, metadata)
        self._create_views(tables)

    def attach(self) -> None:
        """Re-register the published tables in a session that starts with an empty catalog."""
        self.store.attach()
        self._create_views(self.tables())

    def _is_indexed(self) -> bool:
        """Return whether the index exists and the last run that modified it completed."""
        return self.store.exists(FILES) and self.store.has_load(
            RECORDS, self.store.describe(FILES).load_id
        )

    def _create_views(self, tables: Sequence[FileTable]) -> None:
        run_concurrently(
            self.spark,
            [partial(self.spark.sql, self._view_statement(table)) for table in tables],
        )

    def _view_statement(self, table: FileTable) -> str:
        columns = ", ".join(
            f"{field.format.read_sql(_field_sql(position))} AS {quoted(field.name)}"
            for position, field in enumerate(table.spec.fields)
        )
        base_query = (
            f"SELECT {columns}, r.{BATCH_COLUMN} FROM {quoted(self.store.database, RECORDS)} r"
            f" WHERE {_partition_filter_sql(table.spec.name)} AND NOT is_ragged"
        )
        query = f"{base_query} AND {has_header_sql(table.header)} AND record_no >= {int(table.spec.headed)}"
        if table.takes_headerless:
            header_matches = (
                f"lower({_field_sql(i)}) <=> {sql_text(name)}"
                for i, name in enumerate(table.header)
            )
            is_data = f"NOT ({' AND '.join(header_matches)})"
            query += (
                f" AND {is_data} UNION ALL {base_query} AND {is_data} AND field_count = {len(table.header)}"
                f" AND NOT {has_header_sql(table.header)}"
                f" AND r.file_path IN (SELECT file_path FROM {quoted(self.store.database, HEADERLESS_FILES)})"
            )
        return f"CREATE OR REPLACE VIEW {quoted(self.database, table.spec.name)} AS {query}"


def is_crawled(spark: SparkSession, database: str) -> bool:
    """Return whether ``database`` is a :class:`Catalog`, meaning its raw field values are available."""
    return spark.catalog.tableExists(quoted(_storage_database_name(database), FILES))


def indexed_files(spark: SparkSession, database: str) -> DataFrame:
    """Return the ``file_path`` and ``table_name`` of every indexed file, including those not exposed by a view."""
    return spark.table(quoted(_storage_database_name(database), FILES))


def indexed_records(
    spark: SparkSession, database: str, table: str | None = None
) -> DataFrame:
    """Return the indexed records and their raw ``fields`` for ``table``, or for all tables if omitted."""
    records = spark.table(quoted(_storage_database_name(database), RECORDS))
    return _with_fields_array(
        records if table is None else records.filter(_partition_filter_sql(table))
    )


def catalog_table_names(spark: SparkSession, database: str) -> list[str]:
    """Return the sorted names of the non-temporary tables and views in any database."""
    tables = spark.sql(f"SHOW TABLES IN {quoted(database)}").collect()
    return sorted(table.tableName for table in tables if not table.isTemporary)


def catalog_scan(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a catalog table, dropping the internal partition column."""
    return spark.table(quoted(database, table)).drop(PARTITION_COLUMN)


def _storage_database_name(database: str) -> str:
    return f"{database}_store"


def _table_digest(table: str) -> str:
    """Return the name prefix of a table's index partitions. Each crawl may add one partition."""
    return hashlib.sha256(table.encode()).hexdigest()[:_TABLE_DIGEST_LENGTH]


def _partition_filter_sql(table: str) -> str:
    return f"startswith({PARTITION_COLUMN}, '{_table_digest(table)}')"


def _field_sql(position: int) -> str:
    return (
        f"r.field_{position}"
        if position < NUM_FIELD_COLUMNS
        else f"get(r.more_fields, {position - NUM_FIELD_COLUMNS})"
    )


def _flatten_fields(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        *_RECORD_COLUMNS,
        "size(fields) AS field_count",
        *(
            f"get(fields, {position}) AS field_{position}"
            for position in range(NUM_FIELD_COLUMNS)
        ),
        f"slice(fields, {NUM_FIELD_COLUMNS + 1}, size(fields)) AS more_fields",
    )


def _with_fields_array(index: DataFrame) -> DataFrame:
    columns = ", ".join(f"field_{position}" for position in range(NUM_FIELD_COLUMNS))
    # A single-row explode builds the array once, instead of inlining it into every filter that uses it.
    fields = f"explode(array(slice(array({columns}), 1, field_count) || more_fields)) AS fields"
    return index.selectExpr(*_RECORD_COLUMNS, fields)
