"""A warehouse of external Parquet tables in one catalog database, updated by stage-then-publish.

Overwriting a table in place loses data if the write fails. Instead, rows are always *staged* in a new
folder, and the table is pointed at it only after the write succeeds. The location is stored
twice: in the Spark catalog, for SQL users, and in a metadata file beside the data, so that a new session
can find the table even without a metastore::

    <root>/<table>/_table.json
    <root>/<table>/write_<id>/[load_part=<partition>/]part-*.parquet

Files are never deleted, so concurrent readers are unaffected. :meth:`Warehouse.retired_folders`
lists the folders that a retention policy can delete. Each table supports only one writer at a time.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType

from tallydock.functions.names import quoted, sql_text
from tallydock.session import (
    MAX_OPEN_WRITERS,
    run_concurrently,
    concurrent_output_writers,
)
from tallydock.storage import Folder
from tallydock.tables import BATCH_COLUMN
from tallydock.workspace import scratch_folder, unique_name

# Partition column for tables whose partitions can be replaced or added individually.
PARTITION_COLUMN = "load_part"

_UNPARTITIONED = ""
_MERGED = "_merged"
_METADATA_FILE = "_table.json"


def partition_name_sql(value: str) -> str:
    """Return SQL for a value's partition name: the value if it is safe on any file system, otherwise its hash."""
    is_path_safe = rf"{value} RLIKE r'\A[a-z0-9][a-z0-9._-]{{0,79}}\z'"
    return f"IF({is_path_safe}, {value}, concat_ws('', '_', sha2({value}, 256)))"


def rejects_table_name(table: str) -> str:
    """Return the name of the table that stores rejected rows and reject reasons for ``table``."""
    return f"{table}_rejects"


def escape_reserved_column(column: str) -> str:
    """Append ``_`` to a source column name if it could collide with a column added during loading."""
    return (
        f"{column}_"
        if column.rstrip("_") in (BATCH_COLUMN, PARTITION_COLUMN)
        else column
    )


@dataclass(frozen=True)
class TableFiles:
    """The file layout of a staged or published table.

    ``folders`` maps each partition to its folder under the warehouse root. Partitions are keyed by
    ``split_by`` value or by appended load ID. ``merged_loads`` records the IDs of loads that have
    been compacted.
    """

    name: str
    schema: StructType
    folders: Mapping[str, str]
    split_by: str | None = None
    load_id: str | None = None
    merged_loads: Sequence[str] = ()


class Warehouse:
    """Manage the tables under ``root``, registering them in the Spark catalog if ``database`` is given."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = Folder.at(spark, root)
        self.database = database
        self._registered: dict[str, TableFiles] = {}
        if database is not None:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {sql_text(self.root.uri)}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession, database: str | None = None) -> Warehouse:
        """Create an empty, isolated warehouse in the shared folder for intermediate or trial tables."""
        return cls(spark, scratch_folder(spark, "warehouse"), database)

    def table_names(self) -> list[str]:
        entries = self.root.entries() if self.root.exists() else []
        return sorted(
            entry.path
            for entry in entries
            if not entry.is_file and (self.root / entry.path).exists(_METADATA_FILE)
        )

    def exists(self, name: str) -> bool:
        return self._home(name).exists(_METADATA_FILE)

    def describe(self, name: str) -> TableFiles:
        """Return the metadata of a table's currently published version."""
        metadata = self._home(name).read_note(_METADATA_FILE)
        if metadata is None:
            raise LookupError(f"There is no table {name} in {self.root.uri}")
        return TableFiles(
            **{**metadata, "schema": StructType.fromJson(metadata["schema"])}
        )

    def has_load(self, name: str, load_id: str) -> bool:
        """Return whether ``load_id`` last replaced the table or has been appended to it.

        The ID is published atomically with the rows, so they stay consistent after a crash.
        """
        if not self.exists(name):
            return False
        table = self.describe(name)
        return load_id in (table.load_id, *table.merged_loads) or (
            table.split_by is None and load_id in table.folders
        )

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of a table or selected partitions; later writes don't affect the result."""
        return self.read_staged(self.describe(name), partitions)

    def read_staged(
        self, table: TableFiles, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table's files, whether or not they have been published."""
        selected_partitions = (
            table.folders.keys()
            if partitions is None
            else table.folders.keys() & set(partitions)
        )
        paths = [
            (self.root / table.folders[partition]).pattern
            for partition in sorted(selected_partitions)
        ]
        if not paths:
            return self.spark.createDataFrame([], table.schema).limit(0)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def stage(
        self,
        name: str,
        df: DataFrame,
        split_by: str | None = None,
        max_open_writers: int = MAX_OPEN_WRITERS,
    ) -> TableFiles:
        """Write ``df`` to a staging folder, optionally partitioned by ``split_by``.

        If ``df`` already has ``PARTITION_COLUMN``, a partitioned write uses that finer-grained column instead.
        Tasks that write at most ``max_open_writers`` partitions skip sorting.
        """
        folder = self._new_folder(name)
        if split_by is None:
            df.write.parquet((self.root / folder).uri)
            return TableFiles(
                name, _to_storage_schema(df.schema), {_UNPARTITIONED: folder}
            )
        partition_expr = expr(
            PARTITION_COLUMN
            if PARTITION_COLUMN in df.columns
            else partition_name_sql(quoted(split_by))
        )
        folders = self._write_parts(folder, df, partition_expr, max_open_writers)
        return TableFiles(
            name,
            _to_storage_schema(df.drop(PARTITION_COLUMN).schema),
            folders,
            split_by,
        )

    def stage_routed(
        self, df: DataFrame, route: Column, table_columns: Mapping[str, Sequence[str]]
    ) -> list[TableFiles]:
        """Stage the tables in ``table_columns`` in one pass; ``route`` gives each row's target table."""
        *_, last_table = table_columns
        folder = self._new_folder(last_table)
        self._write_parts(folder, df, route)
        staged = []
        for name, columns in table_columns.items():
            partition_path = f"{folder}/{PARTITION_COLUMN}={name}"
            (self.root / partition_path).create()
            staged.append(
                TableFiles(
                    name,
                    _to_storage_schema(df.schema[column] for column in columns),
                    {_UNPARTITIONED: partition_path},
                )
            )
        return staged

    def publish(self, staged: Iterable[TableFiles], load_id: str | None = None) -> None:
        """Publish staged tables in order, replacing their existing contents."""
        for table in staged:
            self._register(table)
            # Write the metadata last: a job that fails before this point is rerun and registers the table again.
            metadata = {
                **vars(table),
                "schema": table.schema.jsonValue(),
                "load_id": load_id,
            }
            self._home(table.name).write_note(_METADATA_FILE, metadata)

    def publish_appended(self, staged: Iterable[TableFiles], load_id: str) -> None:
        """Append staged rows to their tables in order, skipping tables that already contain ``load_id``.

        New columns are merged into the schema and read as null for existing rows.
        """
        for staged_table in staged:
            name = staged_table.name
            new_folders = {load_id: staged_table.folders[_UNPARTITIONED]}
            if not self.exists(name):
                self.publish([replace(staged_table, folders=new_folders)], load_id)
            elif not self.has_load(name, load_id):
                current = self.describe(name)
                if current.split_by is not None:
                    raise ValueError(
                        f"Table {name} is stored by {current.split_by}; replace its parts instead"
                    )
                updated = replace(
                    current,
                    schema=_merge_schemas(current.schema, staged_table.schema),
                    folders={**current.folders, **new_folders},
                )
                self.publish([updated], load_id)

    def replace(
        self,
        name: str,
        df: DataFrame,
        split_by: str | None = None,
        load_id: str | None = None,
    ) -> None:
        """Overwrite a table with ``df``. If the write fails, the existing table is unchanged."""
        self.publish([self.stage(name, df, split_by)], load_id)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.replace(name, df)
        return self.read(name)

    def stage_all(self, tables: Mapping[str, DataFrame]) -> list[TableFiles]:
        """Stage several tables concurrently."""
        return run_concurrently(
            self.spark, [partial(self.stage, name, df) for name, df in tables.items()]
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables, in order, but only if every write succeeds."""
        self.publish(self.stage_all(tables))

    def replace_parts(
        self, name: str, partitions: Collection[str], df: DataFrame
    ) -> None:
        """Overwrite the given partitions with ``df``, dropping any that receive no rows.

        If ``df`` has its own ``PARTITION_COLUMN``, it may also add new partitions.
        """
        table = self.describe(name)
        target_partitions = set(partitions)
        if table.split_by is None:
            raise ValueError(f"Table {name} isn't stored in parts")
        partition_fields = [
            field for field in df.schema if field.name == PARTITION_COLUMN
        ]
        staged_folders = self.stage(
            name, df.to(StructType([*table.schema, *partition_fields])), table.split_by
        ).folders
        if (
            unexpected_partitions := (
                staged_folders.keys() & table.folders.keys()
                if PARTITION_COLUMN in df.columns
                else staged_folders.keys()
            )
            - target_partitions
        ):
            raise ValueError(
                f"Rows for {name} fall outside the parts being replaced: {sorted(unexpected_partitions)}"
            )
        unchanged_folders = {
            partition: folder
            for partition, folder in table.folders.items()
            if partition not in target_partitions
        }
        self.publish([replace(table, folders={**unchanged_folders, **staged_folders})])

    def append(self, name: str, df: DataFrame, load_id: str) -> bool:
        """Append ``df`` idempotently. Return True if appended, or False if ``load_id`` was already loaded."""
        if self.has_load(name, load_id):
            return False
        self.publish_appended([self.stage(name, df)], load_id)
        return True

    def compact(self, name: str) -> None:
        """Rewrite the loads appended since the last compaction as one partition with well-sized files."""
        table = self.describe(name)
        load_ids = [
            partition
            for partition in table.folders
            if partition != _UNPARTITIONED and not partition.startswith(_MERGED)
        ]
        if table.split_by is not None or len(load_ids) < 2:
            return
        compacted_folder = self.stage(
            name, self.read_staged(table, load_ids).hint("rebalance")
        ).folders[_UNPARTITIONED]
        unchanged_folders = {
            partition: table.folders[partition]
            for partition in table.folders.keys() - load_ids
        }
        folders = {**unchanged_folders, unique_name(_MERGED): compacted_folder}
        merged_loads = [*table.merged_loads, *load_ids]
        self.publish(
            [replace(table, folders=folders, merged_loads=merged_loads)], table.load_id
        )

    def attach(self) -> None:
        """Register every table in the Spark catalog, for a session whose catalog starts empty."""
        for name in self.table_names():
            self._register(self.describe(name))

    def retired_folders(self) -> list[str]:
        """List unreferenced folders left by replaced or failed writes. Call only while no load is running."""
        names = self.table_names()
        active_folders = {
            folder for name in names for folder in self.describe(name).folders.values()
        }
        parent_folders = {*names, *map(posixpath.dirname, active_folders)}
        folders = {
            entry.path
            for parent in parent_folders
            for entry in self.root.entries(parent)
            if not entry.is_file
        }
        return sorted(
            (self.root / folder).uri
            for folder in folders - active_folders - parent_folders
        )

    def _home(self, name: str) -> Folder:
        return self.root / _validate_name(name)

    def _new_folder(self, name: str) -> str:
        return f"{_validate_name(name)}/{unique_name('write')}"

    def _write_parts(
        self,
        folder: str,
        df: DataFrame,
        partition_expr: Column,
        max_open_writers: int = MAX_OPEN_WRITERS,
    ) -> dict[str, str]:
        with concurrent_output_writers(df.sparkSession, max_open_writers):
            df.withColumn(PARTITION_COLUMN, partition_expr).write.partitionBy(
                PARTITION_COLUMN
            ).parquet((self.root / folder).uri)
        partition_paths = (
            entry.path
            for entry in self.root.entries(folder)
            if f"/{PARTITION_COLUMN}=" in entry.path
        )
        return {path.partition("=")[2]: path for path in partition_paths}

    def _register(self, table: TableFiles) -> None:
        """Point the catalog table at new files. The table is external, so dropping it deletes no data."""
        if self.database is None:
            return
        name = quoted(self.database, table.name)
        if not self.spark.catalog.tableExists(name):
            self._create_table(name, table)
        elif (
            list(table.folders) == [_UNPARTITIONED]
            and self.spark.table(name).schema == table.schema
        ):
            self.spark.sql(
                f"ALTER TABLE {name} SET {self._location(table.folders[_UNPARTITIONED])}"
            )
        elif (new_partitions := self._added_parts(name, table)) is not None:
            self._add_parts(name, new_partitions)
        else:
            staging_name = quoted(self.database, unique_name("staged"))
            self._create_table(staging_name, table)
            self.spark.sql(f"DROP TABLE {name}")
            self.spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")
        self._registered[name] = table

    def _added_parts(self, name: str, table: TableFiles) -> dict[str, str] | None:
        """Return the new partitions if changes since this instance registered the table are append-only, else None."""
        previous = self._registered.get(name)
        if (
            previous is None
            or previous.schema != table.schema
            or list(previous.folders) == [_UNPARTITIONED]
        ):
            return None
        is_append_only = previous.folders.items() <= table.folders.items()
        return (
            dict(table.folders.items() - previous.folders.items())
            if is_append_only
            else None
        )

    def _create_table(self, name: str, table: TableFiles) -> None:
        if list(table.folders) == [_UNPARTITIONED]:
            self.spark.catalog.createTable(
                name,
                (self.root / table.folders[_UNPARTITIONED]).uri,
                "parquet",
                table.schema,
            )
            return
        columns_ddl = StructType(
            [*table.schema, StructField(PARTITION_COLUMN, StringType())]
        ).toDDL()
        self.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet PARTITIONED BY ({PARTITION_COLUMN}) {self._location(table.name)}"
        )
        self._add_parts(name, table.folders)

    def _add_parts(self, name: str, folders: Mapping[str, str]) -> None:
        partition_specs = [
            f"PARTITION ({PARTITION_COLUMN} = {sql_text(partition or '_')}) {self._location(folder)}"
            for partition, folder in folders.items()
        ]
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )

    def _location(self, folder: str) -> str:
        return f"LOCATION {sql_text((self.root / folder).uri)}"


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[a-z0-9_]+", name):
        raise ValueError(f"A table name may hold only a-z, 0-9 and _, unlike {name!r}")
    return name


def _to_storage_schema(fields: Iterable[StructField]) -> StructType:
    return StructType(
        [StructField(field.name, field.dataType) for field in fields]
    ).toNullable()


def _merge_schemas(
    existing_schema: StructType, incoming_schema: StructType
) -> StructType:
    fields = {field.name: field for field in existing_schema}
    for field in incoming_schema:
        existing_field = fields.setdefault(field.name, field)
        if existing_field.dataType != field.dataType:
            raise TypeError(
                f"Can't append {field.simpleString()} to {existing_field.simpleString()}"
            )
    return StructType(list(fields.values()))
