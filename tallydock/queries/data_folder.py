"""Expose the snapshots in a data folder as job input sources."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallydock.functions.names import quoted, sql_text
from tallydock.operators.sales import SalesDimensions
from tallydock.plans.star import read_loaded_table
from tallydock.sinks.warehouse import Warehouse
from tallydock.sources.archive import ARCHIVED_FILE_SCHEMA, FileArchive
from tallydock.sources.catalog import Catalog
from tallydock.sources.csv_files import DEFAULT_OPTIONS, ReadOptions
from tallydock.sources.drop_folder import DropFolder
from tallydock.sources.landing import LandingZone
from tallydock.tables import (
    COUNTRIES,
    CUSTOMERS,
    DECLARED_TABLES,
    RATES,
    RAW_RECORD_SCHEMA,
    SALES,
)
from tallydock.workspace import scratch_folder, unique_name

SNAPSHOT_SCHEMAS = {
    "source_files": ARCHIVED_FILE_SCHEMA,
    "partner_files": ARCHIVED_FILE_SCHEMA,
    **{table.name: table.with_batch().plain_schema for table in DECLARED_TABLES},
    "sales_staging": RAW_RECORD_SCHEMA,
    "warehouse_sales": SALES.with_batch().plain_schema,
}

# Incremental jobs replay the files as two deliveries: those before this cutoff, then the rest.
SECOND_DELIVERY_START = datetime(2026, 3, 30)


class DataFolder:
    """Reader for the Parquet snapshots at ``path``, or the declared tables of a warehouse at that path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._warehouse = Warehouse(spark, path)
        self.folder = self._warehouse.root

    def table(self, name: str) -> DataFrame:
        specs_by_name = {table.name: table for table in DECLARED_TABLES}
        if name in specs_by_name and self._warehouse.exists(name):
            return read_loaded_table(self._warehouse, specs_by_name[name])
        return self.spark.read.schema(SNAPSHOT_SCHEMAS[name]).parquet(
            (self.folder / f"{name}.parquet").pattern
        )

    def declared_tables(self) -> dict[str, DataFrame]:
        return {table.name: self.table(table.name) for table in DECLARED_TABLES}

    def dimensions(self, with_customers: bool = True) -> SalesDimensions:
        customers_df = self.table(CUSTOMERS.name) if with_customers else None
        return SalesDimensions.prepare(
            self.table(RATES.name), self.table(COUNTRIES.name), customers_df
        )

    def as_database(self) -> str:
        """Register the declared tables as external tables in a new catalog database, and return its name."""
        database = unique_name("snapshot")
        self.spark.sql(
            f"CREATE DATABASE {database} LOCATION {sql_text(scratch_folder(self.spark, 'snapshot'))}"
        )
        for table in DECLARED_TABLES:
            name = quoted(database, table.name)
            location = sql_text((self.folder / f"{table.name}.parquet").uri)
            self.spark.sql(
                f"CREATE TABLE {name} ({SNAPSHOT_SCHEMAS[table.name]}) USING parquet LOCATION {location}"
            )
        return database

    def archive(self) -> FileArchive:
        return FileArchive(self.table("source_files"))

    def drop_folder(self, *tables: str) -> DropFolder:
        """Unpack the archived files for ``tables`` (all by default) into a new drop folder."""
        return self.archive().only(*tables).unpack(scratch_folder(self.spark, "drop"))

    def landed_files(self, *tables: str) -> DropFolder:
        """Copy the archived CSV files for ``tables`` (all by default) to a new landing zone."""
        return create_scratch_landing_zone(self.spark).land(
            self.archive().only(*tables)
        )


def create_scratch_landing_zone(
    spark: SparkSession, options: ReadOptions = DEFAULT_OPTIONS
) -> LandingZone:
    return LandingZone(spark, scratch_folder(spark, "landing"), options)


def create_scratch_catalog(spark: SparkSession) -> Catalog:
    return Catalog(spark, scratch_folder(spark, "catalog"), unique_name("catalog"))
