"""Schema discovery: crawl files into the catalog and infer column types from their values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallydock.functions.csv_text import ANY_DELIMITER
from tallydock.functions.names import quoted, sql_text
from tallydock.operators import inference
from tallydock.operators.frames import stack_tables, summarize_columns
from tallydock.plans import crawl, evolve
from tallydock.queries.data_folder import (
    SECOND_DELIVERY_START,
    DataFolder,
    create_scratch_catalog,
    create_scratch_landing_zone,
)
from tallydock.sinks.warehouse import Warehouse
from tallydock.sources.catalog import FileTable, catalog_scan, catalog_table_names
from tallydock.sources.csv_files import ReadOptions
from tallydock.tables import DECLARED_TABLES, RATES, SALES, SALES_COLUMNS


def crawl_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the landed files into a catalog and return one row per column of each registered table."""
    catalog = create_scratch_catalog(spark)
    crawl.crawl_catalog(DataFolder(spark, data_dir).landed_files(), catalog)
    return crawl.crawled_columns(catalog)


def crawl_mixed_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl like :func:`crawl_catalog`, but detect each file's delimiter and always use its header row."""
    landing = create_scratch_landing_zone(spark, ReadOptions(delimiters=ANY_DELIMITER))
    catalog = create_scratch_catalog(spark)
    crawl.crawl_catalog(
        landing.land(DataFolder(spark, data_dir).archive()),
        catalog,
        crawl.always_a_header,
    )
    return crawl.crawled_columns(catalog)


def crawl_headers_and_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl with header and date detection, then read each catalog table by name and profile its columns."""
    catalog = create_scratch_catalog(spark)
    crawl.crawl_catalog(
        DataFolder(spark, data_dir).landed_files(),
        catalog,
        find_headers=True,
        find_dates=True,
    )
    names = catalog_table_names(spark, catalog.database)
    summaries = {
        name: _summarize_crawled_columns(catalog_scan(spark, catalog.database, name))
        for name in names
    }
    return stack_tables(
        summaries or {"": _summarize_crawled_columns(spark.range(0)).limit(0)}
    )


def _summarize_crawled_columns(rows: DataFrame) -> DataFrame:
    types = dict(rows.dtypes)
    return summarize_columns(
        rows,
        rows.columns,
        lambda name: {
            "column_type": sql_text(types[name]),
            "table_rows": "count(*)",
            "non_null_values": f"count({quoted(name)})",
            "last_day": (
                f"max({quoted(name)})" if types[name] == "date" else "date(NULL)"
            ),
        },
    )


def recrawl_catalog(
    spark: SparkSession, data_dir: str, since: datetime = SECOND_DELIVERY_START
) -> DataFrame:
    """Report catalog changes after adding the files modified at or after ``since`` and recrawling."""
    first_delivery, second_delivery = (
        DataFolder(spark, data_dir).archive().split_at(since)
    )
    landing = create_scratch_landing_zone(spark)
    catalog = create_scratch_catalog(spark)
    landing.land(first_delivery)
    crawl.crawl_catalog(landing.files(), catalog)
    landing.land(second_delivery)
    return crawl.recrawl(landing.files(), catalog)


def catalog_scan_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the landed exchange rate files with their declared schema and read the table by name."""
    catalog = create_scratch_catalog(spark)
    catalog.index(DataFolder(spark, data_dir).landed_files(RATES.name))
    catalog.publish([FileTable.declared(RATES)])
    return catalog_scan(spark, catalog.database, RATES.name).toDF(
        *RATES.with_batch().plain_names
    )


def evolve_sales_schema(
    spark: SparkSession, data_dir: str, since: datetime = SECOND_DELIVERY_START
) -> DataFrame:
    """Append two sales deliveries, split at ``since``, with schema evolution and return one row per column."""
    warehouse = Warehouse.scratch(spark)
    for delivery_no, delivery in enumerate(
        DataFolder(spark, data_dir).archive().split_at(since), start=1
    ):
        evolve.append_delivery(
            warehouse, SALES.name, delivery, "sales_order_id", f"delivery-{delivery_no}"
        )
    is_declared = col("column_name").isin(*SALES_COLUMNS).alias("declared")
    return evolve.column_history(warehouse, SALES.name).select(
        "column_name",
        is_declared,
        "files",
        "first_batch",
        "non_null_values",
        "null_values",
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each sales staging column from all of its values."""
    return inference.infer_schema(
        DataFolder(spark, data_dir).table("sales_staging"), SALES_COLUMNS
    )


def infer_types_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of nulls, integers, numbers and dates in each sales staging column from a sample."""
    return inference.preview_formats(
        DataFolder(spark, data_dir).table("sales_staging"), SALES_COLUMNS
    )


def infer_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which string columns of the declared tables contain dates and infer their format."""
    tables = DataFolder(spark, data_dir).declared_tables()
    return stack_tables(
        {name: inference.infer_date_columns(df) for name, df in tables.items()}
    )


def derive_target_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive column definitions sized to fit the cataloged data and report where declared widths are exceeded."""
    tables = DataFolder(spark, data_dir).declared_tables()
    widths = {
        table.name: {field.name: field.width for field in table.fields}
        for table in DECLARED_TABLES
    }
    definitions = {
        name: inference.derive_column_definitions(df, widths[name])
        for name, df in tables.items()
    }
    return stack_tables(definitions)


def derive_create_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a ``CREATE TABLE`` statement for each catalog table to avoid handwritten DDL."""
    return inference.create_statements(derive_target_schema(spark, data_dir))
