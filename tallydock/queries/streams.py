"""Replay the snapshot through the streaming jobs as separate deliveries, restarting the job for each."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallydock.queries.data_folder import (
    SECOND_DELIVERY_START,
    DataFolder,
    create_scratch_landing_zone,
)
from tallydock.sinks.warehouse import Warehouse
from tallydock.streaming import files, sales
from tallydock.tables import BATCH_COLUMN, SALES
from tallydock.workspace import scratch_folder

# Raw records are replayed as two deliveries: the batches before this one, then the rest.
SECOND_RECORD_DELIVERY_START = "2026-02-01"


def load_new_files(
    spark: SparkSession, data_dir: str, since: datetime = SECOND_DELIVERY_START
) -> DataFrame:
    """Run the sales load per delivery, then with no new files; return each file's run number and row count."""
    landing = create_scratch_landing_zone(spark)
    warehouse = Warehouse.scratch(spark)
    for delivery in DataFolder(spark, data_dir).archive().split_at(since):
        landing.land(delivery)
        files.load_incremental(landing, warehouse, SALES)
    files.load_incremental(landing, warehouse, SALES)
    return (
        warehouse.read(SALES.name)
        .groupBy("file_path", BATCH_COLUMN, "run_no")
        .agg(count("*").alias("loaded_rows"))
    )


def stream_track_schemas(
    spark: SparkSession, data_dir: str, since: datetime = SECOND_DELIVERY_START
) -> DataFrame:
    """Return each table's distinct headers and their column types, updated incrementally from new files."""
    landing = create_scratch_landing_zone(spark)
    warehouse = Warehouse.scratch(spark)
    for delivery in DataFolder(spark, data_dir).archive().split_at(since):
        landing.land(delivery)
        files.track_schemas(landing, warehouse)
    return files.read_schema_registry(warehouse)


def stream_validate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming records to the warehouse or quarantine, and return hourly ingestion counts."""
    return _replay_stream(spark, data_dir, sales.validate_sales).read(
        sales.HOURLY_INTAKE
    )


def stream_upsert_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected records, and return the current state of each sale."""
    current_df = _replay_stream(spark, data_dir, sales.upsert_sales).read(
        sales.CURRENT_SALES
    )
    return current_df.select(
        "sales_order_id",
        "serial",
        "record_id",
        "status",
        "sold_currency",
        "price_sold_per_device",
        "quantity",
    )


def stream_drop_resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales records, regardless of how often or how late they are resent."""
    return _replay_stream(spark, data_dir, sales.drop_resent_records).read(
        sales.FIRST_SEEN_RECORDS
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by day and currency, updating totals as late records arrive."""
    return _replay_stream(spark, data_dir, sales.total_daily_sales).read(
        sales.DAILY_SALES
    )


def stream_enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming record with its customer, country and revenue in USD."""
    job = partial(
        sales.enrich_sales, dimensions=DataFolder(spark, data_dir).dimensions()
    )
    return _replay_stream(spark, data_dir, job).read(sales.ENRICHED_SALES)


def _replay_stream(
    spark: SparkSession, data_dir: str, job: Callable[[DataFrame, Warehouse], None]
) -> Warehouse:
    staging_df = DataFolder(spark, data_dir).table("sales_staging")
    input_dir = scratch_folder(spark, "inbox")
    warehouse = Warehouse.scratch(spark)
    is_first_delivery = col(BATCH_COLUMN) < SECOND_RECORD_DELIVERY_START
    for delivery_df in (
        staging_df.filter(is_first_delivery),
        staging_df.filter(~is_first_delivery),
    ):
        delivery_df.write.mode("append").parquet(input_dir)
        job(sales.read_record_stream(spark, input_dir), warehouse)
    return warehouse
