"""Data quality checks on loaded data: source reconciliation, key validation and column profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydock.operators import dimensions, file_audit, profiling, reconcile
from tallydock.operators.frames import stack_tables
from tallydock.plans import ingest, load
from tallydock.queries.data_folder import DataFolder
from tallydock.sinks.warehouse import Warehouse, rejects_table_name
from tallydock.sources.csv_files import CsvFiles
from tallydock.tables import (
    BATCH_COLUMN,
    COUNTRIES,
    CUSTOMERS,
    DECLARED_TABLES,
    SALE_KEY,
    SALES,
    SALES_COLUMNS,
)

CANDIDATE_KEYS = (
    ("serial",),
    ("sales_order_id",),
    ("sales_order_id", "sku"),
    SALE_KEY,
    (*SALE_KEY, BATCH_COLUMN),
)
ENTITY_COLUMNS = ("sku", "customer_id", "sales_order_id", "serial")
KEY_COLUMNS = ("customer_id", "country_id", "sales_order_id", "serial", "sku", "bin_id")
PRICE_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
AUDIT_SAMPLE_SIZE = 100


def check_record_counts(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Compare each table's source line count with its target row count. If ``strict``, raise on a mismatch."""
    data = DataFolder(spark, data_dir)
    counts_df = reconcile.target_counts(spark, data.declared_tables())
    return ingest.check_record_counts(
        data.archive(), counts_df, ingest.uncountable(DECLARED_TABLES), strict
    )


def explain_count_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files, then break down each table's difference between line and row counts by cause."""
    files = DataFolder(spark, data_dir).archive()
    return ingest.explain_count_gaps(files, _load_scratch_warehouse(spark, files))


def summarize_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files, then count the rejected records by table and reason, with the first occurrence of each."""
    warehouse = _load_scratch_warehouse(spark, DataFolder(spark, data_dir).archive())
    rejects = {
        table.name: warehouse.read(rejects_table_name(table.name))
        for table in DECLARED_TABLES
    }
    return file_audit.summarize_rejects(stack_tables(rejects))


def reconcile_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile rows and units between the source and the warehouse for each sales batch."""
    data = DataFolder(spark, data_dir)
    return reconcile.reconcile_batches(
        data.table(SALES.name), data.table("warehouse_sales"), {"units": "quantity"}
    )


def diff_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales rows that are missing, duplicated or modified in the warehouse."""
    data = DataFolder(spark, data_dir)
    return reconcile.diff_rows(data.table(SALES.name), data.table("warehouse_sales"))


def find_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and location IDs in sales with no dimension row, or one that matches only after unwrapping."""
    data = DataFolder(spark, data_dir)
    dimension_dfs = {
        "customer_id": data.table(CUSTOMERS.name),
        "country_id": data.table(COUNTRIES.name),
    }
    return dimensions.orphan_keys(data.table(SALES.name), dimension_dfs)


def check_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which column sets could serve as the sales table's merge key."""
    return profiling.check_candidate_keys(
        DataFolder(spark, data_dir).table(SALES.name), CANDIDATE_KEYS, SALES_COLUMNS
    )


def batch_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sales batches with unusually low or high volume, and count late-arriving rows per batch."""
    return profiling.check_batch_health(
        DataFolder(spark, data_dir).table(SALES.name), "sales_date"
    )


def profile_sales_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of each raw sales column to show what needs cleaning."""
    return profiling.profile_text_columns(
        DataFolder(spark, data_dir).table("sales_staging"), SALES_COLUMNS
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of products, customers, orders and devices, per batch and overall."""
    return profiling.estimate_distinct_values(
        DataFolder(spark, data_dir).table(SALES.name), ENTITY_COLUMNS
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per currency and category, for setting thresholds that catch mistyped prices."""
    sales_df = DataFolder(spark, data_dir).table(SALES.name)
    group_columns = ["sold_currency", "category"]
    quantiles_df = profiling.estimate_quantiles(
        sales_df, group_columns, "price_sold_per_device", PRICE_QUANTILES
    )
    return quantiles_df.withColumnRenamed("value_count", "priced_rows")


def frequent_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values in each key column to detect placeholder IDs and keys too skewed to partition by."""
    return profiling.frequent_values(
        DataFolder(spark, data_dir).table(SALES.name), KEY_COLUMNS
    )


def audit_sample_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of each batch's raw records for manual review."""
    sample_df = profiling.sample_for_audit(
        DataFolder(spark, data_dir).table("sales_staging"),
        "record_id",
        AUDIT_SAMPLE_SIZE,
    )
    return sample_df.select(
        "record_id", BATCH_COLUMN, "draw_no", "batch_rows", *SALES_COLUMNS
    )


def _load_scratch_warehouse(spark: SparkSession, files: CsvFiles) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    load.load_files(files, warehouse, DECLARED_TABLES)
    return warehouse
