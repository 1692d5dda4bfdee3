"""Star schema modelling: key and date cleaning, deduplication, dimensions and the sales fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydock.operators import cleaning, identity, imputation
from tallydock.operators.frames import stack_tables
from tallydock.plans import star
from tallydock.queries.data_folder import DataFolder
from tallydock.sinks.warehouse import Warehouse
from tallydock.tables import BATCH_COLUMN, COUNTRIES, CUSTOMERS, SALE_KEY, SALES


def clean_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the customer and country string IDs as integers, dropping embedded header rows."""
    data = DataFolder(spark, data_dir)
    columns = ("col0 AS raw_id", "clean_id", "outcome", "col1", BATCH_COLUMN)
    names = (CUSTOMERS.name, COUNTRIES.name)
    return stack_tables(
        {
            name: cleaning.clean_keys(data.table(name), "col0").selectExpr(*columns)
            for name in names
        }
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales, rates and costs with typed date columns and report how each distinct string was parsed."""
    data = DataFolder(spark, data_dir)
    tables = {table: data.table(table.name) for table in star.DATE_COLUMNS}
    return star.build_dated_tables(Warehouse.scratch(spark), tables)


def latest_sales_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered and corrected sales, keeping the latest record for each sale."""
    return cleaning.get_latest_records(
        DataFolder(spark, data_dir).table(SALES.name), SALE_KEY
    )


def build_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer dimension, with one current row per integer ID."""
    return star.build_customer_dimension(
        Warehouse.scratch(spark), DataFolder(spark, data_dir).table(CUSTOMERS.name)
    )


def customer_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer name history (SCD Type 2), which a full refresh would lose."""
    return star.build_customer_history(
        Warehouse.scratch(spark), DataFolder(spark, data_dir).table(CUSTOMERS.name)
    )


def build_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the location dimension, flagging duplicates that differ only by ID."""
    return star.build_location_dimension(
        Warehouse.scratch(spark), DataFolder(spark, data_dir).table(COUNTRIES.name)
    )


def build_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the product dimension, derived from the denormalized hierarchy in the sales rows."""
    return star.build_product_dimension(
        Warehouse.scratch(spark), DataFolder(spark, data_dir).table(SALES.name)
    )


def build_sales_fact_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the sales fact table with customer, location, and USD revenue and cost at sale-date rates."""
    data = DataFolder(spark, data_dir)
    return star.build_sales_fact(
        Warehouse.scratch(spark), data.table(SALES.name), data.dimensions()
    )


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer name pairs with an edit distance of one as candidates for merging accounts."""
    return identity.find_similar_names(
        DataFolder(spark, data_dir).table(CUSTOMERS.name)
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs into connected components linked by shared current or former names."""
    return identity.resolve_identities(
        DataFolder(spark, data_dir).table(CUSTOMERS.name)
    )


def estimate_sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staging record's reported price and an estimate from a model trained on loaded sales."""
    data = DataFolder(spark, data_dir)
    estimates_df = imputation.estimate_prices(
        data.table(SALES.name), data.table("sales_staging")
    )
    return estimates_df.select("record_id", "stated_price", "estimated_price")


def fill_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categories in staging records using a model trained on loaded sales descriptions."""
    data = DataFolder(spark, data_dir)
    imputed_df = imputation.fill_categories(
        data.table(SALES.name), data.table("sales_staging")
    )
    return imputed_df.select(
        "record_id", "stated_category", "predicted_category", "filled_category"
    )
