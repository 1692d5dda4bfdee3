"""Build dimension tables with named columns and integer keys from exports loaded by position."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    trim,
    upper,
    when,
)

from tallydock.functions.values import ID, INTEGER
from tallydock.operators.frames import union_all
from tallydock.operators.scaling import max_row_per_key, with_group_totals
from tallydock.tables import BATCH_COLUMN, PRODUCT_HIERARCHY

LOCATION_COLUMNS = ("city", "country", "sales_channel")


def find_invalid_id_rows(export: DataFrame) -> DataFrame:
    """Return rows without a valid id: header rows and rows whose id is malformed or null."""
    return export.filter(~ID.accepts("col0"))


def customer_rows(customers: DataFrame) -> DataFrame:
    """Return the ``customer_id``, ``customer_name`` and batch of every row with a valid id."""
    df = customers.select(ID.read("col0"), "col1", BATCH_COLUMN).toDF(
        "customer_id", "customer_name", BATCH_COLUMN
    )
    return df.filter("customer_id IS NOT NULL")


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Return one row per customer, with the name from its latest batch."""
    return max_row_per_key(
        customer_rows(customers),
        ["customer_id"],
        [BATCH_COLUMN],
        F.min(BATCH_COLUMN).alias("first_batch"),
        F.max(BATCH_COLUMN).alias("last_batch"),
        count("*").alias("source_rows"),
    ).drop(BATCH_COLUMN)


def customer_name_history(customers: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension with one row per version of a customer's name.

    Rows are deduplicated by customer and batch before the window functions run.
    """
    names = (
        customer_rows(customers)
        .groupBy("customer_id", BATCH_COLUMN)
        .agg(F.max("customer_name").alias("customer_name"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy(BATCH_COLUMN)
    is_first = row_number().over(customer_window) == 1
    is_renamed = (
        ~lag("customer_name").over(customer_window).eqNullSafe(col("customer_name"))
    )
    next_change = lead(BATCH_COLUMN).over(customer_window)
    return (
        names.withColumn("starts_version", is_first | is_renamed)
        .filter("starts_version")
        .select(
            "customer_id",
            row_number().over(customer_window).alias("version_no"),
            "customer_name",
            col(BATCH_COLUMN).alias("valid_from"),
            next_change.alias("valid_to"),
            next_change.isNull().alias("is_current"),
        )
    )


def current_locations(countries: DataFrame) -> DataFrame:
    """Return one row per ``country_id``, with the city, country and channel from its latest batch."""
    df = countries.select(ID.read("col0"), "col1", "col2", "col3", BATCH_COLUMN)
    locations = df.toDF("country_id", *LOCATION_COLUMNS, BATCH_COLUMN).filter(
        "country_id IS NOT NULL"
    )
    return max_row_per_key(locations, ["country_id"], [BATCH_COLUMN]).drop(BATCH_COLUMN)


def location_dimension(countries: DataFrame) -> DataFrame:
    """Return the current locations. Duplicates that differ only by id share a ``same_as_id``."""
    aggregations = {"same_as_id": ("min", col("country_id"))}
    return with_group_totals(
        current_locations(countries), LOCATION_COLUMNS, "country_id", aggregations
    )


def product_dimension(sales: DataFrame) -> DataFrame:
    """Return one row per SKU, with its most frequent hierarchy and counts of total and matching sales."""
    hierarchy_counts = (
        sales.withColumn("sku", upper(trim("sku")))
        .filter("sku != ''")
        .groupBy("sku", *PRODUCT_HIERARCHY)
        .agg(count("*").alias("agreeing_rows"))
    )
    aggregations = F.sum("agreeing_rows").alias("sale_rows"), count("*").alias(
        "hierarchies"
    )
    return max_row_per_key(
        hierarchy_counts, ["sku"], ["agreeing_rows"], *aggregations
    ).select("sku", *PRODUCT_HIERARCHY, "sale_rows", "agreeing_rows", "hierarchies")


def orphan_keys(sales: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return the foreign keys in ``sales`` that an inner join to the raw dimension exports would drop.

    ``dimensions`` maps each join key column to its export. Both sides are aggregated to one row per
    key before the join.
    """
    sales_keys = (
        sales.unpivot([BATCH_COLUMN], list(dimensions), "key_column", "key_value")
        .groupBy("key_column", "key_value")
        .agg(
            count("*").alias("sale_rows"),
            F.min(BATCH_COLUMN).alias("first_batch"),
            F.max(BATCH_COLUMN).alias("last_batch"),
        )
    )
    export_keys = union_all(
        export.select(lit(key), ID.read("col0"), INTEGER.accepts("col0")).toDF(
            "key_column", "key_value", "is_bare"
        )
        for key, export in dimensions.items()
    )
    dimension_keys = export_keys.groupBy("key_column", "key_value").agg(
        bool_or("is_bare").alias("is_sound")
    )
    problem = (
        when(col("key_value").isNull(), "null_key")
        .when(col("is_sound").isNull(), "unknown")
        .otherwise("wrapped_only")
    )
    return (
        sales_keys.join(dimension_keys, ["key_column", "key_value"], "left")
        .filter("is_sound IS NOT TRUE")
        .select(
            "key_column",
            "key_value",
            problem.alias("problem"),
            "sale_rows",
            "first_batch",
            "last_batch",
        )
    )
