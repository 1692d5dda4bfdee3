"""Build the star schema for analytics from the loaded source tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tallydock.functions.names import quoted
from tallydock.operators import cleaning, costs, currency, dimensions
from tallydock.operators.frames import stack_tables
from tallydock.operators.sales import SalesDimensions, sales_fact
from tallydock.session import run_concurrently
from tallydock.sinks.warehouse import Warehouse, rejects_table_name
from tallydock.sources.csv_files import CsvFiles
from tallydock.tables import COSTS, COUNTRIES, CUSTOMERS, RATES, SALES, TableSpec

# Maps each table with dates to its (source string column, parsed date column).
DATE_COLUMNS = {
    SALES: ("sales_date", "sale_day"),
    RATES: ("rate_date", "rate_day"),
    COSTS: ("instance_type", "cost_day"),
}


def build_customer_dimension(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Write and return ``dim_customer``; rows without a valid ID go to its rejects table."""
    return _write_dimension(
        warehouse, "dim_customer", dimensions.customer_dimension(customers), customers
    )


def build_customer_history(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Write and return ``dim_customer_history``."""
    return warehouse.store(
        "dim_customer_history", dimensions.customer_name_history(customers)
    )


def build_location_dimension(warehouse: Warehouse, countries: DataFrame) -> DataFrame:
    """Write and return ``dim_location``; rows without a valid ID go to its rejects table."""
    return _write_dimension(
        warehouse, "dim_location", dimensions.location_dimension(countries), countries
    )


def build_product_dimension(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Write and return ``dim_product``."""
    return warehouse.store("dim_product", dimensions.product_dimension(sales))


def build_daily_rates(warehouse: Warehouse, rates: DataFrame) -> DataFrame:
    """Write and return ``daily_rates``."""
    return warehouse.store("daily_rates", currency.daily_rates(rates))


def build_sales_fact(
    warehouse: Warehouse, sales: DataFrame, lookups: SalesDimensions
) -> DataFrame:
    """Write and return ``fact_sales``."""
    return warehouse.store("fact_sales", sales_fact(sales, lookups))


def build_dated_tables(
    warehouse: Warehouse, tables: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Write each table as ``<table>_dated`` with an added parsed date column, and return a parsing summary."""
    dated_dfs = {
        f"{table.name}_dated": cleaning.parse_dates(df, *DATE_COLUMNS[table])
        for table, df in tables.items()
    }
    warehouse.replace_all(dated_dfs)
    stored_tables = zip(tables, map(warehouse.read, dated_dfs), strict=True)
    return stack_tables(
        {
            table.name: cleaning.summarize_date_parsing(df, *DATE_COLUMNS[table])
            for table, df in stored_tables
        }
    )


def build_instance_costs(warehouse: Warehouse, files: CsvFiles) -> DataFrame:
    """Write and return ``instance_costs``: cost reports unpivoted to one row per account, month and instance type."""
    return warehouse.store(
        "instance_costs", costs.unpivot_costs(files.records(COSTS.name))
    )


def build_cost_tables(warehouse: Warehouse, bills: DataFrame) -> DataFrame:
    """Write ``cost_detail`` and ``cost_totals``, and return a reconciliation of the two."""
    detail_df, totals_df = cleaning.split_total_rows(bills, costs.is_total_row())
    warehouse.replace_all({"cost_totals": totals_df, "cost_detail": detail_df})
    return costs.check_column_totals(
        warehouse.read("cost_detail").union(warehouse.read("cost_totals"))
    )


def read_loaded_table(warehouse: Warehouse, table: TableSpec) -> DataFrame:
    """Read a loaded table's declared and batch columns, renamed to the spec's ``plain_names``."""
    stored_spec = table.with_batch()
    return (
        warehouse.read(table.name)
        .selectExpr(*map(quoted, stored_spec.column_names))
        .toDF(*stored_spec.plain_names)
    )


def read_loaded_dimensions(warehouse: Warehouse) -> SalesDimensions:
    """Read the loaded rates, locations and customers, and prepare them for joining to sales."""
    return SalesDimensions.prepare(
        *(
            read_loaded_table(warehouse, table)
            for table in (RATES, COUNTRIES, CUSTOMERS)
        )
    )


def build_star(warehouse: Warehouse) -> None:
    """Build the dimensions, rates, cost tables and sales fact from the source tables loaded in ``warehouse``."""
    builders = [
        (build_customer_dimension, CUSTOMERS),
        (build_customer_history, CUSTOMERS),
        (build_location_dimension, COUNTRIES),
        (build_product_dimension, SALES),
        (build_daily_rates, RATES),
        (build_cost_tables, COSTS),
        (partial(build_sales_fact, lookups=read_loaded_dimensions(warehouse)), SALES),
    ]
    tasks = [
        partial(build, warehouse, read_loaded_table(warehouse, source))
        for build, source in builders
    ]
    run_concurrently(warehouse.spark, tasks)


def _write_dimension(
    warehouse: Warehouse, name: str, dimension_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    warehouse.replace_all(
        {
            rejects_table_name(name): dimensions.find_invalid_id_rows(source_df),
            name: dimension_df,
        }
    )
    return warehouse.read(name)
