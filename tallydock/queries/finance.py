"""Financial reports: exchange rates, sales in USD and database costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydock.operators import costs, currency, sales
from tallydock.plans import star
from tallydock.queries.data_folder import DataFolder
from tallydock.sinks.warehouse import Warehouse
from tallydock.tables import COSTS, RATES, SALES


def fx_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily exchange rates for every currency pair in both directions."""
    return star.build_daily_rates(
        Warehouse.scratch(spark), DataFolder(spark, data_dir).table(RATES.name)
    )


def fx_cross_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cross rate with its USD-implied rate to detect mistyped or low-precision quotes."""
    return currency.check_cross_rates(DataFolder(spark, data_dir).table(RATES.name))


def fx_fill_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's rate per quote date, deriving missing rates through intermediate currencies."""
    return currency.fill_missing_rates(DataFolder(spark, data_dir).table(RATES.name))


def monthly_margin_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue, cost and margin in USD by country and sales channel."""
    data = DataFolder(spark, data_dir)
    return sales.monthly_margin(
        data.table(SALES.name), data.dimensions(with_customers=False)
    )


def product_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up units, orders and USD revenue at every level of the product hierarchy."""
    data = DataFolder(spark, data_dir)
    return sales.product_rollup(
        data.table(SALES.name), currency.UsdRates(data.table(RATES.name))
    )


def top_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by USD revenue in each country."""
    data = DataFolder(spark, data_dir)
    return sales.top_customers(data.table(SALES.name), data.dimensions())


def split_cost_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write billing detail and total rows separately and reconcile each total with its detail rows."""
    return star.build_cost_tables(
        Warehouse.scratch(spark), DataFolder(spark, data_dir).table(COSTS.name)
    )


def check_cost_row_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each month's reported total equals the sum of its instance type costs."""
    return costs.check_row_totals(DataFolder(spark, data_dir).table(COSTS.name))


def monthly_cost_by_instance_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate database costs by month and instance type across accounts, without double counting."""
    return costs.monthly_costs(DataFolder(spark, data_dir).table(COSTS.name))


def forecast_account_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each account's cost for the next month and backtest on its last observed month."""
    return costs.forecast_costs(DataFolder(spark, data_dir).table(COSTS.name))
