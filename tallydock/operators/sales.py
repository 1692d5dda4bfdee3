"""Sales star schema with customers, locations and USD amounts, and the reports built on it."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    expr,
    get,
    grouping_id,
    lag,
    lit,
    struct,
    trunc,
)

from tallydock.functions.values import DATE, overflow_safe_sum_sql
from tallydock.operators.currency import UsdRates
from tallydock.operators.dimensions import (
    LOCATION_COLUMNS,
    current_locations,
    customer_dimension,
)
from tallydock.operators.scaling import (
    LookupTable,
    aggregate_high_cardinality,
    top_n_per_group,
)
from tallydock.session import run_concurrently
from tallydock.tables import BATCH_COLUMN, PRODUCT_HIERARCHY, SALE_KEY

_ORDER_COUNTS = [f"orders_at_{depth}" for depth in range(len(PRODUCT_HIERARCHY) + 1)]


@dataclass(frozen=True)
class SalesDimensions:
    """Dimension lookups for sales, each deduplicated by key and checked against the broadcast limit."""

    usd: UsdRates
    locations: LookupTable
    customers: LookupTable | None = None

    @classmethod
    def prepare(
        cls, rates: DataFrame, countries: DataFrame, customers: DataFrame | None = None
    ) -> SalesDimensions:
        """Build the lookups from loaded tables. Omit ``customers``, the only large one, unless names are needed."""
        builders = [
            partial(UsdRates, rates),
            partial(LookupTable, current_locations(countries), ["country_id"]),
        ]
        if customers is not None:
            customer_names = customer_dimension(customers).select(
                "customer_id", "customer_name"
            )
            builders.append(partial(LookupTable, customer_names, ["customer_id"]))
        return cls(*run_concurrently(rates.sparkSession, builders))


def with_revenue(sales: DataFrame, usd_rates: UsdRates) -> DataFrame:
    """Add ``sale_day`` and ``revenue_usd``, using doubles so that a mistyped price can't overflow."""
    dated_sales = sales.withColumn("sale_day", DATE.read("sales_date"))
    amount = expr("double(quantity) * price_sold_per_device")
    return usd_rates.convert(
        dated_sales, amount, "sold_currency", "sale_day", "revenue_usd"
    )


def with_revenue_and_cost(sales: DataFrame, usd_rates: UsdRates) -> DataFrame:
    amount = expr("double(quantity) * cost_per_device")
    return usd_rates.convert(
        with_revenue(sales, usd_rates), amount, "cost_currency", "sale_day", "cost_usd"
    )


def sales_fact(sales: DataFrame, dimensions: SalesDimensions) -> DataFrame:
    """Enrich each sales row with its date, customer name, location and USD amounts."""
    enriched = dimensions.locations.attach(with_revenue_and_cost(sales, dimensions.usd))
    return dimensions.customers.attach(enriched).select(
        *SALE_KEY,
        *(
            "sku",
            "quantity",
            "customer_id",
            "country_id",
            BATCH_COLUMN,
            "sale_day",
            "customer_name",
        ),
        *LOCATION_COLUMNS,
        *("revenue_usd", "cost_usd"),
    )


def monthly_margin(sales: DataFrame, dimensions: SalesDimensions) -> DataFrame:
    """Aggregate revenue, cost and margin by month, country and channel, over rows that have both amounts."""
    enriched = dimensions.locations.attach(with_revenue_and_cost(sales, dimensions.usd))
    priced_filter = "FILTER (WHERE revenue_usd IS NOT NULL AND cost_usd IS NOT NULL)"
    return (
        enriched.groupBy(
            trunc("sale_day", "month").alias("sale_month"), "country", "sales_channel"
        )
        .agg(
            count("*").alias("sale_rows"),
            expr(f"count(*) {priced_filter} AS priced_rows"),
            expr(f"sum(revenue_usd) {priced_filter} AS revenue_usd"),
            expr(f"sum(cost_usd) {priced_filter} AS cost_usd"),
        )
        .withColumn("margin_usd", col("revenue_usd") - col("cost_usd"))
    )


def product_rollup(sales: DataFrame, usd_rates: UsdRates) -> DataFrame:
    """Roll up units, orders and revenue at each ``depth`` of the product hierarchy, from 0 (grand total) to 4."""
    depth = lit(len(PRODUCT_HIERARCHY)) - bit_count(grouping_id())
    lines = with_revenue(sales, usd_rates).select(
        *PRODUCT_HIERARCHY, "sales_order_id", "quantity", "revenue_usd"
    )
    # Pre-aggregate by product, since a rollup expands each input row once per level.
    product_totals = (
        aggregate_high_cardinality(lines, ["sales_order_id"], _aggregate_order_products)
        .groupBy(*PRODUCT_HIERARCHY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("lines", "quantity", "revenue_usd", *_ORDER_COUNTS)
            )
        )
    )
    return (
        product_totals.rollup(*PRODUCT_HIERARCHY)
        .agg(
            depth.alias("depth"),
            F.sum("lines").alias("sale_rows"),
            F.sum("quantity").try_cast("bigint").alias("units"),
            get(array(*map(F.sum, _ORDER_COUNTS)), depth).alias("order_count"),
            F.sum("revenue_usd").alias("revenue_usd"),
        )
        .select(
            "depth",
            *PRODUCT_HIERARCHY,
            "sale_rows",
            "units",
            "order_count",
            "revenue_usd",
        )
    )


def _aggregate_order_products(lines: DataFrame) -> DataFrame:
    """Aggregate lines by order and product, with a 0/1 order count for each hierarchy depth.

    Only an order's first product in each branch is counted, so summing gives distinct order counts.
    """
    order_products = lines.groupBy(*PRODUCT_HIERARCHY, "sales_order_id").agg(
        count("*").alias("lines"),
        expr(overflow_safe_sum_sql("quantity")).alias("quantity"),
        F.sum("revenue_usd").alias("revenue_usd"),
    )
    order_window = Window.partitionBy("sales_order_id").orderBy(*PRODUCT_HIERARCHY)
    change_conditions = [
        "previous IS NULL",
        *(f"{name} IS DISTINCT FROM previous.{name}" for name in PRODUCT_HIERARCHY),
    ]
    count_exprs = (
        f"int(sales_order_id IS NOT NULL AND ({' OR '.join(change_conditions[: depth + 1])})) AS {name}"
        for depth, name in enumerate(_ORDER_COUNTS)
    )
    with_previous = order_products.withColumn(
        "previous", lag(struct(*PRODUCT_HIERARCHY)).over(order_window)
    )
    return with_previous.selectExpr(*order_products.columns, *count_exprs)


def top_customers(
    sales: DataFrame, dimensions: SalesDimensions, n: int = 10
) -> DataFrame:
    """Return each country's top ``n`` customers by revenue rounded to cents, breaking ties by lowest ID."""
    enriched = dimensions.locations.attach(with_revenue(sales, dimensions.usd), "inner")
    totals = (
        enriched.filter(
            "country IS NOT NULL AND customer_id IS NOT NULL AND revenue_usd IS NOT NULL"
        )
        .groupBy("country", "customer_id")
        .agg(count("*").alias("sale_rows"), F.sum("revenue_usd").alias("revenue_usd"))
    )
    order_by = [F.round("revenue_usd", 2).desc(), col("customer_id")]
    ranked = top_n_per_group(totals, ["country"], order_by, n, "place")
    return dimensions.customers.attach(ranked).select(
        "country", "place", "customer_id", "customer_name", "sale_rows", "revenue_usd"
    )
