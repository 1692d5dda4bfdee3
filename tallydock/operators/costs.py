"""Monthly database cost reports: one crosstab per account, with a total row and a total column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    desc,
    expr,
    first,
    greatest,
    lag,
    least,
    lit,
    max_by,
    months_between,
    regexp_replace,
    row_number,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from tallydock.functions.values import DATE, NUMBER, finite_or_null
from tallydock.sources.csv_files import is_regular_data
from tallydock.tables import (
    BATCH_COLUMN,
    COST_LABEL,
    COST_TOTAL,
    COST_TOTAL_LABEL,
    INSTANCE_COSTS,
)

LABEL = COST_LABEL.alias
TOTAL = COST_TOTAL.alias
INSTANCE_COLUMNS = [field.alias for field in INSTANCE_COSTS]

# Totals agree if they are within half a cent.
TOLERANCE = 0.005

MIN_FORECAST_MONTHS = 4
# Forecast decay factor: the weight of each observed month relative to the next one.
MONTH_DISCOUNT = 0.8
# Ridge penalty that shrinks the trend slope towards zero, in squared months of flat history.
TREND_DAMPING = 2.0


def is_total_row() -> Column:
    return col(LABEL).eqNullSafe(COST_TOTAL_LABEL)


def _parse_month(text_expr: str) -> Column:
    return trunc(DATE.read(text_expr), "month")


def unpivot_costs(records: DataFrame) -> DataFrame:
    """Unpivot cost report records using each record's own header, excluding the total row and column."""
    parsed_df = records.filter(is_regular_data()).withColumn(
        "cost_month", _parse_month("fields[0]")
    )
    cells_df = parsed_df.filter("cost_month IS NOT NULL").selectExpr(
        "*", "posexplode(fields) AS (position, amount)"
    )
    col_name = expr("header[position]")
    return cells_df.filter(
        (col("position") > 0) & (col_name != COST_TOTAL.name) & NUMBER.accepts("amount")
    ).select(
        col(BATCH_COLUMN).alias("account"),
        "cost_month",
        regexp_replace(col_name, r"\(\$\)\z", "").alias("instance_type"),
        NUMBER.read("amount").alias("cost_usd"),
    )


def check_column_totals(costs: DataFrame) -> DataFrame:
    """Reconcile the total row with the sum of the detail rows, per account and amount column."""
    cells_df = (
        costs.withColumns({"account": col(BATCH_COLUMN), "is_total": is_total_row()})
        .unpivot(
            ["account", "is_total"], [*INSTANCE_COLUMNS, TOTAL], "column_name", "amount"
        )
        .withColumn("amount", finite_or_null("amount"))
    )
    totals_df = cells_df.groupBy("account", "column_name").agg(
        expr("count_if(NOT is_total) AS detail_rows"),
        expr("count_if(is_total) AS total_rows"),
        expr("coalesce(sum(IF(is_total, NULL, amount)), 0) AS detail_sum"),
        expr("max(IF(is_total, amount, NULL)) AS stated_total"),
    )
    abs_diff = F.abs(col("stated_total") - col("detail_sum"))
    status = (
        when(abs_diff.isNull(), "no_total")
        .when(abs_diff <= TOLERANCE, "agrees")
        .otherwise("differs")
    )
    return totals_df.withColumn("status", status)


def check_row_totals(costs: DataFrame) -> DataFrame:
    """Reconcile each detail row's stated total with the sum of its instance type costs."""
    amounts = (zeroifnull(finite_or_null(name)) for name in INSTANCE_COLUMNS)
    totals_df = costs.filter(~is_total_row()).select(
        col(BATCH_COLUMN).alias("account"),
        col(LABEL).alias("month_label"),
        finite_or_null(TOTAL).alias("stated_total"),
        sum(amounts, lit(0.0)).alias("computed_total"),
    )
    return totals_df.withColumn(
        "agrees", F.abs(col("stated_total") - col("computed_total")) <= TOLERANCE
    )


def monthly_costs(costs: DataFrame) -> DataFrame:
    """Sum costs across accounts by month and instance type, adding monthly share and previous month's cost.

    Total rows, the total column and exact duplicates are excluded to avoid double counting.
    The windows run over one row per calendar month and instance type, regardless of the number of accounts.
    """
    cells_df = (
        costs.withColumn("cost_month", _parse_month(LABEL))
        .filter("cost_month IS NOT NULL")
        .distinct()
        .unpivot(
            ["cost_month", BATCH_COLUMN], INSTANCE_COLUMNS, "cost_column", "amount"
        )
        .filter(finite_or_null("amount").isNotNull())
    )
    totals_df = cells_df.groupBy("cost_month", "cost_column").agg(
        F.sum("amount").alias("cost_usd"),
        count_distinct(BATCH_COLUMN).alias("accounts"),
    )
    month_total = F.sum("cost_usd").over(Window.partitionBy("cost_month"))
    window = Window.partitionBy("cost_column").orderBy("cost_month")
    is_consecutive_month = add_months(lag("cost_month").over(window), 1) == col(
        "cost_month"
    )
    return totals_df.select(
        "*",
        try_divide("cost_usd", month_total).alias("month_share"),
        when(is_consecutive_month, lag("cost_usd").over(window)).alias(
            "previous_cost_usd"
        ),
    )


def forecast_costs(costs: DataFrame) -> DataFrame:
    """Forecast each account's cost for the next month, and backtest on its last observed month.

    The forecast extrapolates a weighted least-squares line that favours recent months. The fit uses
    plain sums, over at most one row per account and calendar month.
    """
    monthly_df = (
        costs.select(
            col(BATCH_COLUMN).alias("account"),
            _parse_month(LABEL).alias("month"),
            finite_or_null(TOTAL).alias("cost"),
        )
        .dropna()
        .groupBy("account", "month")
        .agg(F.max("cost").alias("cost"))
    )
    window = Window.partitionBy("account").orderBy(desc("month"))
    history_df = monthly_df.withColumns(
        {
            "age": row_number().over(window) - 1,
            "offset": months_between("month", first("month").over(window)),
        }
    )
    return (
        history_df.groupBy("account")
        .agg(
            count("*").cast("int").alias("known_months"),
            F.max("month").alias("last_month"),
            max_by("cost", "month").alias("last_cost"),
            _trend_at(offset=0, min_age=1).alias("backtest_cost"),
            _trend_at(offset=1, min_age=0).alias("next_cost"),
        )
        .filter(col("known_months") >= MIN_FORECAST_MONTHS)
    )


def _trend_at(offset: int, min_age: int) -> Column:
    """Predict the cost ``offset`` months after the latest month, fitting without the ``min_age`` most recent months."""

    def weighted_sum(term: str) -> Column:
        return expr(
            f"sum(IF(age >= {min_age}, pow({MONTH_DISCOUNT}, age - {min_age}) * {term}, NULL))"
        )

    total_weight = weighted_sum("1")
    mean_offset = weighted_sum("offset") / total_weight
    mean_cost = weighted_sum("cost") / total_weight
    slope = (weighted_sum("offset * cost") - total_weight * mean_offset * mean_cost) / (
        weighted_sum("offset * offset")
        - total_weight * mean_offset * mean_offset
        + TREND_DAMPING
    )
    # Extrapolating over a long gap can overshoot, so clamp the forecast to the mean +/- the observed range.
    training_cost = when(col("age") >= min_age, col("cost"))
    cost_range = F.max(training_cost) - F.min(training_cost)
    forecast = mean_cost + least(
        greatest(slope * (offset - mean_offset), -cost_range), cost_range
    )
    return when(F.abs(forecast) < float("inf"), forecast).otherwise(
        F.max(training_cost)
    )
