"""Tests comparing approximate aggregates with exact results and predictions with held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import median

import pytest

from tallydock.operators import costs, imputation, inference
from tallydock.queries import audits, finance, modelling, schemas, sql_terms
from tallydock.session import create_literal_df
from tallydock.tables import SALES_COLUMNS
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    connect_duckdb,
    get_query_plan,
    make_raw_sales_df,
    make_sales_df,
)


@pytest.fixture(params=["generated", "odd"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd" else get_data_dir("sf0.01")


def query_duckdb(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def test_distinct_estimates_are_within_five_percent(spark, folder):
    exact_counts = {
        (name, batch): (non_null_count, distinct_count)
        for name in audits.ENTITY_COLUMNS
        for batch, non_null_count, distinct_count in query_duckdb(
            folder,
            f"SELECT partition_0, count({name}), count(DISTINCT {name}) FROM salesdata GROUP BY ROLLUP (1)",
        )
    }
    estimates = audits.approx_distinct_profile(spark, folder).collect()
    assert len(estimates) == len(exact_counts)
    for name, batch, non_null_count, estimate in estimates:
        assert non_null_count == exact_counts[name, batch][0]
        assert estimate == pytest.approx(
            exact_counts[name, batch][1], rel=0.05, abs=2 if non_null_count else 0
        )


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark, folder):
    prices = defaultdict(list)
    prices_sql = "SELECT sold_currency, category, price_sold_per_device AS price FROM salesdata WHERE price IS NOT NULL"
    for currency, category, price in query_duckdb(
        folder, f"{prices_sql} ORDER BY price"
    ):
        prices[currency, category].append(price)
    groups = audits.approx_price_quantiles(spark, folder).collect()
    assert len(groups) == len(prices)
    for group in groups:
        sorted_prices = prices[group.sold_currency, group.category]
        assert group.priced_rows == len(sorted_prices)
        for name, quantile in audits.PRICE_QUANTILES.items():
            assert group[name] in sorted_prices
            assert (
                bisect_left(sorted_prices, group[name])
                <= (quantile + 0.002) * len(sorted_prices) + 1
            )
            assert (
                bisect_right(sorted_prices, group[name])
                >= (quantile - 0.002) * len(sorted_prices) - 1
            )


def test_frequent_values_include_common_and_exclude_rare_values(spark, folder):
    frequent_values = audits.frequent_key_values(spark, folder).collect()
    for name in audits.KEY_COLUMNS:
        counts = Counter(
            value
            for (value,) in query_duckdb(
                folder, f"SELECT {name}::VARCHAR FROM salesdata"
            )
        )
        table_rows = counts.total()
        rows_by_value = {
            row.key_value: row for row in frequent_values if row.column_name == name
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * table_rows
        } <= rows_by_value.keys()
        for value, row in rows_by_value.items():
            assert row.table_rows == table_rows
            assert (
                counts[value]
                >= 0.005 * table_rows
                >= abs(row.estimated_rows - counts[value])
            )


def test_small_table_preview_uses_all_rows(spark, folder):
    def build_ratios_sql(name):
        ratio_exprs = (
            f"count({parse(name)}) / count(*)"
            for parse in (sql_terms.integer, sql_terms.number, sql_terms.date)
        )
        return f"SELECT '{name}', count(*), 1 - count({name}) / count(*), {', '.join(ratio_exprs)} FROM sales_staging"

    expected = query_duckdb(
        folder, " UNION ".join(map(build_ratios_sql, SALES_COLUMNS))
    )
    assert_rows_equal(schemas.infer_types_from_sample(spark, folder), expected)


def test_large_table_preview_uses_uniform_sample(spark):
    df = spark.range(400_000).selectExpr(
        "CASE WHEN id < 100000 THEN '1' WHEN id >= 360000 THEN '1.5' END AS value"
    )
    preview = inference.preview_formats(df, ["value"]).first()
    assert 40_000 < preview.sampled_rows <= 50_000
    assert preview[2:] == pytest.approx((0.65, 0.25, 0.35, 0), abs=0.01)


def test_price_estimates_halve_error_of_currency_median_baseline(spark):
    data_dir = get_data_dir("sf0.01")
    baseline_sql = "SELECT sold_currency, median(price_sold_per_device) FROM salesdata WHERE price_sold_per_device > 0"
    median_prices = dict(
        query_duckdb(
            data_dir, f"{baseline_sql} AND sold_currency IS NOT NULL GROUP BY 1"
        )
    )
    currencies = dict(
        query_duckdb(data_dir, "SELECT record_id, sold_currency FROM sales_staging")
    )
    estimates = modelling.estimate_sale_prices(spark, data_dir).collect()
    errors = [
        (
            abs(estimate - price) / price,
            abs(median_prices[currencies[record_id]] - price) / price,
        )
        for record_id, price, estimate in estimates
        if price and currencies[record_id] in median_prices
    ]
    assert sorted(estimate.record_id for estimate in estimates) == sorted(currencies)
    assert (
        median(model_error for model_error, _ in errors)
        <= median(baseline_error for _, baseline_error in errors) / 2
    )


def test_estimates_price_for_every_record_without_target_leakage(spark):
    train_overrides = [
        {},
        {},
        {"price_sold_per_device": 10_000},
        {"sold_currency": "JPY", "price_sold_per_device": 20_000},
    ]
    edge_cases = [{"price_sold_per_device": "-5"}, {"sold_currency": " jpy"}]
    edge_cases += [{"category": "New"}, dict.fromkeys(SALES_COLUMNS)]
    estimates = imputation.estimate_prices(
        make_sales_df(spark, *train_overrides * 5),
        make_raw_sales_df(spark, {}, *edge_cases),
    )
    default_row, unpriced_row, jpy_row, *unseen_rows = estimates.orderBy(
        "record_id"
    ).collect()
    assert (default_row.stated_price, unpriced_row.stated_price) == (100, None)
    assert (
        default_row.estimated_price
        == unpriced_row.estimated_price
        == pytest.approx(100, rel=0.05)
    )
    assert jpy_row.estimated_price == pytest.approx(20_000, rel=0.05)
    assert all(0 < record.estimated_price < math.inf for record in unseen_rows)


@pytest.mark.parametrize("known", [[], [{}]], ids=["no sale", "one sale"])
def test_price_estimate_is_positive_with_insufficient_training_data(spark, known):
    estimate = imputation.estimate_prices(
        make_sales_df(spark, *known), make_raw_sales_df(spark, {})
    ).first()
    assert 0 < estimate.estimated_price < math.inf


def test_category_prediction_accuracy_is_at_least_ninety_percent(spark):
    imputed_df = modelling.fill_missing_categories(spark, get_data_dir("sf0.01"))
    assert (
        imputed_df.selectExpr("avg(int(predicted_category = stated_category))").first()[
            0
        ]
        >= 0.9
    )


def test_predicts_category_for_every_non_null_description(spark):
    cable = {"description": "braided cable", "category": " Accessories"}
    train_df = make_sales_df(
        spark,
        {},
        {},
        cable,
        {"description": "no label", "category": " "},
        {"description": None},
    )
    unlabelled = (
        {"description": text, "category": ""}
        for text in ("CABLE, 2 m", "", "never seen", None)
    )
    records = make_raw_sales_df(spark, {**cable, "category": "Toys"}, *unlabelled)
    imputed_rows = (
        imputation.fill_categories(train_df, records).orderBy("record_id").collect()
    )
    assert [record.predicted_category for record in imputed_rows] == [
        "accessories",
        "accessories",
        "phones",
        "phones",
        None,
    ]
    assert [record.filled_category for record in imputed_rows] == [
        "toys",
        "accessories",
        "phones",
        "phones",
        None,
    ]


def test_cost_forecasts_outperform_account_mean_baseline(spark):
    data_dir = get_data_dir("sf0.1")
    monthly_costs_sql = f"""SELECT partition_0 AS account, date_trunc('month', {sql_terms.date("instance_type")}) AS month,
        max(total_costs) AS cost FROM costs WHERE isfinite(total_costs) GROUP BY ALL HAVING month IS NOT NULL"""
    history = dict(
        query_duckdb(
            data_dir,
            f"SELECT account, list(cost ORDER BY month) FROM ({monthly_costs_sql}) GROUP BY 1",
        )
    )
    forecasts = finance.forecast_account_costs(spark, data_dir).collect()
    assert {(row.account, row.known_months, row.last_cost) for row in forecasts} == {
        (account, len(monthly_costs), monthly_costs[-1])
        for account, monthly_costs in history.items()
        if len(monthly_costs) >= 4
    }
    baseline_error = sum(
        abs(sum(history[row.account][:-1]) / (row.known_months - 1) - row.last_cost)
        for row in forecasts
    )
    assert (
        sum(abs(row.backtest_cost - row.last_cost) for row in forecasts)
        < baseline_error
    )


def test_backtest_holds_out_last_month_and_forecasts_are_finite(spark):
    history = {
        "a": [1.0, 2.0, 3.0, 4.0],
        "b": [1.0, 2.0, 3.0, 900.0],
        "huge": [1e308, -1e308] * 2,
        "young": [1.0] * 3,
    }
    rows = [
        (account, f"2025-0{n}-01", cost)
        for account, monthly_costs in history.items()
        for n, cost in enumerate(monthly_costs, start=1)
    ]
    costs_df = create_literal_df(
        spark, rows, "partition_0 string, instance_type string, total_costs double"
    )
    forecasts = {row.account: row for row in costs.forecast_costs(costs_df).collect()}
    assert forecasts.keys() == {"a", "b", "huge"}
    assert forecasts["a"].backtest_cost == forecasts["b"].backtest_cost
    assert all(
        math.isfinite(row.backtest_cost) and math.isfinite(row.next_cost)
        for row in forecasts.values()
    )


def test_oversized_sample_is_resampled_not_truncated(spark):
    df = spark.range(100, numPartitions=2).selectExpr("string(id) AS n")
    previews = [
        inference.preview_formats(df, ["n"], max_rows=2, seed=10 * seed)
        for seed in range(6)
    ]
    assert all(
        preview.first().sampled_rows <= 2 and "Limit" not in get_query_plan(preview)
        for preview in previews
    )
