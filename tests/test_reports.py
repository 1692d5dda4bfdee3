"""Tests for reports, using small synthetic datasets and hand-calculated expected results."""

from datetime import date, datetime

import pytest

from tallydock.operators.currency import UsdRates
from tallydock.operators.sales import with_revenue
from tallydock.plans import load, star, triage
from tallydock.queries import audits, files, finance, modelling, streams
from tallydock.queries.data_folder import DataFolder
from tallydock.tables import SALES
from tests.odd_tables import write_tables
from tests.support import (
    DEFAULT_SALE,
    make_archive,
    assert_rows_equal,
    get_query_plan,
    make_sales_csv,
)

JAN_1, JAN_2, JAN_3 = (date(2025, 1, day) for day in (1, 2, 3))
RATES = [
    {"rate_date": "01/01/2025", "gbpusd": 9.0, "partition_0": "a"},
    {"rate_date": "2025-01-01", "gbpusd": 2.0, "partition_0": "b"},
    {"rate_date": "02/01/2025", "gbpusd": -1.0, "partition_0": "a"},
    {"rate_date": "03/01/2025", "gbpusd": 4.0, "eurusd": 1.0, "partition_0": "a"},
    {"rate_date": "31/02/2025", "gbpusd": 7.0, "partition_0": "a"},
]
MAX_LONG = 2**63 - 1


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def make_sales_rows(*row_overrides):
    return [{**DEFAULT_SALE, **overrides} for overrides in row_overrides]


def test_daily_rates_forward_fill_direct_and_inverse_pairs(run):
    to_usd_rates = [
        (JAN_1, "GBP", 2.0, JAN_1),
        (JAN_2, "GBP", 2.0, JAN_1),
        (JAN_3, "GBP", 4.0, JAN_3),
    ]
    to_usd_rates.append((JAN_3, "EUR", 1.0, JAN_3))
    assert_rows_equal(
        run(finance.fx_daily_rates, fx_table=RATES),
        [
            (day, currency, "USD", rate, quote_date)
            for day, currency, rate, quote_date in to_usd_rates
        ]
        + [
            (day, "USD", currency, 1 / rate, quote_date)
            for day, currency, rate, quote_date in to_usd_rates
        ],
    )


def test_cross_rate_check_flags_deviation_above_one_percent(run):
    quotes = {
        "gbpusd": 2.0,
        "eurusd": 1.0,
        "audusd": 0.5,
        "eurgbp": 0.504,
        "euraud": 2.03,
        "jpyeur": 0.01,
    }
    assert_rows_equal(
        run(
            finance.fx_cross_rate_check,
            fx_table=[{"rate_date": "01/01/2025", "partition_0": "a", **quotes}] * 2,
        ),
        [(JAN_1, "eurgbp", 0.504, 0.5, False), (JAN_1, "euraud", 2.03, 2.0, True)],
    )


def test_missing_rate_uses_first_shortest_conversion_path(run):
    quotes = {"gbpusd": 2.0, "eurusd": 1.0, "euraud": 3.0, "gbpaud": 4.0}
    filled_df = run(
        finance.fx_fill_missing_rates,
        fx_table=[{"rate_date": "01/01/2025", "partition_0": "a", **quotes}],
    )
    assert filled_df.count() == 28
    assert_rows_equal(
        filled_df.filter("pair IN ('gbpusd', 'eurgbp', 'jpyusd')").drop("rate_day"),
        [
            ("gbpusd", "gbp>usd", 1, 2.0),
            ("eurgbp", "eur>aud>gbp", 2, 0.75),
            ("jpyusd", None, None, None),
        ],
    )


def test_far_future_rate_does_not_shuffle_sales(spark, tmp_path):
    rates = [*RATES, {"rate_date": "31/12/9999", "gbpusd": 5.0, "partition_0": "a"}]
    revenue_by_date = {
        "31/12/2024": None,
        "02/01/2025": 400.0,
        "30/12/9999": 800.0,
        "31/12/9999": 1000.0,
        "never": None,
    }
    tables = {
        "fx_table": rates,
        "salesdata": make_sales_rows(*({"sales_date": day} for day in revenue_by_date)),
    }
    data = DataFolder(spark, write_tables(tmp_path, tables))
    revenue_df = with_revenue(data.table("salesdata"), UsdRates(data.table("fx_table")))
    assert "hashpartitioning" not in get_query_plan(revenue_df)
    assert_rows_equal(
        revenue_df.select("sales_date", "revenue_usd"), revenue_by_date.items()
    )


def test_rollup_distinguishes_null_values_from_subtotals(run):
    sales = make_sales_rows(
        {},
        {"quantity": 1},
        {"key_product": None, "sales_order_id": 501, "sold_currency": "XXX"},
    )
    hierarchy = ["Phones", "Budget", "Alpha"]
    totals = (3, 5, 2, 600.0)
    assert_rows_equal(
        run(finance.product_sales_rollup, salesdata=sales, fx_table=RATES),
        [
            *(
                (depth, *hierarchy[:depth], *[None] * (4 - depth), *totals)
                for depth in range(4)
            ),
            (4, *hierarchy, "Alpha 2", 2, 3, 1, 600.0),
            (4, *hierarchy, None, 1, 2, 1, None),
        ],
    )


def test_margin_includes_only_rows_with_revenue_and_cost(run):
    sales = make_sales_rows(
        {}, {"cost_currency": "XXX"}, {"country_id": 8, "sales_date": "soon"}
    )
    locations = [("7", "Cork", "XX", "B2C", "q1"), ("'7'", "Cork", "IE", "B2B", "q2")]
    assert_rows_equal(
        run(
            finance.monthly_margin_by_channel,
            salesdata=sales,
            fx_table=RATES,
            country_table=locations,
        ),
        [
            (JAN_1, "IE", "B2B", 2, 1, 400.0, 120.0, 280.0),
            (None, None, None, 1, 0, None, None, None),
        ],
    )


def test_monthly_costs_exclude_totals_and_exact_duplicates(run):
    january_row = {
        "instance_type": "2025-01-01",
        "db_r5_large": 3.0,
        "db_t3_medium": 2.0,
        "partition_0": "a",
    }
    cost_rows = [
        january_row,
        january_row,
        {**january_row, "instance_type": "Instance type total"},
    ]
    cost_rows += [
        {"instance_type": f"2025-0{month}-01", "db_r5_large": 5.0, "partition_0": "b"}
        for month in (1, 2, 4)
    ]
    assert_rows_equal(
        run(finance.monthly_cost_by_instance_type, costs=cost_rows),
        [
            (JAN_1, "db_r5_large", 8.0, 2, 0.8, None),
            (JAN_1, "db_t3_medium", 2.0, 1, 0.2, None),
            (date(2025, 2, 1), "db_r5_large", 5.0, 1, 1.0, 8.0),
            (date(2025, 4, 1), "db_r5_large", 5.0, 1, 1.0, None),
        ],
    )


def test_reverted_customer_name_starts_new_scd2_version(run):
    rows = [("1", "A", "q1"), ("'1'", "A", "q2"), ("01", "B", "q3"), ("1", None, "q3")]
    rows += [("1", "A", "q5"), ("id", "customer_name", "q1")]
    assert_rows_equal(
        run(modelling.customer_name_history, customer_table=rows),
        [
            (1, 1, "A", "q1", "q3", False),
            (1, 2, "B", "q3", "q5", False),
            (1, 3, "A", "q5", None, True),
        ],
    )


def test_deduplication_keeps_latest_batch_and_breaks_ties_by_greatest_row(run):
    later_versions = [
        {"partition_0": "z", "status": status} for status in ("A", "B", None)
    ]
    latest_df = run(
        modelling.latest_sales_versions,
        salesdata=make_sales_rows(
            {}, *later_versions, {"serial": None}, {"serial": None}
        ),
    )
    assert_rows_equal(
        latest_df.select("serial", "status", "deliveries"),
        [(9001, "B", 4), *[(None, "Delivered", 1)] * 2],
    )


def test_candidate_key_check_distinguishes_duplicates_from_conflicts(run):
    assert_rows_equal(
        run(
            audits.check_candidate_keys,
            salesdata=make_sales_rows(
                {}, {"partition_0": "z"}, {"serial": 2, "sku": None}
            ),
        ),
        [
            ("serial", 0, 2, 1, 0, 2, False),
            ("sales_order_id", 0, 1, 1, 1, 3, False),
            ("sales_order_id,sku", 1, 1, 1, 0, 2, False),
            ("sales_order_id,serial", 0, 2, 1, 0, 2, False),
            ("sales_order_id,serial,partition_0", 0, 3, 0, 0, 1, True),
        ],
    )


def test_batch_health_uses_previous_batches_as_baseline(run):
    dates_by_batch = {
        "2025-01-09": ["01/01/2025", "02/01/2025", None],
        "2025-01-16": ["2025-01-16"],
        "later": ["02/01/2025"] * 4,
    }
    sales = make_sales_rows(
        *(
            {"partition_0": batch, "sales_date": day}
            for batch, dates in dates_by_batch.items()
            for day in dates
        )
    )
    assert_rows_equal(
        run(audits.batch_delivery_health, salesdata=sales),
        [
            ("2025-01-09", 3, 1, 1, None, "unknown"),
            ("2025-01-16", 1, 0, 0, 3.0, "low"),
            ("later", 4, 0, None, 2.0, "high"),
        ],
    )


def test_detects_each_header_drift_type(run):
    cases = {
        "": ([], "empty"),
        "id,ID,customer_name": ([], "repeated"),
        "id,customer_name,, x": (["", " x"], "extra"),
        "id": ([], "missing"),
        "customer_name,id": ([], "reordered"),
        "Id,Customer_Name": ([], "same"),
    }
    source_files = [
        (f"Customer_Table/{status}.csv", datetime(2026, 3, 1), header)
        for header, (_, status) in cases.items()
    ]
    missing_by_status = {"empty": ["id", "customer_name"], "missing": ["customer_name"]}
    assert_rows_equal(
        run(files.header_drift, source_files=source_files).drop(
            "file_path", "table_name"
        ),
        [
            (missing_by_status.get(status, []), extra_cols, status)
            for extra_cols, status in cases.values()
        ],
    )


def test_key_cleaning_strips_only_one_pair_of_single_quotes(run):
    cases = {"0012": (12, "plain"), "'12'": (12, "unwrapped"), None: (None, "missing")}
    cases |= dict.fromkeys(
        ["'12", "''12''", " 12", str(MAX_LONG + 1)], (None, "invalid")
    )
    assert_rows_equal(
        run(
            modelling.clean_dimension_keys,
            customer_table=[(raw_id, "O'Neil", "q1") for raw_id in ["id", *cases]],
        ),
        [
            ("customer_table", raw_id, *expected, "O'Neil", "q1")
            for raw_id, expected in cases.items()
        ],
    )


def test_sums_avoid_intermediate_overflow(run):
    sales = make_sales_rows(*({"quantity": quantity} for quantity in (MAX_LONG, 1, -5)))
    ingest_metadata = {"record_id": 1, "received_at": datetime(2026, 1, 5)}
    records = [
        {**{name: str(value) for name, value in sale.items()}, **ingest_metadata}
        for sale in sales
    ]
    records.append({**records[1], "sold_currency": "EUR", "partition_0": "2026-02-02"})
    assert_rows_equal(
        run(audits.reconcile_batches, salesdata=sales).select("source_units"),
        [(MAX_LONG - 4,)],
    )
    assert_rows_equal(
        run(finance.product_sales_rollup, salesdata=sales).select("units"),
        [(MAX_LONG - 4,)] * 5,
    )
    totals_df = run(streams.stream_daily_sales, sales_staging=records)
    assert_rows_equal(
        totals_df.select("currency", "units"), [("GBP", MAX_LONG - 4), ("EUR", 1)]
    )


def test_dimension_rows_without_valid_id_are_quarantined(spark, warehouse, tmp_path):
    raw_ids = ["id", "1", "'2", None]
    tables = {
        "customer_table": [(raw_id, "Acme", "q1") for raw_id in raw_ids],
        "country_table": [(raw_id, "Cork", "IE", "B2B", "q1") for raw_id in raw_ids],
    }
    data = DataFolder(spark, write_tables(tmp_path, tables))
    star.build_customer_dimension(warehouse, data.table("customer_table"))
    star.build_location_dimension(warehouse, data.table("country_table"))
    reject_tables = [
        name for name in warehouse.table_names() if name.endswith("_rejects")
    ]
    assert len(reject_tables) == 2
    for name in reject_tables:
        assert_rows_equal(
            warehouse.read(name).select("col0"), [("id",), ("'2",), (None,)]
        )


def test_scan_reports_files_with_mismatched_headers(spark, warehouse):
    archive = make_archive(
        spark,
        {"salesdata/a.csv": make_sales_csv({}), "salesdata/b.csv": "Serial,sku\n1,a\n"},
    )
    assert_rows_equal(
        triage.scan_declared_files(archive, warehouse, SALES).select("serial"),
        [("9001",)],
    )
    assert_rows_equal(
        warehouse.read(load.rejected_files_table_name(SALES.name)),
        [("salesdata/b.csv", ["serial", "sku"])],
    )
