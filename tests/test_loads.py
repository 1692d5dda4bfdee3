"""Tests for full and incremental loads: output, idempotency and failure recovery."""

from datetime import date, datetime

import pytest
from tallydock.operators.scaling import BROADCAST_LIMIT_SETTING
from tallydock.plans import incremental, load
from tallydock.session import create_literal_df, session_defaults
from tallydock.sinks.warehouse import Warehouse
from tallydock.tables import COSTS, CUSTOMERS, SALES
from tallydock.workspace import unique_name
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    make_archive,
    assert_rows_equal,
    inject_task_failure,
    make_raw_sales_df,
    make_sales_df,
    make_sales_csv,
)

# Synthetic drop folder. The second sales file has a blank line, a quoted line break and an invalid quantity.
CLEAN_FILES = {
    "Customer_Table.csv": "id,customer_name\r\n'12',\"O'Neil, Sons\"\r\n",
    "costs.csv": "\n".join(
        [
            ",".join(COSTS.column_names),
            "Instance type total" + ",1" * 11,
            "2025-01-01" + ",1" * 11,
        ]
    ),
    "salesdata/w1/a.csv": make_sales_csv({}, {}),
}
FILES = {
    **CLEAN_FILES,
    "salesdata/w2/b.csv": make_sales_csv({"description": '"a\nb"'}, {"quantity": "2d"})
    + "\n",
}


def test_load_by_name_reports_invalid_column_names(spark, warehouse):
    files = make_archive(
        spark,
        {
            "salesdata/a.csv": "Serial,sku\n1,a\n",
            "salesdata/b.csv": "sku,,SKU,colour\n1,2,3,4\n",
        },
    )
    load.load_files_by_name(files, warehouse, SALES)
    assert_rows_equal(
        warehouse.read("salesdata").select("sku", "serial", "grade"), [("a", 1, None)]
    )
    assert_rows_equal(
        warehouse.read(load.rejected_files_table_name("salesdata")),
        [("salesdata/b.csv", [None, "sku", "colour"])],
    )


@pytest.fixture
def cataloged(spark):
    """Create a catalog database with customers, one valid sale, one invalid sale and an undeclared table."""
    source_warehouse = Warehouse.scratch(spark, unique_name("cataloged"))
    source_warehouse.replace_all(
        {
            "customer_table": create_literal_df(
                spark, [("1", "a", "q1")], CUSTOMERS.with_batch().plain_schema
            ),
            "salesdata": make_sales_df(spark, {}, {"grade": "x" * 257}),
            "undeclared": spark.range(1),
        }
    )
    return source_warehouse.database


def test_interrupted_load_resumes_unfinished_tables(
    spark, cataloged, warehouse, monkeypatch
):
    existing_df = make_sales_df(spark, {"status": "Old"})
    warehouse.replace(SALES.name, existing_df)
    scan = load.catalog_scan
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(
            load,
            "catalog_scan",
            lambda *args: (
                inject_task_failure(scan(*args))
                if args[-1] == SALES.name
                else scan(*args)
            ),
        )
        load.load_tables(cataloged, warehouse, load_id="night")
    assert_rows_equal(warehouse.read(SALES.name), existing_df)
    customers_metadata = warehouse.describe(CUSTOMERS.name)

    actions = load.load_tables(
        cataloged,
        Warehouse(spark, warehouse.root.uri, warehouse.database),
        load_id="night",
    )
    missing_sources = dict.fromkeys(
        ["costs", "country_table", "fx_table"], "missing_source"
    )
    assert actions == {
        **missing_sources,
        "customer_table": "skipped",
        "salesdata": "loaded",
    }
    assert warehouse.describe(CUSTOMERS.name) == customers_metadata
    assert not warehouse.exists("undeclared")
    assert_rows_equal(warehouse.read(SALES.name), make_sales_df(spark, {}))
    assert_rows_equal(
        warehouse.read("salesdata_rejects").select("reasons"), [("grade:width",)]
    )


def test_reload_rewrites_only_changed_batches(spark, warehouse):
    def make_batches_df(*batch_names, **overrides):
        return make_sales_df(
            spark, *({"partition_0": name, **overrides} for name in batch_names)
        )

    incremental.write_by_batch(
        warehouse,
        SALES.name,
        make_batches_df("same", "stale", "doubled", "doubled", "withdrawn"),
    )
    folders_before = warehouse.describe(SALES.name).folders
    source_df = make_batches_df("same", "doubled", "New batch").union(
        make_batches_df("stale", status="Returned")
    )
    outcomes_df = incremental.reload_changed_batches(
        warehouse, SALES, source_df
    ).select("partition_0", "outcome")
    replaced = [("stale", "replaced"), ("doubled", "replaced")]
    assert_rows_equal(
        outcomes_df,
        [("same", "kept"), ("withdrawn", "dropped"), ("New batch", "added"), *replaced],
    )
    assert_rows_equal(warehouse.read(SALES.name), source_df)
    folders_after = warehouse.describe(SALES.name).folders
    assert [
        key.partition(".")[0]
        for key, _ in folders_after.items() & folders_before.items()
    ] == ["same"]

    rerun_df = incremental.reload_changed_batches(warehouse, SALES, source_df)
    assert {batch.outcome for batch in rerun_df.collect()} == {"kept"}
    assert warehouse.describe(SALES.name).folders == folders_after


def test_initial_reload_adds_all_batches_and_rejects_null_batch_keys(spark, warehouse):
    outcomes_df = incremental.reload_changed_batches(
        warehouse, SALES, make_sales_df(spark, {}, {"partition_0": None})
    )
    assert_rows_equal(outcomes_df, [("2025-01-06", "added", 0, 1)])
    assert_rows_equal(
        warehouse.read("salesdata_rejects").select("reasons"),
        [("partition_0:missing",)],
    )


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_upsert_is_idempotent(spark, warehouse, broadcast_limit):
    unchanged_rows = [
        {"serial": None},
        {"serial": None},
        {"serial": 2, "partition_0": "quiet"},
    ]
    warehouse.replace(
        SALES.name, make_sales_df(spark, {}, {"partition_0": "again"}, *unchanged_rows)
    )
    updates_df = make_raw_sales_df(
        spark,
        {
            "serial": "09001",
            "status": None,
            "customer_id": "'13'",
            "partition_0": "fix",
        },
        {"status": "Older", "received_at": datetime(2026, 1, 1)},
        {"status": "Unusable", "quantity": "2.5"},
        {"serial": "3"},
        {"serial": None},
    )
    upserted_rows = [
        {"status": None, "customer_id": 13, "partition_0": "fix"},
        {"serial": 3},
    ]
    with session_defaults(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        for _ in range(2):
            incremental.upsert_sales(warehouse, updates_df)
            assert_rows_equal(
                warehouse.read(SALES.name),
                make_sales_df(spark, *unchanged_rows, *upserted_rows),
            )
    rejected_df = warehouse.read(incremental.STAGING_REJECTS_TABLE)
    assert_rows_equal(
        rejected_df.select("record_id", "reasons"),
        [(3, "quantity:type"), (5, "serial:missing")],
    )


def test_failed_upsert_leaves_table_unchanged(spark, warehouse, monkeypatch):
    incremental.write_by_batch(warehouse, SALES.name, make_sales_df(spark, {}))
    stage = warehouse.stage
    monkeypatch.setattr(
        warehouse,
        "stage",
        lambda name, rows, split_by: stage(name, inject_task_failure(rows), split_by),
    )
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        incremental.upsert_sales(
            warehouse, make_raw_sales_df(spark, {"status": "Returned"})
        )
    assert_rows_equal(warehouse.read(SALES.name), make_sales_df(spark, {}))


def test_merge_rewrites_only_files_with_changed_keys(spark, warehouse):
    num_tasks = spark.sparkContext.defaultParallelism + 1
    df = spark.range(10 * num_tasks, numPartitions=num_tasks).selectExpr(
        "id", "'old' AS state", "'w1' AS partition_0"
    )
    incremental.write_by_batch(warehouse, "t", df)
    files_before = set(warehouse.read("t").inputFiles())
    incremental.merge_rows(
        warehouse,
        "t",
        create_literal_df(spark, [(3, "new", "w1")], df.schema.toDDL()),
        ["id"],
    )
    assert (
        len(files_before) == num_tasks
        and len(files_before - set(warehouse.read("t").inputFiles())) == 1
    )
    state_counts_df = spark.sql(
        f"SELECT state, count(*) FROM {warehouse.database}.t GROUP BY state"
    )
    assert_rows_equal(state_counts_df, [("new", 1), ("old", 10 * num_tasks - 1)])


@pytest.mark.parametrize("broadcast_limit", [0, 1000, 1 << 20])
def test_merge_keeps_latest_rows_regardless_of_broadcast_limit(
    spark, warehouse, broadcast_limit
):
    def make_versioned_df(ids_df, version_expr):
        return ids_df.selectExpr(
            "id", f"{version_expr} AS version", "'w' || id % 3 AS partition_0"
        )

    incremental.write_by_batch(
        warehouse, "t", make_versioned_df(spark.range(900), "1L")
    )
    with session_defaults(spark, {BROADCAST_LIMIT_SETTING: str(broadcast_limit)}):
        incremental.merge_rows(
            warehouse,
            "t",
            make_versioned_df(spark.range(0, 1000, 5), "id % 10"),
            ["id"],
            ["version"],
        )
    expected_ids_df = spark.range(1000).filter("id < 900 OR id % 5 = 0")
    assert_rows_equal(
        warehouse.read("t"),
        make_versioned_df(expected_ids_df, "IF(id >= 900 OR id % 10 = 5, id % 10, 1)"),
    )
