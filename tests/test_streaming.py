"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries or crashes."""

from datetime import datetime
from functools import partial

import pytest

from tallydock.operators.inference import infer_file_layouts
from tallydock.queries.data_folder import DataFolder
from tallydock.sinks.warehouse import Warehouse
from tallydock.sources.csv_files import ReadOptions
from tallydock.sources.landing import LandingZone
from tallydock.streaming import files, sales
from tallydock.tables import SALES
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    make_archive,
    assert_rows_equal,
    make_raw_sales_df,
    make_sales_csv,
)

# Synthetic records: a sale, its correction, and duplicate, stale, invalid and null-key records.
MICRO_BATCHES = [
    [
        {},
        {"status": "Returned", "received_at": datetime(2026, 1, 6, 9)},
        {"serial": None},
    ],
    [
        {},
        {"status": "Late", "received_at": datetime(2025, 1, 1)},
        {"serial": "2", "quantity": "N/A"},
    ],
]
RECORD_JOBS = [
    sales.validate_sales,
    sales.upsert_sales,
    sales.drop_resent_records,
    sales.total_daily_sales,
    sales.enrich_sales,
]


def crash_and_restart(job, warehouse):
    """Fail ``job`` right after it publishes a table but before Spark commits the batch, then rerun it."""
    original_publish = warehouse.publish

    def publish_and_crash(*args):
        original_publish(*args)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(warehouse, "publish", publish_and_crash)
        job(warehouse)
    job(Warehouse(warehouse.spark, warehouse.root.uri, warehouse.database))


@pytest.mark.parametrize("job", RECORD_JOBS, ids=lambda job: job.__name__)
def test_output_is_independent_of_crashes_and_micro_batch_boundaries(
    spark, odd_folder, warehouse, tmp_path, job
):
    if job is sales.enrich_sales:
        job = partial(job, dimensions=DataFolder(spark, odd_folder).dimensions())
    input_dir = str(tmp_path / "inbox")
    for index, batch in enumerate(MICRO_BATCHES):
        make_raw_sales_df(spark, *batch, first_id=10 * index).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
        crash_and_restart(
            partial(job, sales.read_record_stream(spark, input_dir, files_per_batch=1)),
            warehouse,
        )

    single_run_warehouse = Warehouse.scratch(spark)
    job(sales.read_record_stream(spark, input_dir), single_run_warehouse)
    assert warehouse.table_names() == single_run_warehouse.table_names()
    for name in warehouse.table_names():
        assert not single_run_warehouse.read(name).isEmpty()
        assert_rows_equal(warehouse.read(name), single_run_warehouse.read(name))


def test_each_landed_file_is_loaded_once(spark, warehouse, tmp_path):
    landing = LandingZone(
        spark, str(tmp_path / "a+b %41"), ReadOptions(chunk_bytes=1000)
    )
    job = partial(files.load_incremental, landing, table=SALES)
    initial_files = {
        "salesdata/w1/a.csv": make_sales_csv({}, {"quantity": "x"}),
        "salesdata/_held/b.csv": make_sales_csv({}),
    }
    new_files = {
        "salesdata/w 2+%/large.csv": make_sales_csv(*[{}] * 30),
        "other/_held/c.csv": make_sales_csv({}),
    }

    landing.land(make_archive(spark, initial_files))
    crash_and_restart(job, warehouse)
    landing.land(make_archive(spark, initial_files | new_files))
    job(warehouse)
    job(warehouse)

    assert_rows_equal(
        warehouse.read(SALES.name).groupBy("file_path", "run_no").count(),
        [
            ("salesdata/w1/a.csv", 2, 1),
            ("salesdata/_held/b.csv", 2, 1),
            ("salesdata/w 2+%/large.csv", 3, 30),
        ],
    )
    rejected_df = warehouse.read("salesdata_rejects")
    assert_rows_equal(
        rejected_df.select("file_path", "record_no", "reasons"),
        [("salesdata/w1/a.csv", 2, "quantity:type")],
    )


def test_schema_registry_counts_each_file_once_and_only_widens_types(
    spark, landing, warehouse
):
    job = partial(files.track_schemas, landing, files_per_batch=1)
    landing.land(
        make_archive(spark, {"t/a.csv": "n,m\n1.5,\n", "t/b.csv": "N,M\n1,2\n1,3\n"})
    )
    crash_and_restart(job, warehouse)
    layouts_df = infer_file_layouts(warehouse.read(files.SCHEMA_REGISTRY))
    assert_rows_equal(
        layouts_df.select("header", "column_types", "files", "data_rows"),
        [(["n", "m"], ["double", "bigint"], 2, 3)],
    )


def test_hidden_and_long_file_names_load_once_in_both_file_streams(
    spark, landing, warehouse
):
    file_names = [
        "_metadata/c.csv",
        "w1._COPYING_/e.csv",
        ".old/_f.csv",
        "10:30/g.csv",
        "w1/[a]*.csv",
    ]
    file_names.append(f"w1/{'n' * 246}.csv")
    csv_by_path = {f"salesdata/{name}": make_sales_csv({}) for name in file_names} | {
        "salesdata/w1/empty.csv": ""
    }
    for job in (
        partial(files.load_incremental, landing, table=SALES),
        partial(files.track_schemas, landing),
    ):
        landing.land(make_archive(spark, csv_by_path))
        crash_and_restart(job, warehouse)
    files.load_incremental(landing, warehouse, SALES)
    assert_rows_equal(
        warehouse.read(SALES.name).select("file_path"),
        [(f"salesdata/{name}",) for name in file_names],
    )
    assert_rows_equal(
        files.read_schema_registry(warehouse).select("files", "data_rows"),
        [(len(file_names), len(file_names))],
    )
