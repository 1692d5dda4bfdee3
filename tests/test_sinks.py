"""Tests for the warehouse, SQL database and CSV export sinks."""

import json
import os

import pyarrow as pa
import pytest
from pyspark.sql.functions import bool_or, col, count, expr

from tallydock.functions.values import INTEGER
from tallydock.session import create_literal_df
from tallydock.sinks.csv_export import export_csv, read_export, list_stale_exports
from tallydock.sinks.warehouse import Warehouse
from tallydock.sources.catalog import catalog_scan
from tallydock.storage import Folder
from tallydock.tables import Field, TableSpec
from tallydock.workspace import unique_name
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    SALES_HEADER,
    assert_rows_equal,
    inject_task_failure,
    read_files_recursively,
    make_sales_df,
)


def assert_table_contents(warehouse, name, expected):
    """Assert that the table has the expected rows when read directly, through SQL and after reattaching its folder."""
    reopened = Warehouse(warehouse.spark, warehouse.root.uri, unique_name("reopened"))
    reopened.attach()
    assert_rows_equal(warehouse.read(name), expected)
    for database in (warehouse.database, reopened.database):
        assert_rows_equal(catalog_scan(warehouse.spark, database, name), expected)


def test_replace_overwrites_rows_and_schema(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    warehouse.replace("t", create_literal_df(spark, [("x",)], "`a.b ($)` string"))
    assert_table_contents(warehouse, "t", [("x",)])


@pytest.mark.parametrize("is_routed", [False, True], ids=["split", "routed"])
def test_task_writes_partitions_without_buffering_all_rows(spark, tmp_path, is_routed):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    session = spark.newSession()
    session.conf.unset(conf_key)

    def generate_batches_with_write_status(batches):
        for _ in range(sum(map(len, batches))):
            write_started = [any(tmp_path.rglob("*.parquet"))] * 1000
            yield pa.record_batch(
                {
                    "part": ["a", "b"] * 500,
                    "filler": ["x" * 1000] * 1000,
                    "is_begun": write_started,
                }
            )

    df = session.range(40, numPartitions=1).mapInArrow(
        generate_batches_with_write_status,
        "part string, filler string, is_begun boolean",
    )
    warehouse = Warehouse(session, str(tmp_path))
    if is_routed:
        staged_tables = warehouse.stage_routed(
            df, col("part"), {"a": df.columns, "b": df.columns}
        )
        partition_dfs = [warehouse.read_staged(table) for table in staged_tables]
    else:
        warehouse.replace("t", df, "part")
        partition_dfs = [warehouse.read("t", [partition]) for partition in "ab"]
    for partition, partition_df in zip("ab", partition_dfs, strict=True):
        assert_rows_equal(
            partition_df.groupBy("part").agg(count("*"), bool_or("is_begun")),
            [(partition, 20_000, True)],
        )
    assert session.conf.get(conf_key, None) is None


def test_failed_write_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.replace_all({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        warehouse.replace_all(
            {"a": spark.range(5), "b": inject_task_failure(spark.range(5))}
        )
    assert_table_contents(warehouse, "a", [(0,)])
    assert_table_contents(warehouse, "b", [(0,)])
    assert len(warehouse.retired_folders()) == 2


def test_reader_keeps_snapshot_after_replace(spark, warehouse):
    warehouse.replace("t", spark.range(2))
    snapshot_df = warehouse.read("t")
    warehouse.replace("t", snapshot_df.selectExpr("id + 10 AS id"))
    assert_rows_equal(snapshot_df, [(0,), (1,)])
    assert_table_contents(warehouse, "t", [(10,), (11,)])


def test_append_is_idempotent_and_allows_new_columns(spark, warehouse):
    warehouse.replace("t", spark.range(1))
    evolved_df = create_literal_df(spark, [("x", 1)], "note string, id bigint")
    assert warehouse.append("t", evolved_df, "second")
    assert not warehouse.append("t", evolved_df, "second")
    assert_table_contents(warehouse, "t", [(0, None), (1, "x")])
    with pytest.raises(TypeError):
        warehouse.append("t", create_literal_df(spark, [("x",)], "id string"), "third")


def test_compaction_preserves_rows_and_load_ids(spark, warehouse):
    for index in range(3):
        warehouse.append("t", spark.range(index, index + 1), f"load-{index}")
    warehouse.compact("t")
    assert len(warehouse.read("t").inputFiles()) == 1
    assert len(warehouse.retired_folders()) == 3
    assert not warehouse.append("t", spark.range(1), "load-0")
    assert warehouse.append("t", spark.range(3, 4), "load-3")
    assert_table_contents(warehouse, "t", [(0,), (1,), (2,), (3,)])


def test_replaces_and_drops_individual_partitions(spark, warehouse):
    schema = "id int, day string"
    warehouse.replace(
        "t",
        create_literal_df(spark, [(1, "a"), (2, "b"), (3, "C d/e=%")], schema),
        split_by="day",
    )
    warehouse.replace_parts(
        "t", ["a", "b"], create_literal_df(spark, [(4, "a")], schema)
    )
    with pytest.raises(ValueError, match="outside"):
        warehouse.replace_parts(
            "t", ["a"], create_literal_df(spark, [(5, "z")], schema)
        )
    assert_table_contents(warehouse, "t", [(4, "a"), (3, "C d/e=%")])


def test_routes_rows_to_multiple_tables_in_one_pass(spark, warehouse):
    df = spark.range(3).selectExpr("id", "'why' AS note")
    columns_by_table = {"odd": ["id", "note"], "unused": ["note"], "even": ["id"]}
    warehouse.publish(
        warehouse.stage_routed(
            df, expr("IF(id % 2 = 0, 'even', 'odd')"), columns_by_table
        )
    )
    assert_table_contents(warehouse, "even", [(0,), (2,)])
    assert_table_contents(warehouse, "unused", [])
    (replaced_folder,) = warehouse.describe("even").folders.values()
    warehouse.replace("even", spark.range(1))
    assert warehouse.retired_folders() == [(warehouse.root / replaced_folder).uri]
    assert_table_contents(warehouse, "odd", [(1, "why")])


NOTES_SPEC = TableSpec("notes", (Field("id", INTEGER), Field("the.note($)")))
NOTES_SCHEMA = "id bigint, `the.note($)` string"


def test_export_partitions_by_batch_and_writes_headers(spark, tmp_path):
    folder = Folder(
        export_csv(
            make_sales_df(spark, {"partition_0": "a"}, {"partition_0": "b"}),
            str(tmp_path),
        )
    ).path
    csv_by_partition = {
        os.path.dirname(path): content
        for path, content in read_files_recursively(folder).items()
        if path.endswith(".csv")
    }
    assert sorted(csv_by_partition) == ["partition_0=a", "partition_0=b"]
    assert all(
        content.decode().startswith(SALES_HEADER + "\n")
        for content in csv_by_partition.values()
    )


def test_export_replaces_previous_export_only_on_success(spark, tmp_path):
    replacement_df = make_sales_df(
        spark, {"partition_0": "007", "description": "", "grade": None}
    )
    export_csv(make_sales_df(spark, {"partition_0": "gone"}), str(tmp_path))
    export_csv(replacement_df, str(tmp_path))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        export_csv(inject_task_failure(make_sales_df(spark, {})), str(tmp_path))
    assert_rows_equal(read_export(spark, str(tmp_path)), replacement_df)


def test_export_tracks_current_files_and_stale_folders(spark, tmp_path):
    df = make_sales_df(
        spark,
        *(
            {"partition_0": name}
            for name in ["", "_", "a_", "__HIVE_DEFAULT_PARTITION__"]
        ),
    )
    first_uri, second_uri = (export_csv(df, str(tmp_path)) for _ in range(2))
    assert_rows_equal(read_export(spark, str(tmp_path)), df)
    assert list_stale_exports(spark, str(tmp_path)) == [first_uri]
    current_files = [
        path
        for path in read_files_recursively(tmp_path)
        if path.endswith(".csv") and second_uri.endswith(path.split("/")[0])
    ]
    assert (
        json.loads((tmp_path / "_export.json").read_text())["files"]
        == sorted(current_files)
        and len(current_files) == 4
    )
