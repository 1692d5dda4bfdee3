"""Tests for crawling files into the catalog. All files are synthetic."""

import re
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from tallydock.operators.inference import (
    compute_column_stats,
    infer_file_layouts,
    merge_evidence,
)
from tallydock.plans import evolve
from tallydock.queries.schemas import crawl_mixed_delimiters
from tallydock.sources.catalog import RECORDS, catalog_scan
from tests.odd_tables import write_tables
from tests.support import make_archive, assert_rows_equal

FILES = {
    "Stock/w1/a.csv": 'SKU,Units\na,"1"\nragged\n',
    "Stock/w2/b.csv": "sku,units\nb,2\n",
    "Stock/w2/other.csv": "units,sku\n3,c\n",
    "words.csv": "id,name\n'1',a\n",
    "doubled.csv": "id,ID\n1,2\n",
    "empty.csv": "",
}


def test_files_with_different_delimiters_form_one_table(spark, tmp_path):
    texts = {
        "t/a.csv": "name;n\na,b;1\n",
        "t/b.csv": 'Name\tN\n"c\nd"\t2.5\n\n',
        "t/c.csv": "name|n\n|\nx\n",
        "t/d.csv": "",
    }
    data_dir = write_tables(
        tmp_path,
        {
            "source_files": [
                (p, datetime(2026, 3, 1), text) for p, text in texts.items()
            ]
        },
    )
    assert_rows_equal(
        crawl_mixed_delimiters(spark, data_dir),
        [
            ("t", 1, "name", "string", 3),
            ("t", 2, "n", "double", 3),
            ("t", 3, "partition_0", "string", 3),
        ],
    )


def test_append_with_schema_evolution_preserves_existing_files_and_is_idempotent(
    spark, warehouse
):
    second_delivery = make_archive(
        spark, {"t/w2/b.csv": "Note,ID\nx,2\n", "t/w2/headerless.csv": "3,y\n4,z\n"}
    )
    evolve.append_delivery(
        warehouse,
        "t",
        make_archive(spark, {"t/w1/a.csv": "id,old\n1,a\n"}),
        "id",
        "first",
    )
    existing_files = set(warehouse.read("t").inputFiles())
    for _ in range(2):
        evolve.append_delivery(warehouse, "t", second_delivery, "id", "second")
    assert existing_files < set(warehouse.read("t").inputFiles())
    assert_rows_equal(
        spark.sql(f"SELECT partition_0, id, old, note FROM {warehouse.database}.t"),
        [("w1", "1", "a", None), ("w2", "2", None, "x")],
    )


def test_column_stats_size_is_independent_of_file_count(spark):
    texts = {
        f"stock/w1/{n:03}.csv": f"sku,units,price\na,{n},1.5\n" for n in range(200)
    }
    stats_df = compute_column_stats(make_archive(spark, texts).records())
    assert stats_df.count() == 6
    layouts = infer_file_layouts(stats_df).select(
        "first_path", "files", "data_rows", "column_types"
    )
    assert_rows_equal(
        layouts, [("stock/w1/000.csv", 200, 200, ["string", "bigint", "double"])]
    )


def test_column_stats_size_is_independent_of_null_patterns(spark):
    values = ["7", "1.5", "x"] * 3
    records = (
        ",".join(value * (mask >> i & 1) for i, value in enumerate(values))
        for mask in range(512)
    )
    stats_df = compute_column_stats(
        make_archive(
            spark, {"t.csv": "\n".join(["a,b,c,d,e,f,g,h,i", *records])}
        ).records()
    )
    assert stats_df.count() == 2 * len(values)
    layouts = infer_file_layouts(stats_df).select("files", "data_rows", "column_types")
    assert_rows_equal(layouts, [(1, 512, ["bigint", "double", "string"] * 3)])


def test_infers_widest_type_per_column_in_wide_tables(spark):
    cases = [
        ("7", "", "bigint"),
        ("7", "1.5", "double"),
        ("x", "7", "string"),
        ("", "", "string"),
        ("", "7", "bigint"),
    ]
    texts, expected = {}, []
    for width in (1, 32, 33, 64, 70):
        first_row, second_row, types = zip(*(cases * 14)[:width], strict=True)
        header = ",".join(f"c{i}" for i in range(width))
        for path, record in (("w1/a", first_row), ("w1/b", second_row), ("w2/c", ())):
            texts[f"t{width}/{path}.csv"] = (
                header + "\n" + ",".join(f'"{value}"' for value in record)
            )
        expected.append((f"t{width}/w1/a.csv", 3, 2, 2, list(types)))
    layouts = infer_file_layouts(
        compute_column_stats(make_archive(spark, texts).records())
    )
    assert_rows_equal(
        layouts.select("first_path", "files", "batches", "data_rows", "column_types"),
        expected,
    )


def test_column_stats_for_many_batches_are_distributed_across_partitions(spark):
    texts = {f"stock/w{n}/a.csv": "sku,units\na,1\n" for n in range(200)}
    stats_df = merge_evidence(
        compute_column_stats(make_archive(spark, texts).records())
    )
    partition_ids = [
        partition_id
        for (partition_id,) in stats_df.select(spark_partition_id()).collect()
    ]
    assert len(partition_ids) == 400
    assert len(set(partition_ids)) >= min(3, spark.sparkContext.defaultParallelism)


def test_task_indexes_many_tables_without_buffering_all_records(
    spark, catalog, tmp_path, monkeypatch
):
    table_names = [f"t{n}" for n in range(10)]
    files = make_archive(spark, {f"{name}.csv": "a,b\n" * 100 for name in table_names})
    index_folder = tmp_path / "catalog" / RECORDS

    def repeat_with_output_file_count(batches):
        arrow_table = pa.Table.from_batches(batches).drop_columns("fields")
        for _ in range(40):
            fields = [str(len(list(index_folder.rglob("*.parquet")))), "x" * 1000]
            yield from arrow_table.append_column(
                "fields", pa.array([fields] * len(arrow_table))
            ).to_batches()

    records = files.records().selectExpr("* EXCEPT (fields)", "fields").coalesce(1)
    monkeypatch.setattr(
        files,
        "records",
        lambda: records.mapInArrow(repeat_with_output_file_count, records.schema),
    )
    catalog.index(files)
    grouped_by_table = (
        catalog.records()
        .selectExpr("table_name", "int(fields[0]) AS begun_files")
        .groupBy("table_name")
    )
    assert_rows_equal(grouped_by_table.count(), [(name, 4000) for name in table_names])
    assert_rows_equal(
        grouped_by_table.max("begun_files"),
        [(name, len(table_names)) for name in table_names],
    )
