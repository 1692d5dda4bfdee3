"""Tests for repairing malformed files. Held-out sales are corrupted, repaired and compared with the originals."""

import csv
import io
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tallydock.operators import repair
from tallydock.queries import files
from tallydock.tables import SALES_COLUMNS, Field, TableSpec
from tests.odd_tables import write_tables
from tests.support import make_archive, assert_rows_equal, get_data_dir

DESCRIPTION = SALES_COLUMNS.index("description")
GRADE = SALES_COLUMNS.index("grade")


@pytest.fixture(scope="module")
def all_sales():
    return pq.read_table(f"{get_data_dir('sf0.01')}/salesdata.parquet").to_pylist()


@pytest.fixture(scope="module")
def held_out(all_sales):
    """Return complete, normal-width sales that have commas in the description and are excluded from the loaded data."""
    rows = ([sale[name] for name in SALES_COLUMNS] for sale in all_sales[::50])
    clean_rows = (
        row
        for row in rows
        if all(
            value and str(value).isprintable() and len(str(value)) < 99 for value in row
        )
    )
    return [row for row in clean_rows if "," in row[DESCRIPTION]]


@pytest.fixture(
    params=[1, 15], ids=["thousands of loaded rows", "over a hundred thousand"]
)
def folder_with(request, all_sales, tmp_path):
    def offset_keys(sale, offset):
        return {
            **sale,
            **{
                name: sale[name] and sale[name] + offset
                for name in ("serial", "sales_order_id")
            },
        }

    loaded_sales = [
        offset_keys(sale, offset)
        for offset in range(request.param)
        for sale in all_sales[1::2]
    ]

    def write_data_folder(records_by_file):
        source_files = []
        for name, records in records_by_file.items():
            csv.writer(buffer := io.StringIO()).writerows(records)
            source_files.append(
                (f"salesdata/{name}.csv", datetime(2026, 3, 1), buffer.getvalue())
            )
        return write_tables(
            tmp_path, {"source_files": source_files, "salesdata": loaded_sales}
        )

    return write_data_folder


def test_matches_renamed_and_headerless_columns_to_schema(spark, held_out, folder_with):
    rename_map = {
        "sku": "Item",
        "customer_id": "buyer",
        "quantity": "qty",
        "sales_date": "",
        "status": "state",
    }
    renamed_records = [
        [rename_map.get(name, name) for name in SALES_COLUMNS],
        *held_out,
    ]
    folder = folder_with(
        {
            "declared": [SALES_COLUMNS, *held_out],
            "headerless": held_out,
            "all_renamed": [[f"src_{name}" for name in SALES_COLUMNS], *held_out],
            "renamed": [
                [*record[::-1], "~~" if index else "remark"]
                for index, record in enumerate(renamed_records)
            ],
        }
    )
    assert_rows_equal(
        files.match_renamed_columns(spark, folder).select(
            "file_path", "column_no", "column_name"
        ),
        [
            *(
                ("salesdata/headerless.csv", n, name)
                for n, name in enumerate(SALES_COLUMNS, start=1)
            ),
            *(
                ("salesdata/all_renamed.csv", n, name)
                for n, name in enumerate(SALES_COLUMNS, start=1)
            ),
            *(
                ("salesdata/renamed.csv", n, name)
                for n, name in enumerate([*SALES_COLUMNS[::-1], None], start=1)
            ),
        ],
    )
    assert_rows_equal(
        files.load_matched_files(spark, folder).select(*SALES_COLUMNS), held_out * 3
    )


def test_most_ragged_records_are_restored_exactly(spark, held_out, folder_with):
    def make_corruptions(row):
        """Map each corruption type to its malformed records and the expected repaired row."""
        before = row[:DESCRIPTION]
        description = row[DESCRIPTION]
        after = row[DESCRIPTION + 1 :]
        return {
            "unquoted_commas": ([before + description.split(",") + after], row),
            "trailing_note": ([[*row, "see note"]], row),
            "cut_short": ([row[:-2]], [*row[:-2], None, None]),
            "field_missing": (
                [row[:GRADE] + row[GRADE + 1 :]],
                [*row[:GRADE], None, *row[GRADE + 1 :]],
            ),
            "line_break": (
                [[*before, description], ["more", *after]],
                [*before, f"{description}\nmore", *after],
            ),
        }

    records_by_file, expected_rows = {}, {}
    for row in held_out:
        for kind, (malformed_records, expected_row) in make_corruptions(row).items():
            file_records = records_by_file.setdefault(kind, [SALES_COLUMNS])
            expected_rows[f"salesdata/{kind}.csv", len(file_records)] = expected_row
            file_records += malformed_records
    results = files.repair_ragged_records(spark, folder_with(records_by_file)).collect()
    assert len(results) == sum(
        len(file_records) - 1 for file_records in records_by_file.values()
    )
    restored_paths = [
        result.file_path
        for result in results
        if result.recovered
        and [result[name] for name in SALES_COLUMNS] == expected_rows.get(result[:2])
    ]
    recovery_rates = {
        kind: restored_paths.count(f"salesdata/{kind}.csv") / len(held_out)
        for kind in records_by_file
    }
    assert min(recovery_rates.values()) >= 0.9, recovery_rates


def test_repair_returns_one_result_per_edge_case_ragged_record(spark, odd_folder):
    record_cols = ["file_path", "record_no", "raw_record"]
    ragged_df = files.quarantine_ragged_records(spark, odd_folder).filter(
        "file_path ILIKE 'salesdata%'"
    )
    assert_rows_equal(
        files.repair_ragged_records(spark, odd_folder).select(record_cols),
        ragged_df.select(record_cols),
    )


def test_matched_column_names_are_unique_per_edge_case_file(spark, odd_folder):
    matches = files.match_renamed_columns(spark, odd_folder).collect()
    matched_columns = [
        (match.file_path, match.column_name) for match in matches if match.column_name
    ]
    assert matched_columns and len(matched_columns) == len(set(matched_columns))


def test_matches_very_sparse_column(spark):
    spec = TableSpec("t", (Field("id"), Field("flag")))
    loaded_df = spark.range(200_000).selectExpr(
        "string(id)", "IF(id < 3, 'RECALLED', NULL) AS flag"
    )
    chunks = make_archive(spark, {"t.csv": "mark,id\nRECALLED,5\n"}).chunks()
    matches_df = repair.match_columns(
        chunks, repair.build_feature_lookup(loaded_df, spec), spec
    )
    assert_rows_equal(
        matches_df.select("source_name", "column_name"),
        [("mark", "flag"), ("id", "id")],
    )
