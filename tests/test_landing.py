"""Tests for copying source files into the landing zone."""

import hashlib

import pytest

from tallydock.queries.files import land_source_files
from tallydock.sources.drop_folder import DropFolder
from tallydock.sources.landing import MANIFEST
from tests.support import (
    make_archive,
    assert_rows_equal,
    connect_duckdb,
    read_files_recursively,
    write_files,
)

# Synthetic source files whose names nearly collide once they are grouped by table and batch.
SOURCE_FILES = {
    "A.b.csv": "\N{BYTE ORDER MARK}id\r\n1\r\n",
    "a_b.csv": "id\n2",
    "a_b/a_b.csv": "id\n3\n",
    "a_b/data/a_b.csv": "id\n4\n",
    "T/x y/z/f.csv": "",
    "t/x y/z/f.csv": "id\n5\n",
    "t/x y/z/10:30.csv": "id\n8\n",
    f"t/x y/z/{'n' * 246}.csv": "id\n9\n",
}


@pytest.fixture
def source(spark, tmp_path):
    return DropFolder(
        spark, write_files(tmp_path / "drop", {**SOURCE_FILES, "notes.txt": "no table"})
    )


def test_copies_each_csv_byte_for_byte_to_unique_path(source, landing):
    receipts = landing.land(source).receipts().collect()
    assert {receipt.landed_folder for receipt in receipts} == {"a_b/data", "t/x y/z"}
    expected = {
        f"{receipt.landed_folder}/{receipt.landed_name}": SOURCE_FILES[
            receipt.file_path
        ].encode()
        for receipt in receipts
    }
    assert len(expected) == len(SOURCE_FILES)
    landed_files = read_files_recursively(landing.folder.path)
    assert {
        path: landed_files[path]
        for path in landed_files
        if not path.startswith(f"{MANIFEST}/")
    } == expected


def test_landing_is_idempotent(spark, source, landing):
    landing.land(source)
    first_run_files = read_files_recursively(landing.folder.path)
    landing.land(make_archive(spark, SOURCE_FILES))
    assert read_files_recursively(landing.folder.path) == first_run_files


def test_landed_files_preserve_source_path_table_and_batch(source, landing):
    landing.land(source)
    assert_rows_equal(
        landing.files().manifest().drop("modified_at"),
        source.manifest().drop("modified_at"),
    )


def test_landing_returns_only_the_current_delivery(spark, source, landing):
    landing.land(source)
    landed_files = landing.land(make_archive(spark, {"t/new.csv": "id\n6\n"}))
    assert_rows_equal(
        landed_files.records().select("file_path", "raw_record"),
        [("t/new.csv", "id"), ("t/new.csv", "6")],
    )


def test_incremental_landing_copies_only_new_and_changed_files(
    spark, source, landing, tmp_path
):
    assert landing.land_new(source).manifest().count() == len(SOURCE_FILES)
    changes = {"t/new.csv": "id\n6\n", "a_b.csv": "id\n7"}
    landed_files = landing.land_new(
        DropFolder(spark, write_files(tmp_path / "drop", changes))
    )
    assert_rows_equal(
        landed_files.manifest().select("file_path"), [(path,) for path in changes]
    )


def test_copy_failure_fails_the_job(source, landing):
    landing.folder.write("t", [b"a file where the table's folder belongs"])
    with pytest.raises(Exception, match="directory"):
        landing.land(source)


def test_reported_sizes_and_checksums_match_source_files(spark, odd_folder):
    texts = (
        connect_duckdb(odd_folder)
        .sql("SELECT file_path, file_text FROM source_files")
        .fetchall()
    )
    contents = {path: text.encode() for path, text in texts if path.endswith(".csv")}
    assert_rows_equal(
        land_source_files(spark, odd_folder).select(
            "file_path", "size_bytes", "sha256"
        ),
        [
            (path, len(content), hashlib.sha256(content).hexdigest())
            for path, content in contents.items()
        ],
    )
