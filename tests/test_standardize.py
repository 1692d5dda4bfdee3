"""Tests for standardizing mixed-dialect exports as plain CSV. The inline sample files are synthetic."""

import csv
import hashlib
import io
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tallydock.functions.csv_text import ANY_DELIMITER, BYTE_ORDER_MARK
from tallydock.plans import standardize
from tallydock.queries.files import standardize_csv_files
from tallydock.sources.csv_files import ReadOptions
from tallydock.sources.drop_folder import DropFolder
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    read_files_recursively,
    write_files,
)

FILES = {
    "T/w1/a.csv": f'{BYTE_ORDER_MARK}Id;Note\r\n1;a,b\r\n\r\nId;Note\r\n2\r\n;"say ""hi""\r\nagain"',
    "T/w2/b.csv": 'note|id\n"x"|3\nx|3\n',
    "T/w2/c.csv": "id,note\n",
    "T/w2/headerless.csv": "4,y\n",
    "T/w2/empty.csv": "",
    "lone.csv": 'name\n""\n',
}
STANDARDIZED_FILES = {
    "t/w1/from-T-a.csv": b'id,note\n1,"a,b"\n,"say ""hi""\nagain"\n',
    "t/w2/from-T-b.csv": b"id,note\n3,x\n3,x\n",
    "t/w2/from-T-c.csv": b"id,note\n",
    "lone/data/root-lone.csv": b'name\n""\n',
}


@pytest.mark.parametrize("chunk_bytes", [9, 1 << 20])
def test_standardization_writes_plain_csv_and_is_idempotent(
    spark, warehouse, tmp_path, chunk_bytes
):
    files = DropFolder(
        spark,
        write_files(tmp_path / "drop", FILES),
        ReadOptions(ANY_DELIMITER, chunk_bytes),
    )
    for _ in range(2):
        report_df = standardize.standardize_files(
            files, str(tmp_path / "clean"), warehouse
        )
        assert read_files_recursively(tmp_path / "clean") == STANDARDIZED_FILES
    outcomes = [
        ("rewritten", 2, 2),
        ("rewritten", 2, 0),
        ("rewritten", 0, 0),
        ("refused", None, None),
    ]
    outcomes += [("empty", None, None), ("rewritten", 1, 0)]
    assert_rows_equal(
        report_df.drop("table_name", "sha256"),
        [(path, *outcome) for path, outcome in zip(FILES, outcomes, strict=True)],
    )
    assert_rows_equal(
        warehouse.read(standardize.DROPPED_RECORDS),
        [
            ("T/w1/a.csv", 2, "Id;Note", "repeated_header"),
            ("T/w1/a.csv", 3, "2", "ragged"),
        ],
    )
    assert_rows_equal(
        warehouse.read(standardize.REFUSED_FILES),
        [("T/w2/headerless.csv", "t", ["4", "y"])],
    )


def parse_csv(text):
    text = re.sub(r"\r\n?", "\n", text.removeprefix(BYTE_ORDER_MARK))
    outside_quotes = "".join(text.partition("\n")[0].split('"')[::2])
    return [
        row
        for row in csv.reader(
            io.StringIO(text), delimiter=max(ANY_DELIMITER, key=outside_quotes.count)
        )
        if row
    ]


def test_standardized_files_match_stdlib_csv_reference(spark):
    report = (
        standardize_csv_files(spark, get_data_dir("sf0.01"))
        .orderBy("file_path")
        .collect()
    )
    partner_files = pq.read_table(
        f"{get_data_dir('sf0.01')}/partner_files.parquet"
    ).to_pylist()
    records_by_path = {
        file["file_path"]: parse_csv(file["file_text"])
        for file in partner_files
        if file["file_path"].endswith(".csv")
    }
    headers = {
        path: tuple(map(str.lower, records[0]))
        for path, records in records_by_path.items()
        if records
    }
    header_counts = defaultdict(Counter)
    for file in report:
        if (
            (header := headers.get(file.file_path))
            and all(header)
            and len(set(header)) == len(header)
        ):
            header_counts[file.table_name][header] += 1

    assert [file.file_path for file in report] == sorted(records_by_path)
    for path, table, *outcome in report:
        canonical_header = max(
            header_counts[table], key=header_counts[table].get, default=()
        )
        if path not in headers or sorted(headers[path]) != sorted(canonical_header):
            assert outcome == [
                "refused" if path in headers else "empty",
                None,
                None,
                None,
            ]
            continue
        header_row, *data_rows = records_by_path[path]
        valid_rows = (
            row
            for row in data_rows
            if len(row) == len(header_row) and row != header_row
        )
        output_rows = [
            [row[headers[path].index(name)] for name in canonical_header]
            for row in valid_rows
        ]
        csv.writer(buffer := io.StringIO(), lineterminator="\n").writerows(
            [canonical_header, *output_rows]
        )
        digest = hashlib.sha256(buffer.getvalue().encode()).hexdigest()
        assert outcome == [
            "rewritten",
            len(output_rows),
            len(data_rows) - len(output_rows),
            digest,
        ]
