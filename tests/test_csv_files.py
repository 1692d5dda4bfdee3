"""Tests for parsing CSV files into records. All inputs, including malformed ones, are synthetic."""

import csv
import hashlib
import io
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, spark_partition_id

from tallydock.functions.csv_text import ANY_DELIMITER, BYTE_ORDER_MARK
from tallydock.operators import file_audit, headers
from tallydock.operators.scaling import BROADCAST_LIMIT_SETTING
from tallydock.session import create_literal_df, session_defaults
from tallydock.sources import drop_folder
from tallydock.sources.csv_files import ReadOptions
from tallydock.sources.drop_folder import DropFolder
from tests.support import make_archive, assert_rows_equal, get_query_plan, write_files

VALUES = ["", "a", "x", "7", " é ", "😀", "a,b", '"', '""']
VALUES += ["\n", "\r\n", "\r", "one\n\nx", '\n"\n', "\\", "#", "\n" * 30]


def make_random_csv(rng: random.Random) -> str:
    def make_field() -> str:
        value = rng.choice(VALUES)
        needs_quotes = set(value) & set(',"\r\n') or rng.random() < 0.2
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    records = (
        ",".join(make_field() for _ in range(rng.randint(0, 4)))
        for _ in range(rng.randint(0, 25))
    )
    text = "".join(record + rng.choice(["\n", "\r\n", "\r"]) for record in records)
    return (
        rng.choice(["", BYTE_ORDER_MARK])
        + rng.choice(["", "\n" * 40])
        + rng.choice([text, text.rstrip("\r\n")])
    )


def parse_with_python_csv(text: str) -> list[list]:
    records = csv.reader(io.StringIO(text.removeprefix(BYTE_ORDER_MARK), newline=""))
    return [[value or None for value in record] for record in records if record]


RANDOM_FILES = {
    f"t/{seed}.csv": make_random_csv(random.Random(seed)) for seed in range(60)
}


@pytest.fixture(params=["folder", "archive"])
def open_files(request, spark, tmp_path):
    def make_source(texts, options=ReadOptions()):
        if request.param == "archive":
            return make_archive(spark, texts, options)
        return DropFolder(spark, write_files(tmp_path / "drop [1]", texts), options)

    return make_source


@pytest.mark.parametrize("chunk_bytes", [1, 7, 64, 1 << 20])
def test_records_match_python_csv_for_any_chunk_size(open_files, chunk_bytes):
    files = open_files(RANDOM_FILES, ReadOptions(chunk_bytes=chunk_bytes))
    parsed = {path: parse_with_python_csv(text) for path, text in RANDOM_FILES.items()}
    assert_rows_equal(
        files.records().select(
            "file_path", "record_no", "fields", "header_names", "is_ragged"
        ),
        [
            (path, record_no, fields, records[0], len(fields) != len(records[0]))
            for path, records in parsed.items()
            for record_no, fields in enumerate(records)
        ],
    )
    expected_line_counts = {
        path: len(text.removeprefix(BYTE_ORDER_MARK).encode().splitlines())
        for path, text in RANDOM_FILES.items()
    }
    assert_rows_equal(
        file_audit.count_lines_by_type(files.chunks(), ["file_path"]).select(
            "file_path", "files", "headers", "lines"
        ),
        [
            (path, 1, min(len(records), 1), expected_line_counts[path])
            for path, records in parsed.items()
        ],
    )
    line_counts_df = (
        files.line_counts()
        .groupBy("file_path")
        .agg(count_if("starts_file"), F.sum("lines"))
    )
    assert_rows_equal(
        line_counts_df,
        [(path, 1, count) for path, count in expected_line_counts.items()],
    )


def test_audits_are_independent_of_chunk_size(spark, open_files):
    unchunked = make_archive(spark, RANDOM_FILES)
    chunked = open_files(RANDOM_FILES, ReadOptions(chunk_bytes=50))
    for audit in (
        file_audit.source_counts,
        file_audit.partition_sizes,
        headers.detect_headers,
    ):
        assert_rows_equal(audit(chunked.chunks()), audit(unchunked.chunks()))
    assert_rows_equal(
        file_audit.find_ragged_records(chunked.records()),
        file_audit.find_ragged_records(unchunked.records()),
    )
    assert_rows_equal(
        file_audit.classify_dialects(chunked.edges()),
        file_audit.classify_dialects(unchunked.edges()),
    )
    assert_rows_equal(
        headers.column_name_map(chunked.headers()),
        headers.column_name_map(unchunked.headers()),
    )


def test_largest_unchunked_files_are_distributed_across_tasks(spark, tmp_path):
    texts = {f"stock/small/{n}.csv": "a\n1\n" for n in range(2000)} | {
        "stock/empty.csv": ""
    }
    texts |= {f"stock/big/{n}.csv": ("x" * 1023 + "\n") * 4096 for n in range(20)}
    texts |= {"stock/_hidden.csv": "a\n" * 5000}
    chunks = DropFolder(spark, write_files(tmp_path, texts)).chunks()
    chunk_rows = chunks.select(
        spark_partition_id().alias("task"), "file_path", "lines"
    ).collect()
    assert_rows_equal(
        [row[1:] for row in chunk_rows],
        [(path, text.count("\n")) for path, text in texts.items()],
    )
    for task in {row.task for row in chunk_rows}:
        assert (
            sum(len(texts[row.file_path]) for row in chunk_rows if row.task == task)
            <= 32 << 20
        )


def test_incremental_read_of_many_files_is_partitioned_by_size(
    spark, tmp_path, monkeypatch
):
    task_bytes = 10_000
    monkeypatch.setattr(drop_folder, "MAX_NAMED_FILES", 10)
    monkeypatch.setattr(drop_folder, "PARSE_BYTES", task_bytes)
    old_files, new_files = (
        {f"stock/{batch}/{n}.csv": "1234\n" * 100 for n in range(200)}
        for batch in ("old", "new")
    )
    old_files |= {"stock/old/large.csv": "1234\n" * 500}
    new_files |= {
        "stock/new/large.csv": "1234\n" * 500,
        "stock/new/empty.csv": "",
        "stock/new/_hidden.csv": "a\n",
    }
    files = DropFolder(
        spark,
        write_files(tmp_path, old_files | new_files),
        ReadOptions(chunk_bytes=2000),
    )
    with session_defaults(spark, {BROADCAST_LIMIT_SETTING: "20000"}):
        chunks = files.restricted_to(
            create_literal_df(
                spark, [(path,) for path in new_files], "file_path string"
            )
        ).chunks()
    lines_per_file = Counter()
    lines_per_task = Counter()
    for task, path, line_count in chunks.select(
        spark_partition_id(), "file_path", "lines"
    ).collect():
        lines_per_file[path] += line_count
        lines_per_task[task] += line_count
    assert dict(lines_per_file) == {
        path: text.count("\n") for path, text in new_files.items()
    }
    assert max(lines_per_task.values()) * len("1234\n") <= 2 * task_bytes


def test_large_file_is_split_across_tasks(spark, open_files):
    text = "id,note\n" + "".join(
        f'{n},"{"x" * 90}\nsecond line"\n' for n in range(60_000)
    )
    records = open_files({"big.csv": text}, ReadOptions(chunk_bytes=100_000)).records()
    rows_per_partition = [
        row_count
        for _, row_count in records.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 60_001
    assert len(rows_per_partition) >= min(3, spark.sparkContext.defaultParallelism)


def test_includes_empty_and_hidden_files_but_ignores_other_extensions(open_files):
    csv_texts = {
        "empty.csv": "",
        "_x.csv": "a\n",
        "t/.old/10:30.csv": "é\n",
        "t/k=v/%41 +.csv": "a",
    }
    files = open_files(
        {**csv_texts, "X.CSV": "a\n", "x.csv.tmp": "a\n", "t/notes.txt": "a\n"}
    )
    contents = {path: text.encode() for path, text in csv_texts.items()}
    assert files.table_names() == ["_x", "empty", "t"]
    assert_rows_equal(
        files.manifest().select("file_path", "size_bytes"),
        [(p, len(c)) for p, c in contents.items()],
    )
    assert_rows_equal(
        files.digests().select("file_path", "sha256"),
        [
            (path, hashlib.sha256(content).hexdigest())
            for path, content in contents.items()
        ],
    )
    assert_rows_equal(files.records("t").select("fields"), [(["é"],), (["a"],)])


def test_malformed_quotes_preserve_text(open_files):
    records = open_files(
        {"t.csv": 'a,b\n7" screen,1\n"x"y,2\n3,"never closed\n4,5\n'}
    ).records()
    assert_rows_equal(
        records.select("record_no", "fields"),
        [
            (0, ["a", "b"]),
            (1, ['7" screen', "1"]),
            (2, ['"x"y', "2"]),
            (3, ["3", '"never closed\n4,5\n']),
        ],
    )


def test_very_long_and_very_wide_records_are_not_truncated(open_files):
    long_value = 'say ""hi"", ' * 100_000
    width = 50_000
    files = open_files({"t.csv": f'"{long_value}"\n' + ",".join(['"v"'] * width)})
    assert_rows_equal(
        files.records().selectExpr("size(fields)", "length(fields[0])"),
        [(1, 1_000_000), (width, 1)],
    )
    assert_rows_equal(files.headers().selectExpr("length(header[0])"), [(1_000_000,)])


@pytest.mark.parametrize("chunk_bytes", [5, 1 << 20])
def test_detects_delimiter_per_file(open_files, chunk_bytes):
    texts = {f"t/{ord(d)}.csv": f'id{d}"a,b,c"\n1{d}"x{d}\ny"\n' for d in ANY_DELIMITER}
    records = (
        open_files(texts, ReadOptions(ANY_DELIMITER, chunk_bytes))
        .records()
        .where("record_no = 1")
    )
    assert_rows_equal(
        records.select("header", "fields"),
        [(["id", "a,b,c"], ["1", f"x{d}\ny"]) for d in ANY_DELIMITER],
    )


def test_invalid_utf8_does_not_shift_chunk_boundaries(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(b"id,name\n" + b'1,"caf\xe9\xe9\n\xff"\n' * 20)
    records = (
        DropFolder(spark, str(tmp_path), ReadOptions(chunk_bytes=16))
        .records()
        .where("record_no > 0")
    )
    assert_rows_equal(
        records.selectExpr("record_no", "fields[0]", "is_ragged"),
        [(n, "1", False) for n in range(1, 21)],
    )


def test_file_modified_after_listing_raises(spark, tmp_path):
    files = DropFolder(spark, write_files(tmp_path, {"t.csv": "id\n1"}))
    assert files.table_names() == ["t"]
    write_files(tmp_path, {"t.csv": "id\n12\n"})
    with pytest.raises(Exception, match="has changed since it was listed"):
        files.records().collect()


def test_missing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        DropFolder(spark, str(tmp_path / "nowhere")).manifest()


def test_unpack_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a path inside"):
        make_archive(spark, {"../escaped.csv": "a\n"}).unpack(str(tmp_path / "drop"))
    assert not (tmp_path / "escaped.csv").exists()


def test_reads_all_files_without_python_udfs(spark, tmp_path):
    texts = {
        "t/small.csv": "a\n",
        "t/large.csv": "a\n" * 40,
        "t/_hidden.csv": "a\n",
        "t/.large.csv": "a\n" * 40,
    }
    files = DropFolder(spark, write_files(tmp_path, texts), ReadOptions(chunk_bytes=50))
    assert files.records().count() == 82
    assert not any(
        re.search("Python|Arrow|Pandas", get_query_plan(df))
        for df in (files.records(), files.line_counts())
    )


def test_unclosed_quote_in_large_file_causes_no_error_or_data_loss(spark, tmp_path):
    trailing_text = "".join(f"{n},b\n" for n in range(3, 30))
    texts = {
        "t/broken.csv": f'id,note\n1,a\n2,"open\n{trailing_text}',
        "t/good.csv": "id\n1\n",
    }
    files = DropFolder(
        spark,
        write_files(tmp_path, texts),
        ReadOptions(chunk_bytes=20, record_bytes=40),
    )
    records = (
        files.records()
        .where("record_no > 0")
        .orderBy("file_path", "record_no")
        .collect()
    )
    assert [record.fields for record in records if not record.is_ragged][::2] == [
        ["1", "a"],
        ["1"],
    ]
    ragged_text = "".join(
        record.raw_record.removeprefix('"') for record in records if record.is_ragged
    )
    assert ragged_text == trailing_text


def test_quote_after_unused_delimiter_is_literal(open_files):
    records = open_files(
        {"t.csv": 'a;b\n1,"x;y\n2;z\n'}, ReadOptions(ANY_DELIMITER)
    ).records()
    assert_rows_equal(
        records.select("fields"), [(["a", "b"],), (['1,"x', "y"],), (["2", "z"],)]
    )
