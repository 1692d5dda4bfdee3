"""Audit reports on source files: their contents and the data quality issues to fix upstream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    count,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    split,
    struct,
)

from tallydock.functions import csv_text
from tallydock.functions.names import table_subfolder_sql, source_stem_sql, sql_text
from tallydock.operators.scaling import with_group_totals
from tallydock.operators.validation import REASONS
from tallydock.sources.csv_files import data_record_count, explode_raw_records
from tallydock.tables import BATCH_COLUMN
from tallydock.workspace import materialize


def file_manifest(manifest: DataFrame) -> DataFrame:
    """List each file's table, batch and size, and flag tables fed by more than one source name."""
    stem = expr(source_stem_sql("file_path"))
    aggregations = {"first_stem": ("min", stem), "last_stem": ("max", stem)}
    return with_group_totals(
        manifest, ["table_name"], "file_path", aggregations
    ).selectExpr(
        "file_path",
        "table_name",
        f"{BATCH_COLUMN} AS batch",
        "size_bytes",
        "NOT contains(file_path, '/') AS top_level",
        "first_stem != last_stem AS name_clash",
    )


def with_path_partitions(df: DataFrame, levels: int = 2) -> DataFrame:
    """Add string columns ``partition_1`` onward from the ``file_path`` directories below the batch directory."""
    partition_exprs = (
        f"{table_subfolder_sql('file_path', level)} AS partition_{level}"
        for level in range(1, levels)
    )
    return df.selectExpr("*", *partition_exprs)


def partition_sizes(chunks: DataFrame) -> DataFrame:
    """Count files and data records by table and its first two partition levels."""
    return (
        explode_raw_records(with_path_partitions(chunks))
        .groupBy("table_name", BATCH_COLUMN, "partition_1")
        .agg(
            count_if("starts_file").alias("files"),
            expr("count_if(record_no > 0) AS data_records"),
        )
    )


def count_lines_by_type(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the ``files``, ``headers`` and ``lines`` in each group of chunks, with lines broken down by type.

    Each line starts a record (``records``), follows a line break inside a quoted field
    (``quoted_breaks``), or is blank (``blank_lines``).
    """
    counts = (
        chunks.withColumn("joined", array_join("raw_records", ","))
        .groupBy(*keys)
        .agg(
            expr("count_if(starts_file) AS files"),
            expr("count_if(first_record_no = 0 AND size(raw_records) > 0) AS headers"),
            expr("sum(lines) AS lines"),
            expr("sum(size(raw_records)) AS records"),
            expr(
                f"sum(greatest({csv_text.count_lines_sql('joined')} - 1, 0)) AS quoted_breaks"
            ),
        )
    )
    return counts.selectExpr("*", "lines - records - quoted_breaks AS blank_lines")


def source_counts(chunks: DataFrame) -> DataFrame:
    """Reconcile each file's line and record counts, accounting for blank lines and quoted line breaks."""
    return count_lines_by_type(chunks, ["file_path", "table_name"]).selectExpr(
        "file_path",
        "table_name",
        "lines - 1 AS lines_less_header",
        "records - headers AS data_records",
        "blank_lines",
        "quoted_breaks",
    )


def classify_dialects(file_boundaries: DataFrame) -> DataFrame:
    """Detect each file's byte order mark, delimiter and line ending from its first line."""
    delimiter_entries = ", ".join(
        f"{sql_text(delimiter)}, '{name}'"
        for name, delimiter in csv_text.DELIMITERS.items()
    )
    delimiter_count = csv_text.count_occurrences_sql(
        csv_text.unquoted_part_sql("line"), "delimiter"
    )
    return (
        file_boundaries.selectExpr(
            "*", f"{csv_text.strip_bom_sql('first_line')} AS line"
        )
        .selectExpr(
            "*",
            f"{csv_text.detect_delimiter_sql('line', csv_text.ANY_DELIMITER)} AS delimiter",
        )
        .selectExpr(
            "file_path",
            "line != first_line AS has_bom",
            f"map({delimiter_entries})[delimiter] AS delimiter_name",
            rf"IF(line RLIKE r'\A[^\r\n]', int({delimiter_count}) + 1, 0) AS header_fields",
            r"CASE WHEN endswith(line, '\r\n') THEN 'CRLF' WHEN endswith(line, '\n') THEN 'LF'"
            r" WHEN endswith(line, '\r') THEN 'CR' END AS line_end",
            "ends_with_break",
        )
    )


def find_ragged_records(records: DataFrame) -> DataFrame:
    """Return records with too few or too many fields, along with their location and raw text."""
    return records.filter("is_ragged").selectExpr(
        "file_path",
        "record_no",
        "size(header) AS expected_fields",
        "size(fields) AS found_fields",
        "raw_record",
    )


def summarize_rejects(rejects: DataFrame) -> DataFrame:
    """Count rejected records and affected files by ``table_name`` and reason, and locate the first occurrence.

    A record with several invalid values is counted under each of its reasons.
    """
    per_file = (
        rejects.withColumn("reason", explode(split(REASONS, ",")))
        .groupBy("table_name", "reason", "file_path")
        .agg(count("*").alias("records"), F.min("record_no").alias("record_no"))
    )
    return per_file.groupBy("table_name", "reason").agg(
        F.sum("records").alias("records"),
        count("*").alias("files"),
        F.min("file_path").alias("first_file"),
        min_by("record_no", "file_path").alias("first_record_no"),
    )


def find_duplicate_files(digests: DataFrame, chunks: DataFrame) -> DataFrame:
    """Match each file to the earliest byte-identical file in its table and count the records it duplicates.

    Files are compared by SHA-256 digest to avoid grouping on their contents. A file with no data
    records adds no duplicate rows, so it is never treated as a duplicate.
    """
    record_counts = chunks.groupBy("file_path").agg(
        F.sum(data_record_count()).alias("data_records")
    )
    files = materialize(digests.join(record_counts, "file_path")).withColumn(
        "loner", expr("IF(data_records = 0, file_path, NULL)")
    )
    aggregations = {
        "original": ("min", struct("modified_at", "file_path")),
        "copies": ("sum", lit(1)),
    }
    return with_group_totals(
        files, ["table_name", "sha256", "loner"], "file_path", aggregations
    ).selectExpr(
        "file_path",
        "table_name",
        "original.file_path AS original_path",
        "copies",
        "IF(original.file_path = file_path, 0, data_records) AS surplus_records",
    )
