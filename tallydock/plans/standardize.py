"""Rewrite a folder of mixed-format exports as standard CSV, with one dialect and one header per table."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, size

from tallydock.functions import csv_text
from tallydock.operators.headers import has_valid_names
from tallydock.operators.inference import LAYOUT_HEADER_SQL, most_common_layouts
from tallydock.operators.scaling import LookupTable
from tallydock.sinks.warehouse import Warehouse
from tallydock.sources.csv_files import CsvFiles, data_record_count, parse_records
from tallydock.sources.landing import landed_path_sql
from tallydock.storage import Folder
from tallydock.workspace import materialize

DROPPED_RECORDS = "dropped_records"
REFUSED_FILES = "refused_files"

_COPY_STATS_SCHEMA = (
    "file_path string, kept_records bigint, dropped_records bigint, sha256 string"
)


def standardize_files(
    files: CsvFiles, output_path: str, report_warehouse: Warehouse
) -> DataFrame:
    """Copy each file matching its table's most common header, ignoring column order and case, to ``output_path``.

    Copies are organized by table and batch and named as in a landing zone. They are comma-separated UTF-8 with
    LF line endings, the most common column order and minimal quoting. Ragged records and repeated headers
    go to ``dropped_records`` in ``report_warehouse``, and files with mismatched headers to ``refused_files``.

    Returns each file's ``status`` (``rewritten``, ``refused`` or ``empty``), plus each copy's ``kept_records``,
    ``dropped_records`` and ``sha256``, computed by reading it back. Rerunning overwrites the same copies.
    """
    headers_df = materialize(files.headers())
    layouts = headers_df.filter(has_valid_names()).groupBy("table_name", "layout")
    common_layouts_df = most_common_layouts(
        layouts.agg(count("*").alias("files"), F.min("file_path").alias("first_path"))
    )
    header_lookup = LookupTable(
        common_layouts_df.selectExpr("table_name", LAYOUT_HEADER_SQL).toDF(
            "table_name", "names"
        ),
        ["table_name"],
    )
    status = expr(
        "CASE WHEN header IS NULL THEN 'empty'"
        " WHEN sort_array(header) = sort_array(names) THEN 'rewritten' ELSE 'refused' END"
    )
    file_status_df = header_lookup.attach(headers_df).withColumn("status", status)
    chunks_df = header_lookup.attach(files.chunks(), "inner").filter(
        status == "rewritten"
    )

    reason = "IF(is_ragged, 'ragged', 'repeated_header') AS reason"
    dropped_df = parse_records(chunks_df).filter(
        "record_no > 0 AND (is_ragged OR fields = header_names)"
    )
    report_warehouse.replace_all(
        {
            DROPPED_RECORDS: dropped_df.selectExpr(
                "file_path", "record_no", "raw_record", reason
            ),
            REFUSED_FILES: file_status_df.filter("status = 'refused'").select(
                "file_path", "table_name", "header_names"
            ),
        }
    )
    copy_stats_df = materialize(
        _write_copies(
            _render_chunks(chunks_df),
            Folder.at(report_warehouse.spark, output_path).create(),
        )
    )
    return file_status_df.select("file_path", "table_name", "status").join(
        copy_stats_df, "file_path", "left"
    )


def _render_chunks(chunks_df: DataFrame) -> DataFrame:
    """Serialize each chunk to CSV ``content``, with counts of ``kept`` and ``dropped`` data records."""
    records_sql = f"transform(raw_records, record -> {csv_text.parse_fields_sql('record', 'delimiter')})"
    # The file's first record is its header, so this filter removes it along with any repeated headers.
    data_sql = f"filter({records_sql}, fields -> size(fields) = size(header) AND fields != header_names)"
    line_sql = csv_text.format_record_sql("transform(order, place -> fields[place])")
    header_sql = f"IF(starts_file, {csv_text.format_record_sql('names')}, '')"
    return chunks_df.selectExpr(
        "*",
        "transform(names, name -> int(array_position(header, name)) - 1) AS order",
        f"{data_sql} AS data",
    ).select(
        "file_path",
        "first_record_no",
        "starts_file",
        expr(landed_path_sql()).alias("target"),
        size("data").alias("kept"),
        (data_record_count() - size("data")).alias("dropped"),
        expr(
            f"binary({header_sql} || array_join(transform(data, fields -> {line_sql}), '')) AS content"
        ),
    )


def _write_copies(rendered_df: DataFrame, folder: Folder) -> DataFrame:
    """Stream each file's chunks to its copy in order, and return each copy's record counts and checksum."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_contents(file_chunks: Iterator[dict], stats: dict) -> Iterator[bytes]:
            for chunk in file_chunks:
                stats["kept_records"] += chunk["kept"]
                stats["dropped_records"] += chunk["dropped"]
                yield chunk["content"]

        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for (file_path, target), file_chunks in groupby(
            chunks, itemgetter("file_path", "target")
        ):
            stats = {"file_path": file_path, "kept_records": 0, "dropped_records": 0}
            folder.write(target, iter_contents(file_chunks, stats))
            yield pa.RecordBatch.from_pylist(
                [{**stats, "sha256": folder.measure(target)[1]}]
            )

    sort_keys = "file_path", "first_record_no", desc("starts_file")
    return (
        rendered_df.repartition("file_path")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _COPY_STATS_SCHEMA)
    )
