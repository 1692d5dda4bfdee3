"""A drop folder archived as a table, with one row per file.

Millions of small files are slow to list and open, so historical deliveries are usually stored this
way. An archive can be audited in place, ingested, or extracted back into a folder.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallydock.operators.scaling import LookupTable, ensure_parallelism
from tallydock.session import force_evaluation
from tallydock.sources.csv_files import (
    COPY_REPORT_SCHEMA,
    DEFAULT_OPTIONS,
    FILE_ID_COLUMNS,
    HEADER_COLUMNS,
    CsvFiles,
    ReadOptions,
    to_chunks,
    extract_text_boundaries,
    identify_csv_files,
    to_whole_file_splits,
)
from tallydock.sources.drop_folder import DropFolder
from tallydock.storage import Folder, for_each_file
from tallydock.workspace import materialize

ARCHIVED_FILE_SCHEMA = "file_path string, modified_at timestamp_ntz, file_text string"

_SIZE_BYTES_SQL = "bigint(octet_length(file_text)) AS size_bytes"


class FileArchive(CsvFiles):
    """CSV source backed by ``files``, which has a unique ``file_path``, ``modified_at`` and the full ``file_text``."""

    def __init__(self, files: DataFrame, options: ReadOptions = DEFAULT_OPTIONS):
        self.files = files
        self.options = options

    def split_at(self, cutoff: datetime) -> tuple[FileArchive, FileArchive]:
        """Return two archives: files modified before ``cutoff``, and files modified at or after it."""
        is_before_cutoff = expr(f"modified_at < TIMESTAMP_NTZ '{cutoff.isoformat()}'")
        earlier_df = self.files.filter(is_before_cutoff)
        later_df = self.files.filter(~is_before_cutoff)
        return FileArchive(earlier_df, self.options), FileArchive(
            later_df, self.options
        )

    def only(self, *tables: str) -> FileArchive:
        """Filter to the source files for ``tables``, or keep all files if no tables are given."""
        return (
            FileArchive(
                identify_csv_files(self.files, tables).select(self.files.columns),
                self.options,
            )
            if tables
            else self
        )

    def manifest(self) -> DataFrame:
        return identify_csv_files(self.files).selectExpr(
            *FILE_ID_COLUMNS, _SIZE_BYTES_SQL, "modified_at"
        )

    def restricted_to(self, paths_df: DataFrame) -> FileArchive:
        return FileArchive(
            LookupTable(paths_df.select("file_path"), ["file_path"]).attach(
                self.files, "semi"
            ),
            self.options,
        )

    def chunks(self, *tables: str) -> DataFrame:
        is_large = expr(f"octet_length(file_text) > {self.options.chunk_bytes}")
        small_file_chunks_df = self._whole_files(
            self._spread_files.filter(~is_large), tables
        )
        return small_file_chunks_df.unionByName(
            _dealt_out(self._whole_files(self.files.filter(is_large), tables))
        )

    def headers(self, *tables: str) -> DataFrame:
        return self._whole_files(self.files, tables).select(*HEADER_COLUMNS)

    def line_counts(self) -> DataFrame:
        return self._whole_files(self.files).select(
            *FILE_ID_COLUMNS, "starts_file", "lines"
        )

    def digests(self) -> DataFrame:
        return identify_csv_files(self.files).selectExpr(
            *FILE_ID_COLUMNS,
            "modified_at",
            _SIZE_BYTES_SQL,
            "sha2(file_text, 256) AS sha256",
        )

    def edges(self) -> DataFrame:
        return identify_csv_files(extract_text_boundaries(self.files))

    def copy_to(self, folder: Folder, copy_path: Column) -> DataFrame:
        return materialize(
            _write_text_files(identify_csv_files(self._spread_files), folder, copy_path)
        )

    def unpack(self, path: str) -> DropFolder:
        """Extract all files, including non-CSV files, into the folder ``path``, preserving relative paths."""
        spark = self.files.sparkSession
        force_evaluation(
            _write_text_files(
                self._spread_files, Folder.at(spark, path), expr("file_path")
            )
        )
        return DropFolder(spark, path, self.options)

    @cached_property
    def _spread_files(self) -> DataFrame:
        return ensure_parallelism(self.files, "file_path")

    def _whole_files(self, files: DataFrame, tables: Sequence[str] = ()) -> DataFrame:
        """Return one chunk per file."""
        return to_chunks(
            identify_csv_files(
                to_whole_file_splits(files, self.options.delimiters), tables
            )
        )


def _write_text_files(
    files: DataFrame, folder: Folder, target_path_col: Column
) -> DataFrame:
    def write_file(file_path: str, target_path: str, content: bytes) -> Iterator[tuple]:
        yield file_path, target_path, folder.write(target_path, [content])

    folder.create()
    write_args_df = files.select(
        "file_path", target_path_col.alias("target"), expr("binary(file_text)")
    )
    return for_each_file(write_args_df, write_file, COPY_REPORT_SCHEMA)


def _dealt_out(files: DataFrame) -> DataFrame:
    """Split each whole-file chunk into at most one slice per core, then repartition the slices."""
    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    slice_length_sql = f"int(size(raw_records) div {num_partitions} + 1)"
    slices_sql = (
        f"transform(sequence(0, greatest(size(raw_records) - 1, 0), {slice_length_sql}),"
        f" start -> struct(bigint(start) AS first_record_no, slice(raw_records, start + 1, {slice_length_sql}) AS raw_records))"
    )
    slices_df = files.selectExpr(
        "* EXCEPT (first_record_no, raw_records)", f"inline({slices_sql})"
    )
    is_first_slice_sql = "first_record_no = 0"
    chunks_df = slices_df.withColumns(
        {
            "starts_file": expr(is_first_slice_sql),
            "lines": expr(f"IF({is_first_slice_sql}, lines, 0)"),
        }
    )
    return chunks_df.repartition(num_partitions)
