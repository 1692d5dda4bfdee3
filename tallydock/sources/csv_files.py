"""File-, chunk- and record-level DataFrames over a set of source CSV files.

Every DataFrame starts with the file ID columns: ``file_path`` (relative to the drop folder),
``table_name`` and ``partition_0`` (the batch).

A **chunk** is a contiguous sequence of complete records from one file. Most files, including empty
ones, are a single chunk; large files are split for parallel processing. Prefer evaluating
header-only expressions on chunks, where they run once per thousands of records. Chunk columns:

``starts_file``
    True for exactly one chunk per file.
``delimiter``, ``header_names``, ``header``
    The file's delimiter, the values of its first record, and the same values lowercased.
``layout``
    ``header`` serialized as a string, which is cheaper to compare, group by and store.
``lines``, ``raw_records``, ``first_record_no``
    The chunk's physical line count, its unparsed records, and the index of its first record.

A **record** has the file-level columns, plus:

``record_no``
    0 for the file's first record, then 1, 2, ... for its data records.
``raw_record``, ``fields``
    The text without its line terminator, and a variable-length array of values. Empty fields are null.
``is_ragged``
    Whether the field count differs from the header's.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tallydock.functions import csv_text
from tallydock.functions.names import CSV_SUFFIX, batch_sql, sql_array, table_name_sql
from tallydock.storage import Folder
from tallydock.tables import BATCH_COLUMN

FILE_ID_COLUMNS = ("file_path", "table_name", BATCH_COLUMN)
HEADER_COLUMNS = (*FILE_ID_COLUMNS, "delimiter", "header_names", "header", "layout")
COPY_REPORT_SCHEMA = "file_path string, stored_path string, size_bytes bigint"


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading CSV files.

    Each file's delimiter is whichever of ``delimiters`` occurs most often in its first line. Files
    larger than ``chunk_bytes`` are split into chunks of roughly that size. A record longer than
    ``record_bytes``, which indicates an unclosed quote, is split into multiple records.
    """

    delimiters: str = csv_text.COMMA
    chunk_bytes: int = 8 << 20
    record_bytes: int = 128 << 20

    def __post_init__(self):
        if not self.delimiters or not set(self.delimiters) <= set(
            csv_text.ANY_DELIMITER
        ):
            raise ValueError(
                f"Delimiters must be among {csv_text.ANY_DELIMITER!r}, unlike {self.delimiters!r}"
            )


DEFAULT_OPTIONS = ReadOptions()


class CsvFiles(ABC):
    """Storage-agnostic interface to a set of files with a ``.csv`` extension (case-sensitive).

    Methods that accept table names filter to those tables, or include all files if none are given.
    """

    @abstractmethod
    def manifest(self) -> DataFrame:
        """Return one row per file, including empty files, with ``size_bytes`` and ``modified_at``."""

    @abstractmethod
    def restricted_to(self, paths: DataFrame) -> CsvFiles:
        """Return the subset of files whose ``file_path`` is in ``paths``."""

    @abstractmethod
    def chunks(self, *tables: str) -> DataFrame:
        """Return the file contents as one row per chunk."""

    @abstractmethod
    def headers(self, *tables: str) -> DataFrame:
        """Return the ``HEADER_COLUMNS`` for each file. The header is null for files with no records."""

    @abstractmethod
    def line_counts(self) -> DataFrame:
        """Return partial counts in ``lines`` that sum to each file's total. One row per file has ``starts_file`` set."""

    @abstractmethod
    def digests(self) -> DataFrame:
        """Return one row per file with ``modified_at`` and the ``size_bytes`` and ``sha256`` of its content."""

    @abstractmethod
    def edges(self) -> DataFrame:
        """Return one row per file with ``first_line`` (including its terminator) and ``ends_with_break``."""

    @abstractmethod
    def copy_to(self, folder: Folder, target_path: Column) -> DataFrame:
        """Eagerly copy each file byte for byte to ``target_path`` in ``folder``.

        Return one ``COPY_REPORT_SCHEMA`` row per file.
        """

    def table_names(self) -> list[str]:
        """Return the sorted names of tables with at least one file."""
        return sorted(
            row.table_name
            for row in self.manifest().select("table_name").distinct().collect()
        )

    def records(self, *tables: str) -> DataFrame:
        return parse_records(self.chunks(*tables))


def is_header() -> Column:
    return expr("record_no = 0")


def is_regular_data() -> Column:
    """Return a predicate for non-header records whose field count matches the header's."""
    return expr("record_no > 0 AND NOT is_ragged")


def has_header_sql(names: Sequence[str]) -> str:
    """Return a SQL predicate for chunks or records whose lowercased file header equals ``names``."""
    return f"layout = to_json({sql_array(names)})"


def data_record_count() -> Column:
    """Return the number of records in a chunk, excluding the file's first record."""
    return expr("greatest(size(raw_records) - IF(first_record_no = 0, 1L, 0L), 0)")


def identify_csv_files(files: DataFrame, tables: Sequence[str] = ()) -> DataFrame:
    """Filter to the CSV files for ``tables`` (all tables if empty) and add the table and batch columns."""
    id_columns = {
        "table_name": expr(table_name_sql("file_path")),
        BATCH_COLUMN: expr(batch_sql("file_path")),
    }
    return filter_by_tables(
        files.filter(f"endswith(file_path, '{CSV_SUFFIX}')").withColumns(id_columns),
        tables,
    )


def filter_by_tables(df: DataFrame, tables: Sequence[str]) -> DataFrame:
    return df.filter(col("table_name").isin(*tables)) if tables else df


def extract_text_boundaries(files: DataFrame) -> DataFrame:
    """Derive ``first_line`` and ``ends_with_break`` from the ``file_text`` of each ``file_path``."""
    return files.selectExpr(
        "file_path",
        f"{csv_text.first_line_sql('file_text')} AS first_line",
        r"endswith(file_text, '\n') OR endswith(file_text, '\r') AS ends_with_break",
    )


def to_whole_file_splits(files: DataFrame, delimiters: str) -> DataFrame:
    """Convert the ``file_text`` of each ``file_path`` into a single split for :func:`to_chunks`."""
    text_df = files.selectExpr(
        "file_path",
        f"{csv_text.strip_bom_sql('file_text')} AS text",
        f"{csv_text.first_line_sql('file_text')} AS first_line",
    )
    return text_df.selectExpr(
        *("file_path", "true AS starts_file", "0L AS first_record_no"),
        *(
            f"{csv_text.detect_delimiter_sql('first_line', delimiters)} AS delimiter",
            "text AS beginning",
            "text",
        ),
    )


def to_chunks(splits: DataFrame) -> DataFrame:
    """Convert file splits into chunks.

    ``splits`` must have the file ID columns, ``delimiter``, ``starts_file``, ``first_record_no``,
    ``text`` (the split's content) and ``beginning`` (a prefix of the file that includes its entire
    first record). The BOM must already be stripped from both ``text`` and ``beginning``.
    """
    return (
        splits.selectExpr(
            *(*FILE_ID_COLUMNS, "starts_file", "first_record_no"),
            f"{csv_text.first_record_sql('beginning', 'delimiter')} AS first_record",
            f"{csv_text.count_lines_sql('text')} AS lines",
            f"{csv_text.split_records_sql('text', 'delimiter')} AS raw_records",
            "delimiter",
        )
        .selectExpr(
            "*",
            f"{csv_text.parse_fields_sql('first_record', 'delimiter')} AS header_names",
        )
        .selectExpr(
            "* EXCEPT (first_record)",
            "transform(header_names, name -> lower(name)) AS header",
        )
        .selectExpr("*", "to_json(header) AS layout")
    )


def explode_raw_records(chunks: DataFrame) -> DataFrame:
    """Explode ``chunks`` into one row per ``raw_record`` with its ``record_no``. Both are null for empty chunks."""
    # Catalyst inlines an expression into every filter on its result, including the filter it infers
    # below a plain explode. An outer explode gets no inferred filter, so the text is scanned only once.
    return chunks.selectExpr(
        "*", "posexplode_outer(raw_records) AS (place, raw_record)"
    ).selectExpr(
        "* EXCEPT (raw_records, starts_file, lines, first_record_no, place)",
        "starts_file AND coalesce(place, 0) = 0 AS starts_file",
        "first_record_no + place AS record_no",
    )


def parse_records(chunks: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Parse ``chunks`` into records. If ``keep_empty`` is set, each empty chunk yields one null record."""
    raw_df = explode_raw_records(chunks)
    # A single-row explode prevents Catalyst from inlining the field parsing into downstream filters.
    fields = f"explode(array({csv_text.parse_fields_sql('raw_record', 'delimiter')})) AS fields"
    parsed_df = (
        raw_df if keep_empty else raw_df.filter("raw_record IS NOT NULL")
    ).selectExpr("*", fields)
    return parsed_df.selectExpr("*", "size(fields) != size(header) AS is_ragged")
