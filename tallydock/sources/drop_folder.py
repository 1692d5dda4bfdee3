"""Read CSV files recursively from a folder on shared storage.

Small files are read whole with Spark's ``binaryFile`` source, large files are split with the ``text``
source, and records are parsed in Spark SQL. Both sources skip empty and hidden files, but count
reconciliation must cover every file. The folder is therefore also listed independently: empty files
come from that listing, and hidden files are read from staged copies with Spark-readable names.
"""

from __future__ import annotations

import math
from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from tallydock.functions.names import CSV_SUFFIX, sql_text
from tallydock.operators.frames import union_all
from tallydock.operators.scaling import LookupTable
from tallydock.session import force_evaluation, session_defaults
from tallydock.sources import large_files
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
from tallydock.storage import Entry, Folder, for_each_file
from tallydock.workspace import materialize, scratch_folder

# Max number of explicit file paths to pass to Spark. Above this, Spark lists the whole folder.
MAX_NAMED_FILES = 100_000
# Target bytes per copy or checksum task.
TASK_BYTES = 128 << 20
# Approximate max bytes per parse task. Parsed records are several times larger than their raw text.
PARSE_BYTES = 32 << 20

# Lower bounds of the size buckets for small files. Only files in the same bucket share a task.
_SIZE_BUCKETS = (0, 8 << 10, 32 << 10, 128 << 10, 512 << 10, 2 << 20)

_ENTRY_SCHEMA = (
    "stored_path string, is_file boolean, size_bytes bigint, modified_at timestamp"
)


class _PathOverrides(NamedTuple):
    """Overrides that map a ``path`` read by Spark to its ``listed_as`` path, or to null to skip the file."""

    paths: LookupTable | None
    stand_ins: Folder | None

    @property
    def need_shuffle(self) -> bool:
        return self.paths is not None and not self.paths.is_small


class DropFolder(CsvFiles):
    """The CSV files under ``path``. The folder listing is computed lazily and cached.

    Pass a ``listing`` with ``file_path``, ``stored_path`` (relative to the folder), ``size_bytes`` and
    ``modified_at`` to use it instead and read only those files. Files with a null ``modified_at`` may
    have been overwritten since they were listed; all others must still match their listed size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: ReadOptions = DEFAULT_OPTIONS,
        listing: DataFrame | None = None,
    ):
        self.spark = spark
        self.folder = Folder.at(spark, path)
        self.options = options
        self._given_listing = listing
        # A BOM-only file has no lines, so it must always be read whole.
        self._whole_bytes = max(options.chunk_bytes, len(BOM_UTF8))

    def delivered_path(self) -> Column:
        """Return an expression that derives a file's original source path from ``stored_path``."""
        return expr("stored_path")

    def with_delivered_paths(self, files: DataFrame) -> DataFrame:
        """Add a ``file_path`` column with the source path of each ``stored_path``."""
        return files.withColumn("file_path", self.delivered_path())

    def manifest(self) -> DataFrame:
        return self._listing.select(*FILE_ID_COLUMNS, "size_bytes", "modified_at")

    def restricted_to(self, paths: DataFrame) -> DropFolder:
        listing = materialize(self._listing.join(paths, "file_path", "semi"))
        return type(self)(self.spark, self.folder.uri, self.options, listing)

    def chunks(self, *tables: str) -> DataFrame:
        splits = to_whole_file_splits(self._small_files(), self.options.delimiters)
        if self._survey.large_files:
            splits = splits.unionByName(self._large_pieces)
        return to_chunks(identify_csv_files(splits, tables))

    def headers(self, *tables: str) -> DataFrame:
        return self.chunks(*tables).filter("starts_file").select(*HEADER_COLUMNS)

    def line_counts(self) -> DataFrame:
        counts = self._listed(self._read("text").groupBy("path").count()).selectExpr(
            "file_path", "false", "count"
        )
        return identify_csv_files(
            self._listing.selectExpr(
                "file_path", "true AS starts_file", "0L AS lines"
            ).union(counts)
        )

    def digests(self) -> DataFrame:
        folder = self.folder

        def compute_digest(file_path, stored_path, modified_at) -> Iterator[tuple]:
            yield file_path, modified_at, *folder.measure(stored_path)

        files = self._dealt_out().select("file_path", "stored_path", "modified_at")
        schema = (
            "file_path string, modified_at timestamp, size_bytes bigint, sha256 string"
        )
        return identify_csv_files(for_each_file(files, compute_digest, schema))

    def edges(self) -> DataFrame:
        boundaries = extract_text_boundaries(self._small_files())
        if self._survey.large_files:
            boundaries = boundaries.unionByName(
                large_files.extract_file_boundaries(self._large_blocks).select(
                    boundaries.columns
                )
            )
        return identify_csv_files(boundaries)

    def copy_to(self, folder: Folder, target_path: Column) -> DataFrame:
        return materialize(self._copy(self._dealt_out(), folder, target_path))

    def not_yet_in(self, copies: DropFolder) -> DropFolder:
        """Return the files with no up-to-date copy (same size, later modification time) in ``copies``."""
        copied = copies.manifest().selectExpr(
            "file_path", "size_bytes", "modified_at AS copied_at"
        )
        joined = self._listing.join(copied, ["file_path", "size_bytes"], "left")
        return self.restricted_to(
            joined.filter("copied_at IS NULL OR copied_at <= modified_at")
        )

    @cached_property
    def _listing(self) -> DataFrame:
        if self._given_listing is not None:
            return identify_csv_files(self._given_listing)
        if not self.folder.exists():
            raise FileNotFoundError(f"There is no folder {self.folder.uri}")
        return materialize(
            identify_csv_files(self.with_delivered_paths(self._list_files()))
        )

    def _list_files(self) -> DataFrame:
        """List the root in a single task, then list the table folders and their batch folders in parallel."""
        folder = self.folder
        parallelism = self.spark.sparkContext.defaultParallelism

        def expand_folders(entries: DataFrame, recursive: bool) -> DataFrame:
            def expand_entry(*values) -> Iterator[Entry]:
                entry = Entry(*values)
                yield from (
                    [entry] if entry.is_file else folder.entries(entry.path, recursive)
                )

            return for_each_file(entries, expand_entry, _ENTRY_SCHEMA)

        # An RDD-backed DataFrame has no size statistics. With them, Spark would estimate everything
        # derived from this single row to be equally small and broadcast it.
        root = self.spark.createDataFrame(
            self.spark.sparkContext.parallelize([("", False, None, None)], 1),
            _ENTRY_SCHEMA,
        )
        batches = expand_folders(
            expand_folders(root, False).repartition("stored_path"), False
        )
        return expand_folders(
            batches.repartition(parallelism, "stored_path"), True
        ).filter("is_file")

    @cached_property
    def _locations(self) -> list[str]:
        if (
            self._given_listing is None
            or not 0 < self._listing.count() <= MAX_NAMED_FILES
        ):
            return [self.folder.pattern]
        # Hadoop can't expand a glob that contains a colon, so those files are read from staged copies.
        paths = (
            self._listing.filter("NOT contains(stored_path, ':')")
            .select("stored_path")
            .collect()
        )
        return [(self.folder / path).pattern for (path,) in paths] or [
            self.folder.pattern
        ]

    def _load(
        self, file_format: str, locations: list[str], **options: str
    ) -> DataFrame:
        """Load the CSV files at ``locations`` as ``file_format``, with each row's file path, size and split offset."""
        reader = self.spark.read.format(file_format).options(
            recursiveFileLookup=True, pathGlobFilter=f"*{CSV_SUFFIX}"
        )
        # Cap listing parallelism; by default, Spark would launch one task per location.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with session_defaults(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        ):
            df = reader.options(**options).load(locations)
        metadata_fields = {
            "path": "file_path",
            "size_bytes": "file_size",
            "split": "file_block_start",
        }
        content_col = "value" if file_format == "text" else "content"
        return df.selectExpr(
            *(
                f"_metadata.{field} AS {name}"
                for name, field in metadata_fields.items()
            ),
            content_col,
        )

    @cached_property
    def _whole_files(self) -> DataFrame:
        return self._load("binaryFile", self._locations)

    @cached_property
    def _comparison(self) -> DataFrame:
        """Full outer join of this listing with Spark's, flagging unlisted, misnamed and hidden files."""
        expected_size = "IF(modified_at IS NULL, NULL, size_bytes) AS required_bytes"
        listed = self._listing.selectExpr(
            "stored_path", "file_path", "size_bytes AS listed_bytes", expected_size
        )
        discovered = self._whole_files.select(
            _relative_path(self.folder).alias("stored_path"), "path", "size_bytes"
        )
        joined = listed.join(discovered.filter(_is_readable()), "stored_path", "full")
        return joined.withColumns(
            {
                "is_misnamed": col("path").isNotNull()
                & ~col("file_path").eqNullSafe(self.delivered_path()),
                "is_hidden": expr("path IS NULL AND listed_bytes > 0"),
            }
        )

    @cached_property
    def _survey(self) -> Row:
        def bucket_stats_sql(lower: int, upper: int) -> str:
            in_bucket = (
                f"FILTER (WHERE bytes >= {lower} AND bytes < {upper} AND NOT is_large)"
            )
            return f"struct({lower} AS least, count(*) {in_bucket} AS files, max(bytes) {in_bucket} AS largest)"

        bucket_exprs = map(
            bucket_stats_sql, _SIZE_BUCKETS, (*_SIZE_BUCKETS[1:], self._whole_bytes + 1)
        )
        files = self._comparison.withColumn(
            "bytes", coalesce("size_bytes", "listed_bytes")
        )
        stats = (
            files.withColumn("is_large", col("bytes") > self._whole_bytes)
            .selectExpr(
                "count_if(is_large) AS large_files",
                "coalesce(sum(bytes) FILTER (WHERE is_large), 0) AS large_bytes",
                "coalesce(sum(bytes) FILTER (WHERE NOT is_large), 0) AS small_bytes",
                f"array({', '.join(bucket_exprs)}) AS size_classes",
                "count_if(is_misnamed) AS misnamed_files",
                "count_if(is_hidden) AS hidden_files",
                "min(IF(size_bytes != required_bytes, stored_path, NULL)) AS changed_file",
            )
            .collect()[0]
        )
        if stats.changed_file is not None:
            raise OSError(f"{stats.changed_file} has changed since it was listed")
        return stats

    @cached_property
    def _exceptions(self) -> _PathOverrides:
        if not (self._survey.misnamed_files or self._survey.hidden_files):
            return _PathOverrides(None, None)
        staged_name = expr(f"sha2(stored_path, 256) || '{CSV_SUFFIX}'")
        staging_dir = (
            Folder.at(self.spark, scratch_folder(self.spark, "hidden"))
            if self._survey.hidden_files
            else None
        )
        if staging_dir is not None:
            hidden = self._comparison.filter("is_hidden").withColumn(
                "size_bytes", col("required_bytes")
            )
            force_evaluation(
                self._copy(hidden.repartition(self._tasks(0)), staging_dir, staged_name)
            )
        mismatched = self._comparison.filter("is_misnamed OR is_hidden")
        paths = mismatched.select(
            coalesce("path", staged_name), "file_path", lit(True)
        ).toDF("path", "listed_as", "is_odd")
        return _PathOverrides(LookupTable(paths, ["path"]), staging_dir)

    def _read(self, file_format: str, **options: str) -> DataFrame:
        """Read the folder as ``file_format``, including the staged copies of hidden files."""
        staging_dir = self._exceptions.stand_ins
        df = (
            self._whole_files
            if file_format == "binaryFile"
            else self._load(file_format, self._locations, **options)
        )
        if staging_dir is None:
            return df.filter(_is_readable())
        copies = self._load(file_format, [staging_dir.pattern], **options).withColumn(
            "path", _relative_path(staging_dir)
        )
        return df.filter(_is_readable()).unionByName(copies)

    def _listed(self, rows: DataFrame, tasks: int | None = None) -> DataFrame:
        """Filter to rows whose ``path`` belongs to a listed file, and add its ``file_path``.

        If the path overrides are too large to broadcast, the rows are shuffled into ``tasks`` partitions.
        """
        rows = rows.withColumn("stored_path", _relative_path(self.folder)).withColumn(
            "file_path", self.delivered_path()
        )
        if self._exceptions.paths is not None:
            rows = self._exceptions.paths.attach(rows, tasks=tasks)
            rows = rows.withColumn(
                "file_path", expr("IF(is_odd, listed_as, file_path)")
            )
        return rows.filter("file_path IS NOT NULL").drop(
            "path", "stored_path", "is_odd", "listed_as"
        )

    def _small_files(self) -> DataFrame:
        """Return the ``file_text`` of each single-chunk file. Empty files are added from the listing."""
        files = self._read("binaryFile").filter(
            f"size_bytes > 0 AND size_bytes <= {self._whole_bytes}"
        )
        error_sql = "raise_error(file_path || ' has changed since it was listed')"
        text_sql = f"IF(octet_length(content) = size_bytes, string(content), {error_sql}) AS file_text"
        empty_files = self._listing.filter("size_bytes = 0").selectExpr(
            "file_path", "''", "0L"
        )
        listed = self._listed(files, self._parse_tasks(self._survey.small_bytes))
        text_df = listed.selectExpr("file_path", text_sql, "size_bytes").union(
            empty_files
        )
        return (
            text_df.drop("size_bytes")
            if self._exceptions.need_shuffle
            else self._pooled(text_df)
        )

    def _pooled(self, files: DataFrame) -> DataFrame:
        """Coalesce small files by ``size_bytes`` into partitions of up to ``PARSE_BYTES``, without a shuffle.

        Spark assumes a 4 MB open cost per file, which would create a task for every few dozen small files. It
        also sorts files by size, so coalescing adjacent partitions causes skew unless the files are similar in size.
        """
        parallelism = self.spark.sparkContext.defaultParallelism
        if self._survey.small_bytes <= PARSE_BYTES:
            return files.drop("size_bytes").coalesce(parallelism)
        buckets = [bucket for bucket in self._survey.size_classes if bucket.files]
        target_bytes = min(
            PARSE_BYTES,
            sum(count * max_size for _, count, max_size in buckets) / parallelism,
        )
        return union_all(
            files.filter(col("size_bytes").between(min_size, max_size)).coalesce(
                math.ceil(count * max_size / target_bytes) or 1
            )
            for min_size, count, max_size in buckets
        ).drop("size_bytes")

    @cached_property
    def _large_blocks(self) -> DataFrame:
        lines = self._read("text", lineSep="\n").filter(
            f"size_bytes > {self._whole_bytes}"
        )
        tasks = self._parse_tasks(self._survey.large_bytes)
        return materialize(
            self._listed(
                large_files.group_lines_into_blocks(lines, self.options, tasks), tasks
            )
        )

    @cached_property
    def _large_pieces(self) -> DataFrame:
        return large_files.split_at_record_boundaries(self._large_blocks, self.options)

    def _copy(self, files: DataFrame, folder: Folder, target_path: Column) -> DataFrame:
        source = self.folder

        def copy_file(file_path, stored_path, size, target) -> Iterator[tuple]:
            yield file_path, target, folder.write(
                target, source.read(stored_path, size)
            )

        folder.create()
        copy_args = files.select(
            "file_path", "stored_path", "size_bytes", target_path.alias("target")
        )
        return for_each_file(copy_args, copy_file, COPY_REPORT_SCHEMA)

    def _tasks(self, size_bytes: int) -> int:
        return max(self.spark.sparkContext.defaultParallelism, size_bytes // TASK_BYTES)

    def _parse_tasks(self, size_bytes: int) -> int:
        return max(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
            size_bytes // PARSE_BYTES,
        )

    def _dealt_out(self) -> DataFrame:
        size_bytes = self._listing.selectExpr("coalesce(sum(size_bytes), 0)").collect()[
            0
        ][0]
        return self._listing.repartition(self._tasks(size_bytes))


def _relative_path(folder: Folder) -> Column:
    """Convert the URI in the ``path`` column to a decoded path relative to ``folder``."""
    root_pattern = rf"\A[^:]+:(//[^/]*)?+(/[^/]+){{{folder.path.count('/')}}}/"
    return expr(
        f"url_decode(replace(regexp_replace(path, {sql_text(root_pattern)}, ''), '+', '%2B'))"
    )


def _is_readable() -> Column:
    """Return a predicate that excludes file names with a colon, which Hadoop's local file system lists but can't open."""
    return expr("NOT contains(substring_index(path, '/', -1), ':')")
