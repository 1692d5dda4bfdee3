"""Landing zone that stores a byte-for-byte copy of every source CSV file, organized by table and batch.

Differently spelled folder names can map to the same table, so each landed file name encodes its source
path. This keeps names unique and lets downstream steps report the path that the sender used::

    Rates.csv               ->  rates/data/root-Rates.csv
    Rates/may.csv           ->  rates/data/flat-Rates-may.csv
    Rates/week 1/x/may.csv  ->  rates/week 1/x/from-Rates-may.csv

Names that would be too long, or that Hadoop couldn't open, are replaced with a hash of the path.
A manifest records each landed file once with its source path, and serves as the streaming source.

Landed files are never removed: deleting a file from the drop folder doesn't delete its copy.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from tallydock.functions.names import CSV_SUFFIX, DEFAULT_BATCH, table_name_sql
from tallydock.sources.csv_files import (
    COPY_REPORT_SCHEMA,
    DEFAULT_OPTIONS,
    CsvFiles,
    ReadOptions,
)
from tallydock.sources.drop_folder import DropFolder
from tallydock.storage import Folder

# Table names never contain a dash, so this can't collide with a table folder.
MANIFEST = "landed-files"
_MANIFEST_FILE_ROWS = 10_000

_TAG_LENGTH = len("root-")
_DIGEST_TAG = "hash-"
# File names are limited to 255 bytes; leave room for Hadoop's slightly longer checksum file name.
_MAX_NAME_BYTES = 240
# The streaming file source ignores files older than this, so set it high enough to never skip a manifest file.
_MAX_FILE_AGE = "36500d"


class LandingZone:
    """A landing zone rooted at ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, options: ReadOptions = DEFAULT_OPTIONS
    ):
        self.spark = spark
        self.folder = Folder.at(spark, path)
        self.options = options

    def land(self, files: CsvFiles) -> LandedFiles:
        """Copy ``files`` into the landing zone and return only those copies.

        Landing a file again overwrites its existing copy. Any copy failure fails the job. Concurrent
        writers to the same landing zone are not supported.
        """
        copies = files.copy_to(self.folder, expr(landed_path_sql()))
        manifest = self.folder / MANIFEST
        new_entries = copies
        if manifest_exists := manifest.exists():
            new_entries = new_entries.join(
                _read_manifest(self.spark, self.folder), "stored_path", "anti"
            )
        if not (manifest_exists and new_entries.isEmpty()):
            writer = new_entries.hint("rebalance").write.option(
                "maxRecordsPerFile", _MANIFEST_FILE_ROWS
            )
            writer.mode("append").parquet(manifest.uri)
        return self.files(copies.selectExpr("*", "timestamp(NULL) AS modified_at"))

    def land_new(self, files: DropFolder) -> LandedFiles:
        """Like :meth:`land`, but skip files whose copy is up to date based on size and modification time."""
        self.folder.create()
        return self.land(files.not_yet_in(self.files()))

    def files(self, listing: DataFrame | None = None) -> LandedFiles:
        """Return all landed files, or only those in ``listing``, such as a micro-batch from :meth:`arrivals`."""
        return LandedFiles(self.spark, self.folder.uri, self.options, listing)

    def arrivals(self, table: str | None, files_per_batch: int) -> DataFrame:
        """Return a stream with one row per file copied by :meth:`land`, optionally filtered to ``table``."""
        reader = self.spark.readStream.schema(COPY_REPORT_SCHEMA).options(
            maxFilesPerTrigger=math.ceil(files_per_batch / _MANIFEST_FILE_ROWS),
            maxFileAge=_MAX_FILE_AGE,
        )
        entries = reader.parquet((self.folder / MANIFEST).create().pattern)
        listing = entries.selectExpr("*", "timestamp(NULL) AS modified_at")
        return (
            listing.filter(col("stored_path").startswith(f"{table}/"))
            if table
            else listing
        )


class LandedFiles(DropFolder):
    """Landing zone files, identified by source path. Files added by other means keep their stored path."""

    def receipts(self) -> DataFrame:
        """Return each landed file's location, with the size and checksum computed from the stored copy."""
        return self.digests().selectExpr(
            "file_path",
            "table_name",
            f"table_name || '/' || {_batch_folders_sql('file_path')} AS landed_folder",
            f"{_file_name_sql(landed_path_sql())} AS landed_name",
            "size_bytes",
            "sha256",
        )

    def with_delivered_paths(self, files: DataFrame) -> DataFrame:
        if not self.folder.exists(MANIFEST):
            return super().with_delivered_paths(files)
        hashed_paths = _read_manifest(self.spark, self.folder).filter(
            col("stored_path").contains(f"/{_DIGEST_TAG}")
        )
        joined = files.join(hashed_paths.drop("size_bytes"), "stored_path", "left")
        return joined.withColumn(
            "file_path", coalesce("file_path", self.delivered_path())
        )

    def delivered_path(self) -> Column:
        landed_name = _file_name_sql("stored_path")
        untagged = f"substr({landed_name}, {_TAG_LENGTH + 1})"
        # A table name has the same length as the source folder name it was derived from.
        folder_length = f"length({_first_folder_sql('stored_path')})"
        source_folder = f"left({untagged}, {folder_length})"
        file_name = f"substr({untagged}, {folder_length} + 2)"
        return expr(f"""CASE left({landed_name}, {_TAG_LENGTH})
                WHEN 'root-' THEN {untagged}
                WHEN 'flat-' THEN concat_ws('/', {source_folder}, {file_name})
                WHEN 'from-' THEN concat_ws('/', {source_folder}, {_batch_folders_sql("stored_path")}, {file_name})
                ELSE stored_path END""")


def _read_manifest(spark: SparkSession, landing_folder: Folder) -> DataFrame:
    return spark.read.schema(COPY_REPORT_SCHEMA).parquet(
        (landing_folder / MANIFEST).pattern
    )


def landed_path_sql() -> str:
    """Return a SQL expression that maps a source ``file_path`` to its path in the landing zone."""
    source_folder = _first_folder_sql("file_path")
    file_name = _file_name_sql("file_path")
    encoded_name = f"""CASE regexp_count(file_path, '/')
        WHEN 0 THEN concat_ws('-', 'root', {file_name})
        WHEN 1 THEN concat_ws('-', 'flat', {source_folder}, {file_name})
        ELSE concat_ws('-', 'from', {source_folder}, {file_name}) END"""
    is_valid_name = f"octet_length({encoded_name}) <= {_MAX_NAME_BYTES} AND NOT contains({encoded_name}, ':')"
    landed_name = f"IF({is_valid_name}, {encoded_name}, '{_DIGEST_TAG}' || sha2(file_path, 256) || '{CSV_SUFFIX}')"
    table = f"nullif({table_name_sql('file_path')}, '')"
    return f"concat_ws('/', {table}, {_batch_folders_sql('file_path')}, {landed_name})"


def _first_folder_sql(path: str) -> str:
    return f"substring_index({path}, '/', 1)"


def _batch_folders_sql(path: str) -> str:
    return rf"coalesce(nullif(regexp_extract({path}, r'(?s)\A[^/]*/(.*)/', 1), ''), '{DEFAULT_BATCH}')"


def _file_name_sql(path: str) -> str:
    return f"substring_index({path}, '/', -1)"
