"""Read and audit the source CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallydock.functions.csv_text import ANY_DELIMITER
from tallydock.operators import csv_scan, file_audit, headers, repair
from tallydock.plans import load, standardize, star, triage
from tallydock.queries.data_folder import DataFolder, create_scratch_landing_zone
from tallydock.sinks.warehouse import Warehouse
from tallydock.sources.archive import FileArchive
from tallydock.sources.csv_files import ReadOptions
from tallydock.tables import (
    CLEANED_TABLES,
    COSTS,
    COUNTRIES,
    CUSTOMERS,
    SALES,
    SALES_WITH_IDS,
)
from tallydock.workspace import scratch_folder


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every CSV file in the drop folder with its target table and batch."""
    return file_audit.file_manifest(
        DataFolder(spark, data_dir).drop_folder().manifest()
    )


def land_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the drop folder's CSV files to a landing zone, and return each copy's size and checksum."""
    return (
        create_scratch_landing_zone(spark)
        .land(DataFolder(spark, data_dir).drop_folder())
        .receipts()
    )


def path_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's directory partitions with their file and record counts."""
    return file_audit.partition_sizes(
        DataFolder(spark, data_dir).drop_folder().chunks()
    )


def csv_scan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales exports as strings. Files with mismatched headers are reported instead of read by position."""
    files = DataFolder(spark, data_dir).drop_folder(SALES.name)
    return triage.scan_declared_files(files, Warehouse.scratch(spark), SALES)


def csv_scan_headerless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the location and customer exports by position, treating each file's first record as data."""
    records_df = (
        DataFolder(spark, data_dir)
        .drop_folder(COUNTRIES.name, CUSTOMERS.name)
        .records()
    )
    return csv_scan.csv_scan_headerless(records_df, [COUNTRIES, CUSTOMERS])


def conform_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales files by column name, writing rejected files and records to separate tables."""
    warehouse = Warehouse.scratch(spark)
    load.load_files_by_name(
        DataFolder(spark, data_dir).drop_folder(SALES.name), warehouse, SALES
    )
    return warehouse.read(SALES.name)


def load_cost_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cost reports, unpivoted to one row per account, month and instance type."""
    return star.build_instance_costs(
        Warehouse.scratch(spark), DataFolder(spark, data_dir).drop_folder(COSTS.name)
    )


def standardize_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite partner exports as standard CSV; return file statuses and each copy's record counts and checksum."""
    archive = FileArchive(
        DataFolder(spark, data_dir).table("partner_files"),
        ReadOptions(delimiters=ANY_DELIMITER),
    )
    files = archive.unpack(scratch_folder(spark, "drop"))
    return standardize.standardize_files(
        files, scratch_folder(spark, "clean"), Warehouse.scratch(spark)
    )


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header name to a lowercase warehouse column name, and flag collisions."""
    return headers.column_name_map(DataFolder(spark, data_dir).archive().headers())


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and records in each file, with a breakdown of the difference."""
    return file_audit.source_counts(DataFolder(spark, data_dir).archive().chunks())


def detect_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each file starts with a header from the values in subsequent records."""
    return headers.detect_headers(DataFolder(spark, data_dir).archive().chunks())


def classify_csv_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's delimiter, line ending and byte order mark to find those needing different read options."""
    return file_audit.classify_dialects(DataFolder(spark, data_dir).archive().edges())


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra, duplicate or reordered columns in each file of a declared table."""
    return headers.detect_header_drift(
        DataFolder(spark, data_dir).archive().headers(), CLEANED_TABLES
    )


def find_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered under a different path, and count the duplicate rows they would add."""
    files = DataFolder(spark, data_dir).archive()
    return file_audit.find_duplicate_files(files.digests(), files.chunks())


def quarantine_ragged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records with too few or too many fields so the sender can fix them."""
    return triage.quarantine_ragged(
        DataFolder(spark, data_dir).archive(), Warehouse.scratch(spark)
    )


def match_renamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map columns in sales files with unrecognized or missing headers to the most similar declared columns."""
    data = DataFolder(spark, data_dir)
    feature_lookup = repair.build_feature_lookup(data.table(SALES.name), SALES)
    return repair.match_columns(
        data.archive().chunks(SALES.name), feature_lookup, SALES
    )


def load_matched_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales files rejected by name-based matching, using a column mapping inferred from their values."""
    data = DataFolder(spark, data_dir)
    feature_lookup = repair.build_feature_lookup(data.table(SALES.name), SALES)
    return triage.recover_files(
        data.archive(), Warehouse.scratch(spark), SALES, feature_lookup
    )


def repair_ragged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ragged sales record with its most likely repair and whether the result conforms to the schema."""
    data = DataFolder(spark, data_dir)
    feature_lookup = repair.build_feature_lookup(data.table(SALES.name), SALES)
    return triage.recover_records(
        data.archive(), Warehouse.scratch(spark), SALES_WITH_IDS, feature_lookup
    )
