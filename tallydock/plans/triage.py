"""Handle files and records rejected by a standard load: quarantine them for the sender, or recover them.

Recovery uses heuristics based on previously loaded values, so it never modifies the target table.
Results are written to separate tables for manual review and merging.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tallydock.operators import csv_scan, file_audit, headers, repair
from tallydock.operators.scaling import LookupTable
from tallydock.plans.load import rejected_files_table_name, stage_screened
from tallydock.sinks.warehouse import Warehouse
from tallydock.sources.csv_files import CsvFiles
from tallydock.tables import TableSpec

RAGGED_RECORDS = "ragged_records"


def scan_declared_files(
    files: CsvFiles, warehouse: Warehouse, table: TableSpec
) -> DataFrame:
    """Read a table's records as strings. Files with mismatched headers go to ``<table>_refused_files`` instead."""
    warehouse.replace(
        rejected_files_table_name(table.name),
        headers.find_header_mismatches(files.headers(table.name), table),
    )
    return csv_scan.csv_scan(files.records(table.name), table)


def quarantine_ragged(files: CsvFiles, warehouse: Warehouse) -> DataFrame:
    """Write and return ``ragged_records``: the raw records with too few or too many fields."""
    return warehouse.store(
        RAGGED_RECORDS, file_audit.find_ragged_records(files.records())
    )


def recover_files(
    files: CsvFiles, warehouse: Warehouse, table: TableSpec, feature_lookup: LookupTable
) -> DataFrame:
    """Load files with unrecognized or missing headers into ``<table>_matched``, and return that table.

    The inferred column mapping is written to ``<table>_column_matches``.
    """
    chunks_df = files.chunks(table.name)
    mapping_df = warehouse.store(
        f"{table.name}_column_matches",
        repair.match_columns(chunks_df, feature_lookup, table),
    )
    matched_spec = replace(table, name=f"{table.name}_matched")
    validated_df = csv_scan.screen_by_mapping(chunks_df, mapping_df, table)
    warehouse.publish(
        stage_screened(warehouse, matched_spec, validated_df, lineage=["file_path"])
    )
    return warehouse.read(matched_spec.name)


def recover_records(
    files: CsvFiles, warehouse: Warehouse, table: TableSpec, feature_lookup: LookupTable
) -> DataFrame:
    """Write and return ``<table>_repairs``: each ragged record with its most likely repair."""
    return warehouse.store(
        f"{table.name}_repairs",
        repair.repair_records(files.records(table.name), feature_lookup, table),
    )
