"""Ingest files from the landing zone incrementally, processing each exactly once across restarts.

The stream reads the zone's manifest and checkpoints its progress. Each micro-batch reads its files
as a batch job would, so large files are split across tasks and small files are combined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallydock.operators.csv_scan import screen_by_position
from tallydock.operators.inference import (
    compute_column_stats,
    infer_file_layouts,
    merge_evidence,
)
from tallydock.plans.load import stage_screened
from tallydock.sinks.warehouse import Warehouse
from tallydock.sources.landing import LandingZone
from tallydock.streaming.progress import (
    MicroBatch,
    merge_batch_totals,
    run_available_now,
)
from tallydock.tables import TableSpec

SCHEMA_REGISTRY = "schema_register"
FILES_PER_BATCH = 100_000


def load_incremental(
    landing: LandingZone,
    warehouse: Warehouse,
    table: TableSpec,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Append rows from the table's newly landed files, with ``file_path`` and ``run_no`` lineage columns."""

    def append_batch(batch: MicroBatch) -> None:
        if not warehouse.has_load(table.name, batch.load_id):
            validated = screen_by_position(batch.rows, table).withColumn(
                "run_no", lit(batch.run_no)
            )
            staged = stage_screened(
                warehouse, table, validated, lineage=["file_path", "run_no"]
            )
            warehouse.publish_appended(staged, batch.load_id)

    _process_new_files(
        landing,
        table.name,
        warehouse,
        f"load_{table.name}",
        append_batch,
        files_per_batch,
    )


def track_schemas(
    landing: LandingZone, warehouse: Warehouse, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Add the headers and types of newly landed files to ``schema_register``.

    The registry stores mergeable column statistics, so old files are never reread.
    """

    def update_registry(batch: MicroBatch) -> None:
        merge_batch_totals(
            warehouse,
            SCHEMA_REGISTRY,
            compute_column_stats(batch.rows),
            merge_evidence,
            batch.load_id,
        )

    _process_new_files(
        landing, None, warehouse, "track_schemas", update_registry, files_per_batch
    )


def read_schema_registry(warehouse: Warehouse) -> DataFrame:
    """Return each header in ``schema_register`` with its column types, file count and row count."""
    names_sql = "transform(header, name -> coalesce(name, '')) AS column_names"
    layouts = infer_file_layouts(warehouse.read(SCHEMA_REGISTRY))
    return layouts.selectExpr(
        "table_name", "first_path", names_sql, "column_types", "files", "data_rows"
    )


def _process_new_files(
    landing: LandingZone,
    table: str | None,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[MicroBatch], None],
    files_per_batch: int,
) -> None:
    """Call ``process_batch`` with the records of new files for ``table``, or for all tables if it is None."""

    def read_and_process(batch: MicroBatch) -> None:
        files = landing.files(batch.rows)
        process_batch(
            batch._replace(rows=files.records(table) if table else files.records())
        )

    run_available_now(
        landing.arrivals(table, files_per_batch), warehouse, job_name, read_and_process
    )
