"""Update a stored table incrementally, rewriting only the affected files.

Each job publishes its changes atomically, so a failure leaves the existing table unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from tallydock.operators.reconcile import reconcile_batches
from tallydock.operators.scaling import (
    LookupTable,
    fits_broadcast,
    max_row_per_key,
    is_clustered_by,
)
from tallydock.operators.validation import (
    ValidationResult,
    conform_schema,
    validate_rows,
)
from tallydock.session import run_concurrently
from tallydock.sinks.warehouse import (
    PARTITION_COLUMN,
    Warehouse,
    partition_name_sql,
    rejects_table_name,
)
from tallydock.tables import (
    BATCH_COLUMN,
    RECORD_VERSION,
    SALE_KEY,
    SALES,
    SALES_WITH_IDS,
    TableSpec,
)
from tallydock.workspace import materialize, unique_name

STAGING_REJECTS_TABLE = rejects_table_name("sales_staging")


def write_by_batch(warehouse: Warehouse, name: str, scan: DataFrame) -> None:
    """Write a table scan partitioned by batch, so each file holds one batch and can be replaced independently."""
    warehouse.replace(
        name,
        _assign_file_partitions(
            scan if is_clustered_by(scan, BATCH_COLUMN) else _repartition_by_batch(scan)
        ),
        split_by=BATCH_COLUMN,
    )


def reload_changed_batches(
    warehouse: Warehouse, table: TableSpec, source: DataFrame | ValidationResult
) -> DataFrame:
    """Sync a stored table with the valid rows of ``source``, rewriting only the batches that changed.

    Returns each batch's ``outcome`` (``added``, ``dropped``, ``replaced`` or ``kept``) and its row counts
    before and after.
    """
    is_validated = isinstance(source, ValidationResult)
    accepted, rejected = (
        source
        if is_validated
        else conform_schema(source, table.with_batch().requiring([BATCH_COLUMN]))
    )
    if not warehouse.exists(table.name):
        write_by_batch(warehouse, table.name, accepted.limit(0))
    _ensure_partitioned_by_batch(warehouse, table.name)
    outcome_sql = (
        "CASE status WHEN 'missing_target' THEN 'added' WHEN 'missing_source' THEN 'dropped'"
        " WHEN 'match' THEN 'kept' ELSE 'replaced' END AS outcome"
    )
    comparison = reconcile_batches(accepted, warehouse.read(table.name))
    outcomes, staged_rejects = run_concurrently(
        warehouse.spark,
        [
            partial(
                materialize,
                comparison.selectExpr(
                    BATCH_COLUMN, outcome_sql, "target_rows AS rows_before"
                ),
            ),
            partial(warehouse.stage, rejects_table_name(table.name), rejected),
        ],
    )
    changed_batches = LookupTable(
        outcomes.filter("outcome != 'kept'").select(BATCH_COLUMN), [BATCH_COLUMN]
    )
    if not changed_batches.rows.isEmpty():
        rows = changed_batches.attach(accepted, "semi")
        is_clustered = (
            changed_batches.is_small
            and not is_validated
            and is_clustered_by(source, BATCH_COLUMN)
        )
        partitions = _find_partitions_with_keys(changed_batches, warehouse, table.name)
        warehouse.replace_parts(
            table.name,
            partitions,
            _assign_file_partitions(
                rows if is_clustered else _repartition_by_batch(rows)
            ),
        )
    warehouse.publish([staged_rejects])
    counts_after = (
        warehouse.read(table.name)
        .groupBy(BATCH_COLUMN)
        .agg(count("*").alias("rows_after"))
    )
    return outcomes.join(counts_after, BATCH_COLUMN, "left").fillna({"rows_after": 0})


def upsert_sales(warehouse: Warehouse, records: DataFrame) -> None:
    """Upsert raw records into the sales table, replacing each sale's rows with its latest valid record.

    Records with a missing key or an invalid value are written to ``sales_staging_rejects``.
    """
    accepted, rejected = validate_rows(records, SALES_WITH_IDS.requiring(SALE_KEY))
    latest_records = max_row_per_key(accepted, SALE_KEY, RECORD_VERSION).drop(
        *RECORD_VERSION
    )
    writes = [
        partial(warehouse.replace, STAGING_REJECTS_TABLE, rejected),
        partial(merge_rows, warehouse, SALES.name, latest_records, SALE_KEY),
    ]
    run_concurrently(warehouse.spark, writes)


def merge_rows(
    warehouse: Warehouse,
    name: str,
    changes: DataFrame,
    key: Sequence[str],
    version: Sequence[str] = (),
) -> None:
    """Upsert ``changes``, which must have one row per key, into a stored table.

    With ``version`` columns, a change applies only if it is newer than the stored row. Only files containing
    a changed key are rewritten, and finding them reads only the key columns. Their unchanged rows are written
    back without a shuffle, except for Bloom filter false positives when the keys are too many to broadcast.
    """
    if not warehouse.exists(name):
        warehouse.replace(
            name,
            _assign_file_partitions(_repartition_by_batch(changes)),
            split_by=BATCH_COLUMN,
        )
        return
    _ensure_partitioned_by_batch(warehouse, name)
    changes = materialize(changes)
    if changes.isEmpty():
        return
    changed_keys = LookupTable(
        changes.select(*key), key, known_small=fits_broadcast(changes.select(*key))
    )
    partitions = _find_partitions_with_keys(changed_keys, warehouse, name)
    existing_rows = warehouse.read(name, partitions)
    if version:
        changes = max_row_per_key(
            changes.unionByName(changed_keys.matching(existing_rows)), key, version
        )
    candidates, unmatched = changed_keys.sift(existing_rows)
    rows_to_shuffle = (
        changes
        if changed_keys.is_small
        else changes.unionByName(changed_keys.attach(candidates, "anti"))
    )
    warehouse.replace_parts(
        name,
        partitions,
        _assign_file_partitions(
            unmatched.unionByName(_repartition_by_batch(rows_to_shuffle))
        ),
    )


def _repartition_by_batch(df: DataFrame) -> DataFrame:
    """Repartition by batch for writing. A batch too large for one task is split."""
    return df.hint("rebalance", BATCH_COLUMN)


def _ensure_partitioned_by_batch(warehouse: Warehouse, name: str) -> None:
    """Partition the table by batch if needed, since a full refresh writes it unpartitioned."""
    if warehouse.describe(name).split_by != BATCH_COLUMN:
        write_by_batch(warehouse, name, warehouse.read(name))


def _assign_file_partitions(df: DataFrame) -> DataFrame:
    """Assign a new storage partition to each (batch, task) pair, so that each partition is a single file."""
    return df.withColumn(
        PARTITION_COLUMN,
        expr(
            f"{partition_name_sql(BATCH_COLUMN)} || '.{unique_name('run')}.' || spark_partition_id()"
        ),
    )


def _find_partitions_with_keys(
    key_lookup: LookupTable, warehouse: Warehouse, name: str
) -> list[str]:
    """Return the table partitions that contain any key in ``key_lookup``. Only the key columns are read."""
    if not warehouse.describe(name).folders:
        return []
    stored_keys = warehouse.read(name).select(
        *key_lookup.keys, col("_metadata.file_path").alias("_file")
    )
    files = key_lookup.matching(stored_keys).select("_file").distinct()
    return [
        partition
        for (partition,) in files.selectExpr(
            f"regexp_extract(_file, '/{PARTITION_COLUMN}=([^/]*)/[^/]*$')"
        ).collect()
    ]
