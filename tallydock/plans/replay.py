"""Replay quarantined rows: normalize badly formatted integers and load the rows that then pass validation."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallydock.functions.names import quoted, sql_text
from tallydock.functions.values import FORMATTED_INTEGER
from tallydock.operators.validation import (
    REASONS,
    FieldBinding,
    cast_to_declared_types,
    with_reasons,
)
from tallydock.sinks.warehouse import Warehouse, rejects_table_name
from tallydock.tables import TableSpec


def replayed_table_name(table: str) -> str:
    """Return the name of the table that stores the original text of rows replayed into ``table``."""
    return f"{table}_replayed"


def with_diagnosis(rejected_df: DataFrame, table: TableSpec) -> DataFrame:
    """Add each row's invalid columns, in schema order, as ``mended_columns`` (repairable) and ``failing_columns``."""
    types = dict(rejected_df.dtypes)

    def invalid_columns_sql(spec: TableSpec) -> str:
        bindings = [
            FieldBinding(field, quoted(field.name), types[field.name])
            for field in spec.fields
        ]
        name_exprs = (
            f"IF({' OR '.join(['false', *b.faults.values()])}, {sql_text(b.field.name)}, NULL)"
            for b in bindings
        )
        return f"array_compact(array({', '.join(name_exprs)}))"

    failing_sql = invalid_columns_sql(_with_lenient_formats(table))
    return rejected_df.withColumns(
        {
            "mended_columns": expr(
                f"array_except({invalid_columns_sql(table)}, {failing_sql})"
            ),
            "failing_columns": expr(failing_sql),
        }
    )


def replay_rejects(warehouse: Warehouse, table: TableSpec) -> None:
    """Move rows from ``<table>_rejects`` to ``table`` if all their invalid values can be repaired.

    Surrounding spaces and apostrophes, thousands separators (commas) and all-zero decimals are stripped from
    integers; nothing is rounded, truncated or inferred. The original text is saved to ``<table>_replayed``.

    The append's load ID is derived from the quarantine's state, and the quarantine is updated last. This makes
    retries idempotent: the next run completes an interrupted one without appending any row twice.
    """
    quarantine = warehouse.describe(rejects_table_name(table.name))
    if missing_columns := [
        name for name in table.column_names if name not in quarantine.schema.names
    ]:
        raise ValueError(
            f"{quarantine.name} holds no rows of {table.name}: it lacks the columns {missing_columns}"
        )
    rejected_df = warehouse.read_staged(quarantine).withColumnRenamed(
        REASONS, "_first_reasons"
    )
    revalidated_df = with_reasons(rejected_df, _with_lenient_formats(table))

    def restore_original_reasons(df: DataFrame) -> DataFrame:
        return df.drop(REASONS).withColumnRenamed("_first_reasons", REASONS)

    recovered_df = restore_original_reasons(revalidated_df.filter(f"{REASONS} IS NULL"))
    if recovered_df.isEmpty():
        return
    *staged_appends, staged_rejects = warehouse.stage_all(
        {
            replayed_table_name(table.name): recovered_df,
            table.name: cast_to_declared_types(
                recovered_df.drop(REASONS), _with_lenient_formats(table)
            ),
            quarantine.name: restore_original_reasons(
                revalidated_df.filter(f"{REASONS} IS NOT NULL")
            ),
        }
    )
    state_hash = hashlib.sha256(
        " ".join(sorted(quarantine.folders.values())).encode()
    ).hexdigest()
    warehouse.publish_appended(staged_appends, f"replay-{state_hash[:16]}")
    warehouse.publish([staged_rejects])


def _with_lenient_formats(table: TableSpec) -> TableSpec:
    return table.with_formats(
        {
            f.name: FORMATTED_INTEGER
            for f in table.fields
            if f.format.sql_type == "bigint"
        }
    )
