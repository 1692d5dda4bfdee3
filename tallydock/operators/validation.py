"""Validate rows against a table schema and cast valid rows to the declared types.

Nothing is dropped or silently nulled: every input row is either accepted, or rejected with its
original values and the reasons. All checks are row-wise, so a load never shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallydock.functions.names import quoted, find_duplicates, sql_text
from tallydock.functions.values import TEXT
from tallydock.tables import Field, TableSpec

REASONS = "reasons"
ORIGINAL_VALUES = "_as_given"


class ValidationResult(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class FieldBinding:
    """A declared ``field`` bound to its source SQL expression ``value``, of type ``value_type``."""

    field: Field
    value: str
    value_type: str = "string"

    @property
    def typed_sql(self) -> str:
        """SQL that casts the value to its declared type, yielding null if there is no exact equivalent."""
        target_type = self.field.format.sql_type
        if self.value_type == target_type:
            return self.value
        if self.value_type == "string":
            return self.field.format.read_sql(self.value)
        cast_sql = f"try_cast({self.value} AS {target_type})"
        # A cast to bigint would truncate the fractional part.
        return (
            f"IF({cast_sql} = {self.value}, {cast_sql}, NULL)"
            if target_type == "bigint"
            else cast_sql
        )

    @property
    def accepted_sql(self) -> str:
        """Like ``typed_sql``, but skips the format check for a value that is already validated."""
        return (
            self.field.format.convert_sql(self.value)
            if self.value_type == "string"
            else self.typed_sql
        )

    @property
    def faults(self) -> dict[str, str]:
        """A mapping from each possible rejection reason to the SQL predicate (never null) that detects it."""
        field = self.field
        is_not_null = f"{self.value} IS NOT NULL"
        checks = (
            {f"{field.name}:missing": f"{self.value} IS NULL"} if field.required else {}
        )
        if field.format is TEXT:
            # Check the cheap byte length first, which avoids counting code points for nearly all values.
            length_checks = (
                f"{length_func}({self.typed_sql}) > {field.width}"
                for length_func in ("octet_length", "length")
            )
            checks[f"{field.name}:width"] = " AND ".join([is_not_null, *length_checks])
        elif self.value_type != field.format.sql_type:
            checks[f"{field.name}:type"] = f"{is_not_null} AND {self.typed_sql} IS NULL"
        return checks


def reasons_sql(bindings: Iterable[FieldBinding]) -> str:
    """Build SQL that lists rejection reasons, e.g. ``description:width,quantity:type``, or is null for a valid row."""
    entries = [
        f"IF({predicate}, {sql_text(reason)}, NULL)"
        for binding in bindings
        for reason, predicate in binding.faults.items()
    ]
    return f"nullif(concat_ws(',', {', '.join(entries or ['NULL'])}), '')"


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case the column names, keeping spaces and punctuation. Names must stay distinct."""
    names = [name.lower() for name in df.columns]
    if collisions := find_duplicates(names):
        raise ValueError(f"Column names collide in lower case: {collisions}")
    return df.toDF(*names)


def conform_schema(df: DataFrame, table: TableSpec) -> ValidationResult:
    """Conform ``df`` to the declared column names, order and types."""
    return validate_rows(align_columns(df, table), table)


def align_columns(df: DataFrame, table: TableSpec) -> DataFrame:
    """Rename and reorder the columns of ``df`` to match the table schema.

    Columns are matched case-insensitively by name or alias. Missing columns are filled with nulls;
    undeclared columns raise an error, since loading would drop them.
    """
    alias_to_name = {field.alias: field.name for field in table.fields if field.alias}
    renamed = normalize_names(
        df.toDF(*(alias_to_name.get(name.lower(), name) for name in df.columns))
    )
    if undeclared := [
        name for name in renamed.columns if name not in table.column_names
    ]:
        raise ValueError(f"{table.name} doesn't declare the columns {undeclared}")
    columns = (
        (
            quoted(field.name)
            if field.name in renamed.columns
            else f"CAST(NULL AS {field.format.sql_type}) AS {quoted(field.name)}"
        )
        for field in table.fields
    )
    return renamed.selectExpr(*columns)


def validate_rows(df: DataFrame, table: TableSpec) -> ValidationResult:
    """Split ``df`` into typed valid rows and rejected rows with ``reasons``. Undeclared columns pass through."""
    bindings = _bind_fields_by_name(df, table)
    is_invalid = (
        " OR ".join(
            predicate for binding in bindings for predicate in binding.faults.values()
        )
        or "false"
    )
    accepted = _replace_columns(
        df.filter(f"NOT ({is_invalid})"),
        {binding.field.name: binding.accepted_sql for binding in bindings},
    )
    return ValidationResult(accepted, with_reasons(df.filter(is_invalid), table))


def flag_invalid_rows(df: DataFrame, table: TableSpec) -> DataFrame:
    """Return both results of :func:`validate_rows` in one DataFrame, so they can be written in a single scan.

    Columns that change type are null in rejected rows; :func:`restore_original_values` recovers them.
    """
    cast_bindings = [
        binding
        for binding in _bind_fields_by_name(df, table)
        if binding.value_type != binding.field.format.sql_type
    ]
    flagged = with_reasons(df, table)
    if not cast_bindings:
        return flagged
    originals_sql = f"IF({REASONS} IS NULL, NULL, struct({', '.join(binding.value for binding in cast_bindings)})) AS {ORIGINAL_VALUES}"
    replacements = {
        binding.field.name: f"IF({REASONS} IS NULL, {binding.accepted_sql}, NULL)"
        for binding in cast_bindings
    }
    return _replace_columns(flagged.selectExpr("*", originals_sql), replacements)


def restore_original_values(rejected: DataFrame) -> DataFrame:
    """Restore the original values of rows rejected by :func:`flag_invalid_rows`."""
    originals = {
        name: f"{ORIGINAL_VALUES}.{quoted(name)}"
        for name in rejected.schema[ORIGINAL_VALUES].dataType.names
    }
    return _replace_columns(rejected, originals).drop(ORIGINAL_VALUES)


def with_reasons(df: DataFrame, table: TableSpec) -> DataFrame:
    """Add each row's rejection ``reasons``; see :func:`reasons_sql`."""
    return df.selectExpr(
        "*", f"{reasons_sql(_bind_fields_by_name(df, table))} AS {REASONS}"
    )


def cast_to_declared_types(df: DataFrame, table: TableSpec) -> DataFrame:
    """Cast each declared column to its type. Values that don't match the declared format become null."""
    return _replace_columns(
        df,
        {
            binding.field.name: binding.typed_sql
            for binding in _bind_fields_by_name(df, table)
        },
    )


def _bind_fields_by_name(df: DataFrame, table: TableSpec) -> list[FieldBinding]:
    types = dict(df.dtypes)
    return [
        FieldBinding(field, quoted(field.name), types[field.name])
        for field in table.fields
    ]


def _replace_columns(df: DataFrame, replacements: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *(
            f"{replacements.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )
