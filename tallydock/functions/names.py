"""Helpers for SQL quoting and for deriving table and batch names from file paths.

File paths are relative to the drop folder: ``Name.csv`` or ``Name/batch/.../file.csv``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

CSV_SUFFIX = ".csv"
DEFAULT_BATCH = "data"


def quoted(*parts: str) -> str:
    """Quote an optionally qualified SQL identifier. Safe for names such as ``db.r5.large($)``."""
    identifier = ".".join("`" + part.replace("`", "``") + "`" for part in parts)
    # Names come from input files, and Spark substitutes variables like ${env:HOME} even inside backticks.
    return f"IDENTIFIER({sql_text(identifier)})" if "${" in identifier else identifier


def sql_text(value: str) -> str:
    """Return ``value`` as a Spark SQL string literal, escaped to prevent ``${variable}`` substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def sql_array(values: Iterable[str]) -> str:
    """Return ``values`` as a Spark SQL array of string literals."""
    return f"array({', '.join(map(sql_text, values))})"


def find_duplicates(names: Iterable[str]) -> list[str]:
    """Return the names that occur more than once."""
    return [name for name, count in Counter(names).items() if count > 1]


def source_stem_sql(path: str) -> str:
    """Return SQL for the stem that names a file's table: the top-level folder, else the file name without ``.csv``."""
    return rf"regexp_extract({path}, r'\A([^/]*)(?:/|\.csv\z)', 1)"


def table_name_sql(path: str) -> str:
    """Return SQL for a file's target table name: its stem, normalized to ``a-z``, ``0-9`` and ``_``."""
    return f"lower(regexp_replace({source_stem_sql(path)}, '[^A-Za-z0-9]', '_'))"


def table_subfolder_sql(path: str, level: int) -> str:
    """Return SQL for the subfolder at zero-based depth ``level`` under the table folder, or null if there is none."""
    return rf"nullif(regexp_extract({path}, r'\A(?:[^/]*/){{{level + 1}}}([^/]*)/', 1), '')"


def batch_sql(path: str) -> str:
    """Return SQL for the name of the batch that a file belongs to."""
    return f"coalesce({table_subfolder_sql(path, 0)}, '{DEFAULT_BATCH}')"
