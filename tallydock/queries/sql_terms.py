"""Shared DuckDB SQL fragments for parsing and validating values, files and records."""

from __future__ import annotations

from collections.abc import Callable

from tallydock.tables import SALES_COLUMNS, Field, TableSpec

SALES_COLUMNS_SQL = ", ".join(SALES_COLUMNS)


def integer(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END)"


def number(text: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS DOUBLE) END)"


def id_value(text: str) -> str:
    return integer(rf"regexp_replace({text}, '^''(.*)''$', '\1')")


def date(text: str) -> str:
    iso = rf"regexp_replace({text}, '^(\d\d)/(\d\d)/(\d\d\d\d)$', '\3-\2-\1')"
    return (
        rf"(CASE WHEN regexp_full_match({iso}, '\d\d\d\d-\d\d-\d\d') AND NOT starts_with({iso}, '0000')"
        f" THEN TRY_CAST({iso} AS DATE) END)"
    )


def finite(value: str) -> str:
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


_PARSERS: dict[str, Callable[[str], str]] = {
    "text": str,
    "integer": integer,
    "number": number,
    "id": id_value,
    "date": date,
}


def cast_field(field: Field, text: str) -> str:
    return _PARSERS[field.format.name](text)


def is_valid_value(field: Field, text: str) -> str:
    condition = (
        f"length({text}) <= {field.width}"
        if field.format.name == "text"
        else f"{cast_field(field, text)} IS NOT NULL"
    )
    return f"({text} IS NULL OR {condition})"


def reject_reason(field: Field, text: str) -> str:
    """Return SQL for the reason a value fails validation, or null if it is valid."""
    error_type = "width" if field.format.name == "text" else "type"
    return f"CASE WHEN NOT {is_valid_value(field, text)} THEN '{field.name}:{error_type}' END"


def all_fields_valid(table: TableSpec) -> str:
    """Return a predicate checking that a record's ``fields`` hold exactly one valid value per table column."""
    conditions = (
        is_valid_value(field, f"fields[{position}]")
        for position, field in enumerate(table.fields, start=1)
    )
    return f"(len(fields) = {len(table.fields)} AND {' AND '.join(conditions)})"


def has_header(table: TableSpec) -> str:
    return f"(header IS NOT DISTINCT FROM {table.column_names})"


def column_type(value: str) -> str:
    """Return an aggregate expression that infers the narrowest type able to hold every ``value``."""
    return (
        f"CASE WHEN count({value}) = 0 THEN 'string' WHEN count({integer(value)}) = count({value}) THEN 'bigint'"
        f" WHEN count({number(value)}) = count({value}) THEN 'double' ELSE 'string' END"
    )


HAS_UNIQUE_COLUMN_NAMES = "(len(list_distinct(header)) = len(header))"

FILES = r"""
files AS (
    SELECT *, lower(regexp_replace(stem, '[^A-Za-z0-9]', '_', 'g')) AS table_name,
           len(regexp_extract_all(body, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+')) AS lines
    FROM (
        SELECT *, string_split(file_path, '/') AS steps,
               CASE WHEN len(steps) > 1 THEN steps[1] ELSE left(file_path, -4) END AS stem,
               CASE WHEN len(steps) > 2 THEN steps[2] ELSE 'data' END AS batch,
               regexp_replace(file_text, '^\x{FEFF}', '') AS body
        FROM source_files WHERE ends_with(file_path, '.csv')))"""

RECORDS = rf"""{FILES},
split_records AS (
    SELECT *, list_transform(
               regexp_extract_all(raw_record || ',', '((?:"[^"]*"|[^",])*),', 1),
               lambda f: nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
           ) AS fields
    FROM (
        SELECT file_path, table_name, batch, modified_at,
               unnest(texts) AS raw_record, generate_subscripts(texts, 1) - 1 AS record_no
        FROM (SELECT *, regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+') AS texts FROM files))),
headers AS (
    SELECT *, list_transform(fields, lambda f: lower(f)) AS header FROM split_records WHERE record_no = 0),
records AS (
    SELECT r.*, h.header, r.record_no > 0 AND len(r.fields) = len(h.header) AS is_regular
    FROM split_records r JOIN headers h USING (file_path)),
cells AS (
    SELECT * EXCLUDE (fields, raw_record), unnest(fields) AS value, generate_subscripts(fields, 1) AS column_no
    FROM records WHERE len(fields) = len(header))"""


def crawl(name: str, file_filter: str = "true") -> str:
    """Return CTEs ``<name>`` and ``<name>_columns``: the tables and columns crawled from files matching ``file_filter``."""
    data_value = "CASE WHEN is_regular THEN value END"
    return f"""
{name} AS (
    SELECT * FROM (
        SELECT table_name, header, count(*) AS files, count(DISTINCT batch) AS batches
        FROM headers WHERE {file_filter} GROUP BY table_name, header
        QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, min(file_path)) = 1)
    WHERE {HAS_UNIQUE_COLUMN_NAMES}),
{name}_columns AS (
    SELECT table_name, column_no, header[column_no] AS column_name, files, batches,
           {column_type(data_value)} AS column_type,
           count(*) FILTER (is_regular) AS data_rows, count({data_value}) AS non_null_values,
           max({number(data_value)}) AS largest_number
    FROM cells JOIN {name} USING (table_name, header) WHERE {file_filter} GROUP BY ALL)"""


CUSTOMER_ROWS = f"""
customer_rows AS (
    SELECT {id_value("col0")} AS customer_id, col1 AS customer_name, partition_0
    FROM customer_table WHERE customer_id IS NOT NULL)"""

CURRENT_CUSTOMERS = f"""{CUSTOMER_ROWS},
customers AS (
    SELECT customer_id, customer_name FROM customer_rows
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY partition_0 DESC, customer_name DESC NULLS LAST) = 1)"""

CURRENT_LOCATIONS = f"""
locations AS (
    SELECT {id_value("col0")} AS country_id, col1 AS city, col2 AS country, col3 AS sales_channel
    FROM country_table WHERE country_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country_id
        ORDER BY partition_0 DESC, col1 DESC NULLS LAST, col2 DESC NULLS LAST, col3 DESC NULLS LAST) = 1)"""

QUOTES = f"""
rate_rows AS (SELECT {date("rate_date")} AS rate_day, * EXCLUDE (rate_date) FROM fx_table WHERE rate_day IS NOT NULL),
quotes AS (
    SELECT rate_day, pair, rate
    FROM (UNPIVOT rate_rows ON COLUMNS(* EXCLUDE (rate_day, partition_0)) INTO NAME pair VALUE rate)
    WHERE isfinite(rate) AND rate > 0
    QUALIFY row_number() OVER (PARTITION BY rate_day, pair ORDER BY partition_0 DESC, rate DESC) = 1)"""


def usd_rate(currency: str, day: str) -> str:
    """Return SQL for the USD exchange rate of ``currency`` as of ``day``. Requires the ``QUOTES`` CTEs."""
    return f"""(CASE WHEN lower(trim({currency}, ' ')) = 'usd' THEN 1.0::DOUBLE ELSE (
        SELECT arg_max(rate, rate_day) FROM quotes
        WHERE pair = lower(trim({currency}, ' ')) || 'usd' AND rate_day <= {day}) END)"""
