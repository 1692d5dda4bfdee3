"""DuckDB SQL equivalents of the queries in :mod:`tallydock.queries.loads`."""

from tallydock.queries.sql_terms import (
    RECORDS,
    SALES_COLUMNS_SQL,
    crawl,
    date,
    reject_reason,
    all_fields_valid,
    is_valid_value,
    has_header,
    id_value,
    integer,
    cast_field,
)
from tallydock.tables import (
    CLEANED_TABLES,
    DECLARED_TABLES,
    SALES,
    SALES_WITH_IDS,
    TableSpec,
)


def valid_rows_sql(table: TableSpec) -> str:
    """Build a subquery for the rows of a catalog table whose strings all fit their declared widths."""
    string_fields = (
        field
        for field in table.with_batch().fields
        if field.format.sql_type == "string"
    )
    return f"(SELECT * FROM {table.name} WHERE {' AND '.join(is_valid_value(f, f.alias or f.name) for f in string_fields)})"


def _first_date_sql(table: TableSpec) -> str:
    date_positions = (
        position
        for position, field in enumerate(table.fields, start=1)
        if field.format.name == "date"
    )
    return next(
        (date(f"fields[{position}]") for position in date_positions), "NULL::DATE"
    )


_PLAIN_LOAD_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, count(*) AS offered,
           count(*) FILTER ({all_fields_valid(table)} AND {has_header(table) if table.headed else "true"}) AS loaded
    FROM records WHERE table_name = '{table.name}' AND record_no >= {int(table.headed)}"""
    for table in DECLARED_TABLES
)

INGEST_COUNTS = f"""
WITH {RECORDS},
sources AS (SELECT table_name, sum(lines - 1)::BIGINT AS source_rows FROM files GROUP BY ALL),
loads AS ({_PLAIN_LOAD_COUNTS})
SELECT table_name, source_rows,
       CASE WHEN source_rows IS NOT NULL THEN loaded END AS target_rows,
       CASE WHEN source_rows IS NOT NULL THEN offered - loaded END AS rejected_rows,
       CASE WHEN source_rows IS NULL THEN 'missing_source' WHEN loaded IS NULL THEN 'missing_target'
            WHEN table_name IN ('country_table', 'customer_table') THEN 'exempt'
            WHEN source_rows = loaded THEN 'match' ELSE 'mismatch' END AS status
FROM sources FULL JOIN loads USING (table_name)"""

CLEANED_COUNTS = f"WITH {RECORDS}" + " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, count(*) AS source_records,
           count(*) FILTER (fate = 'loaded') AS loaded_rows, count(*) FILTER (fate = 'total') AS total_rows,
           count(*) FILTER (fate = 'rejected') AS rejected_rows,
           min(day) FILTER (fate = 'loaded') AS first_day, max(day) FILTER (fate = 'loaded') AS last_day
    FROM (
        SELECT {_first_date_sql(table)} AS day,
               CASE WHEN NOT is_regular OR NOT {has_header(table)} THEN 'rejected'
                    WHEN table_name = 'costs' AND fields[1] = 'Instance type total' THEN 'total'
                    WHEN {all_fields_valid(table)} THEN 'loaded' ELSE 'rejected' END AS fate
        FROM records WHERE table_name = '{table.name}' AND record_no > 0)"""
    for table in CLEANED_TABLES
)

DECLARED_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, {load_order} AS load_order, {column_no} AS column_no,
           '{field.name}' AS column_name, '{field.format.sql_type}' AS column_type,
           count({field.alias or field.name}) AS non_null_values, count(*) AS table_rows,
           (SELECT count(*) FROM {table.name}) - count(*) AS rejected_rows
    FROM {valid_rows_sql(table)}"""
    for load_order, table in enumerate(DECLARED_TABLES, start=1)
    for column_no, field in enumerate(table.with_batch().fields, start=1)
)

INFERRED_COLUMNS = f"""
WITH {RECORDS}, {crawl("crawled")}
SELECT table_name, column_no::INTEGER AS column_no, column_name, column_type, data_rows AS table_rows,
       non_null_values, CASE WHEN column_type <> 'string' THEN largest_number END AS largest_number
FROM crawled_columns
UNION ALL
SELECT table_name, (max(column_no) + 1)::INTEGER, 'partition_0', 'string', data_rows, data_rows, NULL
FROM crawled_columns GROUP BY table_name, data_rows"""

DATABASE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, source_rows, source_rows - target_rows AS rejected_rows, target_rows
    FROM (SELECT (SELECT count(*) FROM {table.name}) AS source_rows, count(*) AS target_rows
          FROM {valid_rows_sql(table)})""" for table in DECLARED_TABLES)

REFRESHED_SALES = f"SELECT * FROM {valid_rows_sql(SALES)}"

EXPORTED_SALES = "SELECT * FROM salesdata"

RELOADED_BATCHES = f"""
WITH copies AS (
    SELECT {SALES_COLUMNS_SQL}, partition_0, count(*) FILTER (is_new) AS wanted, count(*) FILTER (NOT is_new) AS held
    FROM (SELECT *, true AS is_new FROM {valid_rows_sql(SALES)} UNION ALL SELECT *, false FROM warehouse_sales)
    GROUP BY ALL)
SELECT partition_0,
       CASE WHEN sum(held) = 0 THEN 'added' WHEN sum(wanted) = 0 THEN 'dropped'
            WHEN bool_and(held = wanted) THEN 'kept' ELSE 'replaced' END AS outcome,
       sum(held)::BIGINT AS rows_before, sum(wanted)::BIGINT AS rows_after
FROM copies GROUP BY partition_0"""

MERGED_SALES = f"""
WITH usable AS (
    SELECT {", ".join(f"{cast_field(f, f's.{f.name}')} AS {f.name}" for f in SALES_WITH_IDS.fields)},
           partition_0, received_at, record_id
    FROM sales_staging s
    WHERE s.sales_order_id IS NOT NULL AND s.serial IS NOT NULL
      AND {" AND ".join(is_valid_value(field, f"s.{field.name}") for field in SALES_WITH_IDS.fields)})
SELECT {SALES_COLUMNS_SQL}, partition_0 FROM salesdata ANTI JOIN usable USING (sales_order_id, serial)
UNION ALL
SELECT {SALES_COLUMNS_SQL}, partition_0 FROM usable
QUALIFY row_number() OVER (PARTITION BY sales_order_id, serial ORDER BY received_at DESC, record_id DESC) = 1"""

_REJECT_REASONS = ", ".join(reject_reason(field, field.name) for field in SALES.fields)

RECORD_VALIDATION_RESULTS = f"""
SELECT record_id, reasons IS NULL AS accepted, reasons
FROM (SELECT record_id, nullif(concat_ws(',', {_REJECT_REASONS}), '') AS reasons FROM sales_staging)"""

DATABASE_RUN_COUNTS = " UNION ALL ".join(
    f"SELECT {run_no} AS run_no, * FROM ({INGEST_COUNTS.replace('FROM source_files', f'FROM ({source_sql})')})"
    for run_no, source_sql in enumerate(
        ["FROM source_files WHERE NOT contains(file_path, '/')", "FROM source_files"], 1
    )
)

INFERRED_DATABASE_COLUMNS = f"""
WITH {RECORDS}, {crawl("crawled")},
stored AS (FROM cells JOIN crawled USING (table_name, header) WHERE is_regular),
columns AS (
    SELECT table_name, column_no, column_name, column_type, data_rows, non_null_values,
           (SELECT max(strlen(value)) FROM stored s
            WHERE (s.table_name, s.column_no) = (c.table_name, c.column_no)) AS bytes
    FROM crawled_columns c
    UNION ALL
    SELECT table_name, max(column_no) + 1, 'partition_0', 'string', data_rows, data_rows,
           (SELECT max(strlen(batch)) FROM stored s WHERE s.table_name = c.table_name)
    FROM crawled_columns c GROUP BY table_name, data_rows)
SELECT table_name, column_no::INTEGER AS column_no, column_name,
       CASE column_type WHEN 'bigint' THEN 'BIGINT' WHEN 'double' THEN 'DOUBLE PRECISION'
            ELSE 'VARCHAR(' || (2 ** ceil(log2(greatest(bytes, 256))))::BIGINT || ')' END AS sql_type,
       data_rows AS table_rows, non_null_values
FROM columns"""


def _repaired_integer_sql(expr: str) -> str:
    trimmed = f"trim({expr}, ' ')"
    is_amount = (
        rf"regexp_full_match({trimmed}, '[+-]?(\d{{1,3}}(,\d\d\d)+|\d+)(\.0+)?')"
    )
    amount = integer(rf"regexp_replace({trimmed}, ',|\.0+$', '', 'g')")
    return f"coalesce({id_value(trimmed)}, CASE WHEN {is_amount} THEN {amount} END)"


def _invalid_columns_sql(repairable: bool) -> str:
    repair_checks = {
        field: (
            f"{_repaired_integer_sql(field.name)} IS NOT NULL"
            if field in _INTEGER_FIELDS
            else "false"
        )
        for field in SALES.fields
    }
    name_exprs = (
        f"CASE WHEN NOT {is_valid_value(f, f.name)} AND ({repair_checks[f]}) = {repairable} THEN '{f.name}' END"
        for f in repair_checks
    )
    return f"list_filter([{', '.join(name_exprs)}], lambda name: name IS NOT NULL)"


_INTEGER_FIELDS = [field for field in SALES.fields if field.format.name == "integer"]

REPLAYED_RECORDS = f"""
SELECT record_id, CASE WHEN failing_columns = [] THEN 'replayed' ELSE 'rejected' END AS outcome,
       mended_columns, failing_columns,
       {", ".join(f"CASE WHEN failing_columns = [] THEN {_repaired_integer_sql(f.name)} END AS {f.name}" for f in _INTEGER_FIELDS)}
FROM (
    SELECT *, {_invalid_columns_sql(True)} AS mended_columns, {_invalid_columns_sql(False)} AS failing_columns
    FROM sales_staging)
WHERE mended_columns || failing_columns != []"""
