"""DuckDB reference queries for the exact results of :mod:`tallydock.queries.audits`."""

from tallydock.queries.audits import CANDIDATE_KEYS
from tallydock.queries.files_sql import LINE_AND_RECORD_COUNTS
from tallydock.queries.loads_sql import INGEST_COUNTS
from tallydock.queries.sql_terms import (
    FILES,
    RECORDS,
    SALES_COLUMNS_SQL,
    date,
    reject_reason,
    has_header,
    id_value,
    integer,
)
from tallydock.tables import DECLARED_TABLES, SALES_COLUMNS, TableSpec

RECORD_COUNTS = f"""
WITH {FILES},
sources AS (SELECT table_name, count(*) AS file_count, sum(lines - 1)::BIGINT AS source_rows FROM files GROUP BY ALL),
targets(table_name, target_rows) AS (
    {" UNION ALL ".join(f"SELECT '{table.name}', count(*) FROM {table.name}" for table in DECLARED_TABLES)})
SELECT table_name, coalesce(file_count, 0) AS files, source_rows, target_rows,
       CASE WHEN source_rows IS NULL THEN 'missing_source' WHEN target_rows IS NULL THEN 'missing_target'
            WHEN table_name IN ('country_table', 'customer_table') THEN 'exempt'
            WHEN source_rows = target_rows THEN 'match' ELSE 'mismatch' END AS status
FROM sources FULL JOIN targets USING (table_name)"""

COUNT_GAPS = f"""
WITH per_file AS (
    SELECT *, lines_less_header + 1 > blank_lines AS has_header FROM ({LINE_AND_RECORD_COUNTS}))
SELECT table_name, source_rows, target_rows,
       sum(blank_lines)::BIGINT AS blank_lines, sum(quoted_breaks)::BIGINT AS quoted_breaks, rejected_rows,
       count(*) FILTER (NOT has_header) AS files_without_header,
       count(*) FILTER (has_header AND status = 'exempt') AS headers_as_rows, 0::BIGINT AS unexplained
FROM ({INGEST_COUNTS}) JOIN per_file USING (table_name)
WHERE target_rows IS NOT NULL
GROUP BY table_name, source_rows, target_rows, rejected_rows"""


def _reject_reasons_sql(table: TableSpec) -> str:
    reasons_sql = ", ".join(
        reject_reason(field, f"fields[{position}]")
        for position, field in enumerate(table.fields, start=1)
    )
    return f"""
    SELECT table_name, file_path, record_no,
           unnest(CASE WHEN {table.headed} AND NOT {has_header(table)} THEN ['header']
                       WHEN len(fields) <> {len(table.fields)} THEN ['field_count'] ELSE [{reasons_sql}] END) AS reason
    FROM records WHERE table_name = '{table.name}' AND record_no >= {int(table.headed)}"""


REJECT_SUMMARY = f"""
WITH {RECORDS}
SELECT table_name, reason, count(*) AS records, count(DISTINCT file_path) AS files, min(file_path) AS first_file,
       first(record_no ORDER BY file_path, record_no) AS first_record_no
FROM ({" UNION ALL ".join(map(_reject_reasons_sql, DECLARED_TABLES))}) WHERE reason IS NOT NULL GROUP BY ALL"""

_ROW_COUNTS_CTE = f"""
copies AS (
    SELECT {SALES_COLUMNS_SQL}, partition_0,
           count(*) FILTER (in_source) AS source_copies, count(*) FILTER (NOT in_source) AS target_copies
    FROM (SELECT *, true AS in_source FROM salesdata UNION ALL SELECT *, false FROM warehouse_sales)
    GROUP BY ALL)"""

BATCH_COMPARISON = f"""
WITH {_ROW_COUNTS_CTE}
SELECT partition_0, sum(source_copies)::BIGINT AS source_rows, sum(target_copies)::BIGINT AS target_rows,
       coalesce(sum(quantity * source_copies), 0)::BIGINT AS source_units,
       coalesce(sum(quantity * target_copies), 0)::BIGINT AS target_units,
       CASE WHEN source_rows = 0 THEN 'missing_source' WHEN target_rows = 0 THEN 'missing_target'
            WHEN source_rows <> target_rows THEN 'count_mismatch'
            WHEN bool_or(source_copies <> target_copies) THEN 'value_mismatch' ELSE 'match' END AS status
FROM copies GROUP BY partition_0"""

DIFFERING_ROWS = f"""
WITH {_ROW_COUNTS_CTE}
SELECT *, CASE WHEN target_copies = 0 THEN 'missing' WHEN source_copies = 0 THEN 'unexpected'
               WHEN target_copies < source_copies THEN 'too_few' ELSE 'too_many' END AS finding
FROM copies WHERE source_copies <> target_copies"""

ORPHAN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS key_column, {key} AS key_value,
           CASE WHEN {key} IS NULL THEN 'null_key'
                WHEN {key} IN (SELECT {id_value("col0")} FROM {dimension}) THEN 'wrapped_only'
                ELSE 'unknown' END AS problem,
           count(*) AS sale_rows, min(partition_0) AS first_batch, max(partition_0) AS last_batch
    FROM salesdata WHERE NOT EXISTS (SELECT 1 FROM {dimension} WHERE {integer("col0")} = {key})
    GROUP BY {key}"""
    for key, dimension in (
        ("customer_id", "customer_table"),
        ("country_id", "country_table"),
    )
)

CANDIDATE_KEY_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{",".join(key)}' AS candidate,
           ((SELECT count(*) FROM salesdata) - coalesce(sum(key_rows), 0))::BIGINT AS null_rows,
           count(*) AS distinct_keys, count(*) FILTER (key_rows > 1) AS repeated_keys,
           count(*) FILTER (versions > 1) AS conflicting_keys, coalesce(max(key_rows), 0) AS most_rows,
           count(*) = (SELECT count(*) FROM salesdata) AS is_key
    FROM (
        SELECT count(*) AS key_rows, count(DISTINCT row({SALES_COLUMNS_SQL})) AS versions
        FROM salesdata WHERE {" AND ".join(f"{name} IS NOT NULL" for name in key)} GROUP BY {", ".join(key)})"""
    for key in CANDIDATE_KEYS
)

DELIVERY_HEALTH = f"""
WITH batches AS (
    SELECT partition_0, count(*) AS row_count, count(*) - count({date("sales_date")}) AS undated_rows,
           CASE WHEN {date("partition_0")} IS NOT NULL
                THEN count(*) FILTER ({date("sales_date")} < {date("partition_0")} - 7) END AS late_rows
    FROM salesdata GROUP BY partition_0)
SELECT *, median(row_count::DOUBLE) OVER (ORDER BY partition_0 ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS usual_rows,
       CASE WHEN usual_rows IS NULL THEN 'unknown' WHEN row_count < usual_rows / 2 THEN 'low'
            WHEN row_count > usual_rows * 1.5 THEN 'high' ELSE 'normal' END AS volume
FROM batches"""

COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(value) AS null_values,
           count(*) FILTER (value = '') AS empty_values, count(*) FILTER (value <> trim(value, ' ')) AS padded_values,
           count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value,
           first(value ORDER BY occurrences DESC, value) AS top_value, coalesce(max(occurrences), 0) AS top_count
    FROM (SELECT {name} AS value, count({name}) OVER (PARTITION BY {name}) AS occurrences FROM sales_staging)"""
    for name in SALES_COLUMNS
)

AUDIT_SAMPLE = f"""
SELECT record_id, partition_0,
       (row_number() OVER (PARTITION BY partition_0 ORDER BY sha256(record_id::VARCHAR), record_id))::INTEGER
           AS draw_no,
       count(*) OVER (PARTITION BY partition_0) AS batch_rows, {SALES_COLUMNS_SQL}
FROM sales_staging QUALIFY draw_no <= 100"""
