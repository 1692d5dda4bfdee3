"""DuckDB SQL equivalents of the queries in :mod:`tallydock.queries.schemas`."""

from tallydock.queries.files_sql import HEADER_DETECTION
from tallydock.queries.sql_terms import (
    RECORDS,
    HAS_UNIQUE_COLUMN_NAMES,
    column_type,
    crawl,
    date,
    has_header,
    id_value,
    integer,
    number,
)
from tallydock.tables import CURRENCY_PAIRS, DECLARED_TABLES, RATES, SALES

_COLUMNS = [
    (table.name, column_no, field.alias or field.name, field)
    for table in DECLARED_TABLES
    for column_no, field in enumerate(table.with_batch().fields, start=1)
]

CRAWLED_COLUMNS = f"""
WITH {RECORDS}, {crawl("crawled")},
named AS (
    SELECT table_name, column_no, column_type,
           bool_and(column_type = 'string') OVER (PARTITION BY table_name) AS is_all_text,
           CASE WHEN is_all_text THEN 'col' || (column_no - 1) ELSE column_name END AS name,
           data_rows + CASE WHEN is_all_text THEN files ELSE 0 END AS table_rows
    FROM crawled_columns)
SELECT table_name, column_no::INTEGER AS column_no, name AS column_name, column_type, table_rows FROM named
UNION ALL
SELECT table_name, (max(column_no) + 1)::INTEGER, 'partition_0', 'string', max(table_rows)
FROM named GROUP BY table_name"""

HEADER_AND_DATE_CRAWL_COLUMNS = f"""
WITH {RECORDS},
headerless AS (SELECT file_path FROM ({HEADER_DETECTION}) WHERE verdict = 'no_header'),
named AS (
    SELECT table_name, header AS names FROM (
        SELECT table_name, header FROM headers ANTI JOIN headerless USING (file_path) GROUP BY table_name, header
        QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, min(file_path)) = 1)
    WHERE {HAS_UNIQUE_COLUMN_NAMES}),
table_rows AS (
    SELECT table_name, fields FROM records JOIN named USING (table_name)
    WHERE len(fields) = len(header) AND len(header) = len(names)
      AND (header IS NOT DISTINCT FROM names OR file_path IN (FROM headerless))
      AND list_transform(fields, lambda f: lower(f)) IS DISTINCT FROM names),
columns AS (
    SELECT table_name, column_no, column_name, count(fields) AS row_count, count(value) AS filled,
           count({id_value("value")}) AS ids, count({number("value")}) AS numbers,
           count({date("value")}) AS dates, max({date("value")}) AS last_day
    FROM (
        SELECT *, fields[column_no] AS value
        FROM (SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no FROM named)
        LEFT JOIN table_rows USING (table_name))
    GROUP BY ALL)
SELECT table_name, column_no::INTEGER AS column_no, column_name,
       CASE WHEN filled = 0 THEN 'string' WHEN ids = filled THEN 'bigint' WHEN numbers = filled THEN 'double'
            WHEN dates * 10 >= filled * 9 THEN 'date' ELSE 'string' END AS column_type,
       row_count AS table_rows, CASE WHEN column_type = 'date' THEN dates ELSE filled END AS non_null_values,
       CASE WHEN column_type = 'date' THEN last_day END AS last_day
FROM columns
UNION ALL
SELECT table_name, (max(column_no) + 1)::INTEGER, 'partition_0', 'string', row_count, row_count, NULL
FROM columns GROUP BY table_name, row_count"""

CATALOG_CHANGES = f"""
WITH {RECORDS}, {crawl("earlier", "modified_at < TIMESTAMP '2026-03-30'")}, {crawl("later")},
summaries AS (
    SELECT is_new, table_name, files, batches, string_agg(column_type, ',' ORDER BY column_no) AS types
    FROM (SELECT false AS is_new, * FROM earlier_columns UNION ALL SELECT true, * FROM later_columns)
    GROUP BY ALL)
SELECT n.table_name, o.types AS old_types, n.types AS new_types,
       coalesce(o.files, 0) AS old_files, n.files AS new_files,
       coalesce(o.batches, 0) AS old_batches, n.batches AS new_batches,
       CASE WHEN o.types IS NULL THEN 'created' WHEN o.types <> n.types THEN 'retyped'
            WHEN n.files > o.files THEN 'grown' ELSE 'unchanged' END AS outcome
FROM summaries n LEFT JOIN summaries o ON o.table_name = n.table_name AND NOT o.is_new
WHERE n.is_new"""

CATALOGED_RATES = f"""
WITH {RECORDS}
SELECT fields[1] AS rate_date,
       {", ".join(f"{number(f'fields[{n}]')} AS {pair}" for n, pair in enumerate(CURRENCY_PAIRS, start=2))},
       batch AS partition_0
FROM records WHERE table_name = 'fx_table' AND is_regular AND {has_header(RATES)}"""

EVOLVED_COLUMNS = f"""
WITH {RECORDS},
taken AS (
    SELECT * FROM cells
    WHERE table_name = 'salesdata' AND {HAS_UNIQUE_COLUMN_NAMES} AND list_contains(header, 'sales_order_id'))
SELECT header[column_no] AS column_name, list_contains({SALES.column_names}, header[column_no]) AS declared,
       count(DISTINCT file_path) AS files, min(batch) AS first_batch,
       count(value) FILTER (is_regular) AS non_null_values,
       (SELECT count(*) FROM taken WHERE is_regular AND column_no = 1) - non_null_values AS null_values
FROM taken GROUP BY 1, 2"""

COLUMN_TYPES = " UNION ALL ".join(f"""
    SELECT {column_no} AS column_no, '{name}' AS column_name, {column_type(name)} AS column_type,
           count({name}) AS non_null_values, count({integer(name)}) AS integer_values,
           count({number(name)}) AS number_values
    FROM sales_staging""" for column_no, name in enumerate(SALES.column_names, start=1))

DATE_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count({name}) AS non_null_values,
           count({date(name)}) FILTER (contains({name}, '/')) AS day_first_values,
           count({date(name)}) - day_first_values AS iso_values,
           non_null_values > 0 AND (day_first_values + iso_values) * 10 >= non_null_values * 9 AS is_date,
           CASE WHEN NOT is_date THEN NULL WHEN day_first_values > iso_values THEN 'dd/MM/yyyy'
                ELSE 'yyyy-MM-dd' END AS main_format
    FROM {table}"""
    for table, _, name, field in _COLUMNS
    if field.format.sql_type == "string"
)

TARGET_SCHEMA = " UNION ALL ".join(
    (
        f"""
    SELECT '{table}' AS table_name, {column_no} AS column_no, '{name}' AS column_name,
           'VARCHAR(' || (SELECT min(256 << n) FROM range(24) r(n) WHERE 256 << n >= max_bytes) || ')' AS sql_type, *
    FROM (
        SELECT coalesce(max(length({name})), 0)::INTEGER AS max_chars,
               coalesce(max(strlen({name})), 0)::INTEGER AS max_bytes,
               count(*) FILTER (length({name}) > {field.width}) AS over_width_rows
        FROM {table})"""
        if field.format.sql_type == "string"
        else f"""
    SELECT '{table}', {column_no}, '{name}',
           '{"BIGINT" if field.format.sql_type == "bigint" else "DOUBLE PRECISION"}', NULL, NULL, NULL"""
    )
    for table, column_no, name, field in _COLUMNS
)

CREATE_STATEMENTS = f"""
SELECT table_name,
       printf('CREATE TABLE "%s" (%s)', table_name,
              string_agg(printf('"%s" %s', column_name, sql_type), ', ' ORDER BY column_no)) AS statement
FROM ({TARGET_SCHEMA}) GROUP BY table_name"""
