"""DuckDB SQL equivalents of the queries in :mod:`tallydock.queries.files`."""

from tallydock.queries.sql_terms import (
    FILES,
    RECORDS,
    HAS_UNIQUE_COLUMN_NAMES,
    date,
    is_valid_value,
    has_header,
    id_value,
    number,
    cast_field,
)
from tallydock.tables import CLEANED_TABLES, SALES

FILE_MANIFEST = f"""
WITH {FILES}
SELECT file_path, table_name, batch, strlen(file_text) AS size_bytes, len(steps) = 1 AS top_level,
       count(DISTINCT stem) OVER (PARTITION BY table_name) > 1 AS name_clash
FROM files"""

PARTITION_SIZES = f"""
WITH {RECORDS}
SELECT table_name, batch AS partition_0, CASE WHEN len(steps) > 3 THEN steps[3] END AS partition_1,
       count(*) AS files, coalesce(sum(data_records), 0)::BIGINT AS data_records
FROM files
LEFT JOIN (SELECT file_path, max(record_no) AS data_records FROM records GROUP BY ALL) USING (file_path)
GROUP BY ALL"""

SALES_AS_TEXT = f"""
WITH {RECORDS}
SELECT file_path, {", ".join(f"fields[{n}] AS {name}" for n, name in enumerate(SALES.column_names, start=1))}
FROM records WHERE table_name = 'salesdata' AND is_regular AND {has_header(SALES)}"""

DIMENSIONS_BY_POSITION = f"""
WITH {RECORDS}
SELECT table_name, fields[1] AS col0, fields[2] AS col1,
       CASE WHEN table_name = 'country_table' THEN fields[3] END AS col2,
       CASE WHEN table_name = 'country_table' THEN fields[4] END AS col3,
       batch AS partition_0
FROM records WHERE table_name IN ('country_table', 'customer_table')"""

CONFORMED_SALES = f"""
WITH {RECORDS},
named AS (
    SELECT {", ".join(f"fields[list_position(header, '{name}')] AS {name}" for name in SALES.column_names)}, batch
    FROM records
    WHERE table_name = 'salesdata' AND is_regular AND {HAS_UNIQUE_COLUMN_NAMES} AND list_has_all({SALES.column_names}, header))
SELECT {", ".join(f"{cast_field(field, field.name)} AS {field.name}" for field in SALES.fields)}, batch AS partition_0
FROM named WHERE {" AND ".join(is_valid_value(field, f"named.{field.name}") for field in SALES.fields)}"""

UNPIVOTED_COSTS = rf"""
WITH {RECORDS},
amounts AS (
    SELECT batch, {date("fields[1]")} AS day, unnest(header[2:]) AS name, unnest(fields[2:]) AS amount
    FROM records WHERE table_name = 'costs' AND is_regular)
SELECT batch AS account, date_trunc('month', day)::DATE AS cost_month,
       regexp_replace(name, '\(\$\)$', '') AS instance_type, {number("amount")} AS cost_usd
FROM amounts WHERE day IS NOT NULL AND cost_usd IS NOT NULL AND name <> 'total costs($)'"""

COLUMN_NAME_MAP = f"""
WITH {RECORDS},
names AS (
    SELECT table_name, column_no, value,
           count(value) OVER (PARTITION BY file_path, lower(value)) > 1 AS is_doubled
    FROM cells WHERE record_no = 0)
SELECT table_name, column_no::INTEGER AS column_no, value AS source_name, lower(value) AS column_name,
       count(*) AS files, bool_or(is_doubled) AS collides
FROM names GROUP BY ALL"""

LINE_AND_RECORD_COUNTS = rf"""
WITH {FILES},
parts AS (
    SELECT *, regexp_replace(body, '"[^"]*"', 'q', 'g') AS unquoted,
           regexp_extract_all(unquoted, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+') AS outer_lines,
           len(list_filter(outer_lines, lambda line: regexp_full_match(line, '[\r\n]+'))) AS blank_lines
    FROM files)
SELECT file_path, table_name, lines - 1 AS lines_less_header,
       greatest(len(outer_lines) - blank_lines - 1, 0) AS data_records,
       blank_lines, lines - len(outer_lines) AS quoted_breaks
FROM parts"""

HEADER_DETECTION = f"""
WITH {RECORDS},
screened AS (
    SELECT *, {number("value")} IS NOT NULL OR {id_value("value")} IS NOT NULL
              OR {date("value")} IS NOT NULL AS is_typed
    FROM cells WHERE value IS NOT NULL),
typed_positions AS (
    SELECT file_path, column_no, bool_or(record_no = 0 AND NOT is_typed) AS has_word
    FROM screened GROUP BY ALL
    HAVING bool_or(is_regular) AND count_if(is_regular AND is_typed) * 10 >= count_if(is_regular) * 9)
SELECT file_path, count(column_no)::INTEGER AS typed_columns,
       CASE WHEN typed_columns = 0 THEN 'undecided' WHEN bool_or(has_word) THEN 'header'
            ELSE 'no_header' END AS verdict,
       coalesce(any_value(record_count), 0) - (verdict = 'header')::INTEGER AS data_rows
FROM files
LEFT JOIN typed_positions USING (file_path)
LEFT JOIN (SELECT file_path, count(*) AS record_count FROM records GROUP BY ALL) USING (file_path)
GROUP BY file_path"""

CSV_DIALECTS = rf"""
WITH {FILES},
counted AS (
    SELECT *, regexp_extract(body, '^[^\r\n]*') AS first_line,
           array_to_string(list_filter(string_split(first_line, '"'), lambda piece, n: n % 2 = 1), '') AS outside,
           list_transform([',', ';', chr(9), '|'], lambda d: len(string_split(outside, d)) - 1) AS counts
    FROM files)
SELECT file_path, body <> file_text AS has_bom,
       ['comma', 'semicolon', 'tab', 'pipe'][list_position(counts, list_max(counts))] AS delimiter_name,
       (CASE WHEN first_line = '' THEN 0 ELSE list_max(counts) + 1 END)::INTEGER AS header_fields,
       CASE regexp_extract(body, '\r\n|\r|\n')
           WHEN chr(13) || chr(10) THEN 'CRLF' WHEN chr(13) THEN 'CR' WHEN chr(10) THEN 'LF' END AS line_end,
       regexp_matches(body, '[\r\n]$') AS ends_with_break
FROM counted"""

HEADER_DRIFT = f"""
WITH {RECORDS},
expectations(table_name, expected) AS (
    VALUES {", ".join(f"('{table.name}', {table.column_names})" for table in CLEANED_TABLES)}),
compared AS (
    SELECT file_path, table_name, expected, header,
           coalesce(list_transform(header, lambda name: coalesce(name, '')), []) AS names
    FROM files JOIN expectations USING (table_name)
    LEFT JOIN (SELECT file_path, header FROM headers) USING (file_path))
SELECT file_path, table_name,
       list_filter(expected, lambda name: NOT list_contains(names, name)) AS missing_columns,
       list_filter(names, lambda name, n: NOT list_contains(expected, name) AND list_position(names, name) = n)
           AS extra_columns,
       CASE WHEN header IS NULL THEN 'empty'
            WHEN len(list_distinct(names)) < len(names) THEN 'repeated'
            WHEN len(extra_columns) > 0 THEN 'extra'
            WHEN len(missing_columns) > 0 THEN 'missing'
            WHEN names <> expected THEN 'reordered' ELSE 'same' END AS status
FROM compared"""

REDELIVERED_FILES = f"""
WITH {RECORDS},
sized AS (
    SELECT *, (SELECT count(*) FROM records r WHERE r.file_path = files.file_path AND record_no > 0) AS data_records
    FROM files)
SELECT file_path, table_name,
       CASE WHEN data_records = 0 THEN file_path
            ELSE first_value(file_path) OVER (same ORDER BY modified_at, file_path) END AS original_path,
       CASE WHEN data_records = 0 THEN 1 ELSE count(*) OVER same END AS copies,
       CASE WHEN original_path = file_path THEN 0 ELSE data_records END AS surplus_records
FROM sized WINDOW same AS (PARTITION BY table_name, file_text)"""

RAGGED_RECORDS = f"""
WITH {RECORDS}
SELECT file_path, record_no, len(header)::INTEGER AS expected_fields, len(fields)::INTEGER AS found_fields, raw_record
FROM records WHERE len(fields) <> len(header)"""
