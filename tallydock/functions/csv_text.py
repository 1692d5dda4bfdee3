"""SQL expressions that parse CSV text into records and fields.

Spark's CSV reader applies one schema to every file by position, and pads or truncates records that
don't match it. Auditing deliveries requires the information it discards: each file's header, and each
record's field count, position and raw text. These expressions preserve all of that and run in the JVM.

A quote opens a quoted field only at the start of a field, so an inch mark in unquoted text is
treated literally. No pattern backtracks, which keeps matching linear in the length of the text.
"""

from __future__ import annotations

from tallydock.functions.names import sql_text

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Supported delimiters, in order of precedence for breaking ties during detection.
DELIMITERS = {"comma": ",", "semicolon": ";", "tab": "\t", "pipe": "|"}
COMMA = DELIMITERS["comma"]
ANY_DELIMITER = "".join(DELIMITERS.values())

# Matches a physical line, or the remainder of one, including its line terminator.
LINE_PATTERN = r"[^\r\n]*(?:\r\n|\r|\n)?"
# An escaped quote ("") matches as two adjacent quoted segments. The last segment may be unterminated.
_QUOTED_PATTERN = r'(?:"[^"]*"?)'
_RECORD_PATTERN = (
    rf'(?=[^\r\n]){_QUOTED_PATTERN}*+(?:[^"\r\n]+|(?<=[,]){_QUOTED_PATTERN}++|")*+'
)


def record_pattern_sql(delimiter: str) -> str:
    """Return SQL for a regex that matches one record, excluding its line terminator."""
    return f"replace({sql_text(_RECORD_PATTERN)}, ',', {delimiter})"


def strip_bom_sql(text: str) -> str:
    return f"IF(startswith({text}, '{BYTE_ORDER_MARK}'), substr({text}, 2), {text})"


def count_occurrences_sql(text: str, substring: str) -> str:
    """Return SQL that counts occurrences of the SQL expression ``substring`` in ``text``. Faster than a regex."""
    return f"((octet_length({text}) - octet_length(replace({text}, {substring}))) div octet_length({substring}))"


def count_lines_sql(text: str) -> str:
    """Return SQL that counts physical lines ending in LF, CRLF or CR. The last line may be unterminated."""
    lf, cr, crlf = (
        count_occurrences_sql(text, terminator)
        for terminator in (r"'\n'", r"'\r'", r"'\r\n'")
    )
    is_empty_or_terminated = (
        rf"{text} = '' OR endswith({text}, '\n') OR endswith({text}, '\r')"
    )
    return rf"({lf} + IF(contains({text}, '\r'), {cr} - {crlf}, 0) + IF({is_empty_or_terminated}, 0, 1))"


def first_line_sql(text: str) -> str:
    """Return SQL for the first physical line of ``text``, including its line terminator."""
    return f"regexp_extract({text}, r'{LINE_PATTERN}', 0)"


def split_records_sql(text: str, delimiter: str) -> str:
    """Return SQL that splits a file into raw records without line terminators, skipping empty lines."""
    return f"regexp_extract_all({text}, {record_pattern_sql(delimiter)}, 0)"


def first_record_sql(text: str, delimiter: str) -> str:
    """Return SQL for a file's first raw record, or null if it has no records."""
    return f"regexp_substr({text}, {record_pattern_sql(delimiter)})"


def unquoted_part_sql(line: str) -> str:
    """Return SQL that removes double-quoted segments, terminated or not, from ``line``."""
    return f"regexp_replace({line}, {sql_text(_QUOTED_PATTERN)}, '')"


def detect_delimiter_sql(line: str, delimiters: str) -> str:
    """Return SQL that selects the most frequent of ``delimiters`` in ``line``, ignoring quoted text."""
    if len(delimiters) == 1:
        return sql_text(delimiters)
    candidates = (
        f"named_struct('count', {count_occurrences_sql(unquoted_part_sql(line), delimiter)},"
        f" 'preference', {-index}, 'delimiter', {delimiter})"
        for index, delimiter in enumerate(map(sql_text, delimiters))
    )
    return f"greatest({', '.join(candidates)}).delimiter"


def parse_fields_sql(record: str, delimiter: str) -> str:
    """Return SQL that parses a record into unquoted values. Empty fields, quoted or not, become null."""
    pattern = f"replace({sql_text(f'[,]({_QUOTED_PATTERN}*+[^,]*)')}, ',', {delimiter})"
    is_quoted = """startswith(field, '"') AND endswith(field, '"') AND octet_length(field) > 1"""
    # Slice by bytes to avoid counting code points.
    unquoted = """replace(string(substr(binary(field), 2, octet_length(field) - 2)), '""', '"')"""
    value = f"IF({is_quoted}, IF(octet_length(field) > 2, {unquoted}, NULL), IF(octet_length(field) > 0, field, NULL))"
    return f"transform(regexp_extract_all({delimiter} || {record}, {pattern}, 1), field -> {value})"


def format_record_sql(values: str) -> str:
    """Return SQL that serializes an array as a comma-separated record with LF line endings and minimal quoting."""
    normalized = r"replace(replace(value, '\r\n', '\n'), '\r', '\n')"
    quoted = f"""'"' || replace({normalized}, '"', '""') || '"'"""
    fields = rf"""transform({values}, value -> IF(value RLIKE '[,"\r\n]', {quoted}, value))"""
    # Write a single null field as "", because an empty line would be skipped on read.
    return rf"""coalesce(nullif(array_join({fields}, ',', ''), ''), '""') || '\n'"""
