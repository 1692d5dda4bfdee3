"""Value formats used in exports, and strict parsers for them.

Spark's casts are lenient: they trim spaces, and parse ``12d`` as a double and ``2025-3`` as a date.
These formats must match the entire value, and anything else parses to null.

Parsers are SQL strings rather than Column objects because the catalog stores them in view
definitions, and because wide tables need one for every column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

INTEGER_PATTERN = r"[+-]?[0-9]++"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
# Spreadsheets wrap ids in apostrophes to keep them from being displayed as numbers.
ID_PATTERN = f"{INTEGER_PATTERN}|'{INTEGER_PATTERN}'"
DATE_PATTERN = r"\d\d/\d\d/(?!0000)\d{4}|(?!0000)\d{4}-\d\d-\d\d"

DAY_FIRST_DATE_FORMAT = "dd/MM/yyyy"
ISO_DATE_FORMAT = "yyyy-MM-dd"


@dataclass(frozen=True)
class ValueFormat:
    """A string representation for values of ``sql_type``.

    A string is valid if it fully matches ``pattern`` and ``conversion``, a SQL template over ``{text}``,
    evaluates to non-null. Each method's ``text`` argument is a column name or any SQL expression.
    """

    name: str
    sql_type: str
    pattern: str | None = None
    conversion: str = "{text}"

    def convert_sql(self, text: str) -> str:
        """Return SQL that converts ``text``, assuming it is valid for this format."""
        return self.conversion.format(text=text)

    def read_sql(self, text: str) -> str:
        """Return SQL that parses ``text``, yielding null if it is invalid for this format."""
        if self.pattern is None:
            return text
        return f"IF({_matches_sql(text, self.pattern)}, {self.convert_sql(text)}, NULL)"

    def accepts_sql(self, text: str) -> str:
        """Return a SQL predicate that validates ``text``, short-circuiting if it starts with a letter."""
        may_match = "true" if self.pattern is None else _has_numeric_prefix_sql(text)
        return f"({may_match} AND {self.read_sql(text)} IS NOT NULL)"

    def read(self, text: str) -> Column:
        return expr(self.read_sql(text))

    def accepts(self, text: str) -> Column:
        return expr(self.accepts_sql(text))


def _matches_sql(text: str, pattern: str) -> str:
    return rf'{text} RLIKE r"\A(?:{pattern})\z"'


def _has_numeric_prefix_sql(text: str) -> str:
    """Return a cheap prefilter: digits, signs, ``.`` and ``'`` sort before ``:``, and all letters sort after it."""
    return f"{text} < ':'"


TEXT = ValueFormat("text", "string")
INTEGER = ValueFormat(
    "integer", "bigint", INTEGER_PATTERN, "try_cast({text} AS BIGINT)"
)
NUMBER = ValueFormat("number", "double", NUMBER_PATTERN, "try_cast({text} AS DOUBLE)")
ID = ValueFormat(
    "id", "bigint", ID_PATTERN, """try_cast(replace({text}, "'") AS BIGINT)"""
)
DATE = ValueFormat(
    "date",
    "date",
    DATE_PATTERN,
    "try_cast(IF(contains({text}, '/'),"
    " concat_ws('-', substr({text}, 7), substr({text}, 4, 2), substr({text}, 1, 2)), {text}) AS DATE)",
)
# An integer with manual or spreadsheet formatting, such as " 12", "'12'" or "1,200.00".
FORMATTED_INTEGER = ValueFormat(
    "formatted_integer",
    "bigint",
    rf" *+(?:'{INTEGER_PATTERN}'|[+-]?(?:[0-9]{{1,3}}(?:,[0-9]{{3}})++|[0-9]++)(?:\.0++)?) *+",
    """try_cast(translate(substring_index({text}, '.', 1), "', ", '') AS BIGINT)""",
)

FORMATS = {fmt.name: fmt for fmt in (TEXT, INTEGER, NUMBER, ID, DATE)}
# The format that schema inference assigns to each column type.
FORMAT_BY_TYPE = {"bigint": INTEGER, "double": NUMBER, "string": TEXT}


def detect_date_format(text: str) -> Column:
    """Return the date format of ``text`` (day-first or ISO), or null if it is not a valid date."""
    return when(
        DATE.accepts(text),
        expr(
            f"IF(contains({text}, '/'), '{DAY_FIRST_DATE_FORMAT}', '{ISO_DATE_FORMAT}')"
        ),
    )


def type_rank_sql(text: str) -> str:
    """Return SQL for the type-widening rank of ``text``: 0 for null, 1 for bigint, 2 for double, 3 for string.

    A column's rank is the maximum over its values, so ranks can be merged across files and runs.
    """
    return (
        f"CASE WHEN {text} IS NULL THEN 0 WHEN NOT {_has_numeric_prefix_sql(text)} THEN 3"
        f" WHEN {INTEGER.read_sql(text)} IS NOT NULL THEN 1"
        f" WHEN {_matches_sql(text, NUMBER_PATTERN)} THEN 2 ELSE 3 END"
    )


def rank_to_type_sql(rank: str) -> str:
    """Return SQL that maps a rank to its type name. Columns with no values default to string."""
    return f"CASE {rank} WHEN 1 THEN 'bigint' WHEN 2 THEN 'double' ELSE 'string' END"


def finite_or_null(number: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"IF(abs({number}) < double('Infinity'), {number}, NULL)")


def overflow_safe_sum_sql(expression: str) -> str:
    """Return SQL that sums bigints as decimals to avoid overflow. Use ``try_cast`` to convert the total back."""
    return f"sum(CAST({expression} AS DECIMAL(28, 0)))"


def normalize_currency_code(text: str) -> Column:
    """Trim and uppercase a currency code."""
    return expr(f"upper(trim({text}))")


def normalize_text(text: str) -> Column:
    """Trim and lowercase ``text``, returning null if the result is empty."""
    return expr(f"nullif(lower(trim({text})), '')")
