"""Tests for value formats and naming helpers."""

from datetime import date

import pytest

from tallydock.functions.names import batch_sql, quoted, sql_text, table_name_sql
from tallydock.functions.values import DATE, ID, INTEGER, NUMBER, type_rank_sql
from tallydock.session import create_literal_df
from tallydock.tables import CLEANED_TABLES, DECLARED_TABLES, Field, TableSpec

MAX_LONG = 2**63 - 1
UNPARSEABLE_VALUES = [
    "",
    " 7",
    "7 ",
    "7\n",
    "12d",
    "1F",
    "NaN",
    "Infinity",
    "٣",
    "0x1F",
    "1,200",
    "-",
    ".",
    "e5",
]

PARSE_CASES = {
    INTEGER: {
        "007": 7,
        "+7": 7,
        "-0": 0,
        str(MAX_LONG): MAX_LONG,
        str(MAX_LONG + 1): None,
        "2.0": None,
        "'12'": None,
    },
    NUMBER: {
        "7": 7.0,
        "1.": 1.0,
        "-.5": -0.5,
        "7E+14": 7e14,
        str(2**64): 2.0**64,
        "1e": None,
        "'12'": None,
    },
    ID: {
        "12": 12,
        "'12'": 12,
        "'-012'": -12,
        "'12": None,
        "12'": None,
        "''12''": None,
        "''": None,
        "' 12'": None,
    },
    DATE: {
        "02/05/2025": date(2025, 5, 2),
        "2024-02-29": date(2024, 2, 29),
        "01/01/0001": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            [
                "29/02/2025",
                "3/9/2025",
                "02/05/25",
                "0000-01-01",
                "2025-13-01",
                "2025-01-02T00:00",
            ]
        ),
    },
}


@pytest.mark.parametrize("form", PARSE_CASES, ids=lambda form: form.name)
def test_value_format_requires_full_match(spark, form):
    expected = {**PARSE_CASES[form], **dict.fromkeys([*UNPARSEABLE_VALUES, None])}
    df = create_literal_df(spark, [(text,) for text in expected], "text string")
    parsed_rows = df.select("text", form.read("text"), form.accepts("text")).collect()
    assert {text: value for text, value, _ in parsed_rows} == expected
    assert all(accepted is (value is not None) for _, value, accepted in parsed_rows)


def test_type_ranks_widen_from_integer_to_string(spark):
    expected = {
        None: 0,
        "007": 1,
        "2.5": 2,
        str(MAX_LONG + 1): 2,
        "12d": 3,
        "word": 3,
        "2025-01-02": 3,
    }
    df = create_literal_df(spark, [(text,) for text in expected], "text string")
    assert dict(df.selectExpr("text", type_rank_sql("text")).collect()) == expected


def test_derives_table_and_batch_from_path(spark):
    expected = {
        "a.B.csv": ("a_b", "data"),
        "x.csv.csv": ("x_csv", "data"),
        "Stock-Counts/f.csv": ("stock_counts", "data"),
        "Läger😀/a b+c/deep/f.csv": ("l_ger_", "a b+c"),
    }
    paths_df = create_literal_df(spark, [(path,) for path in expected], "path string")
    parsed_rows = paths_df.selectExpr(
        "path", table_name_sql("path"), batch_sql("path")
    ).collect()
    assert {path: (table, batch) for path, table, batch in parsed_rows} == expected


@pytest.mark.parametrize(
    "name", ["db.r5.large($)", "a`b", "it's \\", "${system:java.home}"]
)
def test_escapes_special_characters_in_sql_literals_and_identifiers(spark, name):
    df = (
        spark.range(1)
        .selectExpr(f"{sql_text(name)} AS {quoted(name)}")
        .selectExpr(quoted(name))
    )
    assert df.first().asDict() == {name: name}


@pytest.mark.parametrize(
    "table", [*DECLARED_TABLES, *CLEANED_TABLES], ids=lambda table: table.name
)
def test_table_spec_round_trips_through_dict(table):
    assert TableSpec.from_dict(table.as_dict()) == table


def test_raises_on_invalid_table_or_field_spec():
    with pytest.raises(ValueError, match="twice"):
        TableSpec("stock", (Field("sku"), Field("sku")))
    with pytest.raises(ValueError, match="money"):
        Field.from_dict({"name": "price", "format": "money"})
