"""Tests for validating rows and records against a table spec."""

import pytest

from tallydock.functions.values import INTEGER, NUMBER
from tallydock.operators.validation import (
    conform_schema,
    normalize_names,
    validate_rows,
)
from tallydock.plans.load import stage_rows
from tallydock.session import create_literal_df
from tallydock.tables import Field, TableSpec
from tests.support import assert_rows_equal

STOCK_SPEC = TableSpec(
    "stock",
    (
        Field("sku", width=3),
        Field("units", INTEGER),
        Field("unit.cost($)", NUMBER, alias="cost"),
    ),
)


def test_casts_valid_rows_and_rejects_invalid_rows_unchanged(spark, warehouse):
    raw_rows = [
        (1, "😀😀😀", "007", "1e2"),
        (2, None, None, None),
        (3, "four", "2.5", "3"),
        (4, "", "", "$1"),
    ]
    df = create_literal_df(
        spark, raw_rows, "n int, sku string, units string, `unit.cost($)` string"
    )
    accepted_df, rejected_df = validate_rows(df, STOCK_SPEC)
    assert_rows_equal(accepted_df, [(1, "😀😀😀", 7, 100.0), (2, None, None, None)])
    assert_rows_equal(
        rejected_df,
        [
            (*raw_rows[2], "sku:width,units:type"),
            (*raw_rows[3], "units:type,unit.cost($):type"),
        ],
    )

    warehouse.publish(stage_rows(warehouse, "stock", df, STOCK_SPEC))
    for name, expected_df in (("stock", accepted_df), ("stock_rejects", rejected_df)):
        assert warehouse.read(name).dtypes == expected_df.dtypes
        assert_rows_equal(warehouse.read(name), expected_df)


def test_rejects_null_in_required_column(spark):
    df = create_literal_df(spark, [("a", None), ("b", "1")], "sku string, units string")
    _, rejected_df = conform_schema(df, STOCK_SPEC.requiring(["units"]))
    assert_rows_equal(rejected_df.select("sku", "reasons"), [("a", "units:missing")])


def test_matches_columns_by_name_or_alias_and_fills_missing_with_null(spark):
    accepted_df, _ = conform_schema(
        create_literal_df(spark, [("2", "a")], "Cost string, SKU string"), STOCK_SPEC
    )
    assert accepted_df.dtypes == [
        ("sku", "string"),
        ("units", "bigint"),
        ("unit.cost($)", "double"),
    ]
    assert_rows_equal(accepted_df, [("a", None, 2.0)])


def test_rejects_fractional_values_instead_of_truncating(spark):
    accepted_df, rejected_df = conform_schema(
        create_literal_df(spark, [(2.0,), (2.5,), (1e30,)], "units double"), STOCK_SPEC
    )
    assert_rows_equal(accepted_df.select("units"), [(2,)])
    assert_rows_equal(
        rejected_df.select("units", "reasons"),
        [(2.5, "units:type"), (1e30, "units:type")],
    )


def test_raises_on_undeclared_or_colliding_columns(spark):
    with pytest.raises(ValueError, match="colour"):
        conform_schema(
            create_literal_df(spark, [], "sku string, colour string"), STOCK_SPEC
        )
    with pytest.raises(ValueError, match="collide"):
        normalize_names(spark.range(1).selectExpr("id AS ID", "id"))


# Synthetic exports: a matching header, a reordered header with a missing column, and an undeclared column.
EXPORTS = {
    "stock/b1/declared.csv": "SKU,Units,Unit.Cost($)\na,1,2\nb,x,2\nc,1\n",
    "stock/b1/reordered.csv": "units,sku\n4,d\n",
    "stock/b2/extra.csv": "sku,colour\ne,red\n",
}
