"""Tests for replaying rejected sales, using synthetic malformed values."""

from functools import partial

import pytest

from tallydock.plans import load, replay
from tallydock.tables import SALES
from tests.support import (
    make_archive,
    assert_rows_equal,
    make_raw_sales_df,
    make_sales_csv,
)
from tests.test_streaming import crash_and_restart

REPAIRABLE_VALUES = {
    " 12 ": 12,
    "'12'": 12,
    "1,200.00": 1200,
    "-1,234,567": -1234567,
    "007.0": 7,
}
UNREPAIRABLE_VALUES = [
    "2.5",
    "1e3",
    "$120",
    "N/A",
    "12,34",
    "1200.",
    "'1,200'",
    "9,223,372,036,854,775,808",
    "\t1",
]


def test_replay_routes_each_record_exactly_once_across_crash_and_rerun(
    spark, warehouse
):
    row_overrides = [
        {"quantity": text} for text in ["3", *REPAIRABLE_VALUES, *UNREPAIRABLE_VALUES]
    ] + [{"quantity": " 1", "grade": "x" * 257}]
    warehouse.publish(
        load.stage_rows(
            warehouse, SALES.name, make_raw_sales_df(spark, *row_overrides), SALES
        )
    )
    diagnosed_df = replay.with_diagnosis(
        warehouse.read("salesdata_rejects"), SALES
    ).filter("quantity = ' 1'")
    assert_rows_equal(
        diagnosed_df.select("mended_columns", "failing_columns"),
        [(["quantity"], ["grade"])],
    )

    crash_and_restart(partial(replay.replay_rejects, table=SALES), warehouse)
    replay.replay_rejects(warehouse, SALES)
    assert_rows_equal(
        warehouse.read(SALES.name).select("record_id", "quantity"),
        enumerate([3, *REPAIRABLE_VALUES.values()], start=1),
    )
    assert_rows_equal(
        warehouse.read("salesdata_replayed").select("quantity"), zip(REPAIRABLE_VALUES)
    )
    assert_rows_equal(
        warehouse.read("salesdata_rejects").select("quantity"),
        zip([*UNREPAIRABLE_VALUES, " 1"]),
    )


def test_replay_raises_on_file_load_rejects(spark, warehouse):
    load.load_files(
        make_archive(spark, {"salesdata/a.csv": make_sales_csv({"quantity": " 1"})}),
        warehouse,
        [SALES],
    )
    with pytest.raises(ValueError, match="lacks the columns"):
        replay.replay_rejects(warehouse, SALES)
