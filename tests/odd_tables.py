"""A small test dataset in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed files and values.
"""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallydock.tables import (
    COSTS,
    CURRENCY_PAIRS,
    DECLARED_TABLES,
    RATES,
    SALES,
    SALES_COLUMNS,
)
from tests.support import DEFAULT_SALE, SALES_HEADER, make_sale_csv_line

BOM = "\N{BYTE ORDER MARK}"
NAN, INFINITY = float("nan"), float("inf")
MAX_LONG = 2**63 - 1
MARCH = datetime(2026, 3, 29, 23, 59, 59)
APRIL = datetime(2026, 3, 30)

EDGE_CASE_NUMBERS = [
    "",
    "007",
    "+5",
    "-0",
    " 7",
    "7\n",
    "2.5",
    "1.",
    ".5",
    "7E+14",
    "12d",
    "NaN",
    "٣",
]
EDGE_CASE_NUMBERS += ["'12'", "'12", "''12''", str(MAX_LONG + 1), "0" * 30 + "1", None]
EDGE_CASE_DATES = [
    "29/02/2024",
    "29/02/2025",
    "2025-01-02",
    "3/9/2025",
    "01/01/0001",
    "31/12/9999",
    "0000-01-01",
]
EDGE_CASE_DATES += ["1582-10-10", "2025-01-02 ", "2025-01-02\n", "02-01-2025", "", None]
EDGE_CASE_STRINGS = [
    "",
    " ",
    " pad ",
    "NULL",
    "\\N",
    '"',
    '""',
    'a "b", c',
    "back\\",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "#note",
    BOM,
]
EDGE_CASE_STRINGS += [
    "😀" * 256,
    "😀" * 257,
    "é" * 513,
    "\N{REPLACEMENT CHARACTER}",
    None,
]

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}
SCHEMAS = {
    table.name: pa.schema(
        (f.alias or f.name, _ARROW_TYPES[f.format.sql_type])
        for f in table.with_batch().fields
    )
    for table in DECLARED_TABLES
}
SCHEMAS["warehouse_sales"] = SCHEMAS[SALES.name]
SCHEMAS["source_files"] = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "file_text": pa.string(),
    }
)
SCHEMAS["sales_staging"] = pa.schema(
    {
        "record_id": pa.int64(),
        "received_at": pa.timestamp("us"),
        **dict.fromkeys(DEFAULT_SALE, pa.string()),
    }
)


def _lines(*lines: str, end: str = "\n") -> str:
    return "".join(line + end for line in lines)


def _make_source_files() -> list[tuple]:
    valid_csv = _lines(SALES_HEADER, make_sale_csv_line(), make_sale_csv_line())
    edge_case_csv = _lines(
        SALES_HEADER.upper(),
        "",
        make_sale_csv_line(
            description='"two\nlines, ""quoted""\n\n"', grade='""', bin_id="back\\"
        ),
        make_sale_csv_line(customer_id="'12'"),
        make_sale_csv_line(quantity="2.5", sales_date="31/02/2025"),
        make_sale_csv_line(sales_date="0001-01-01", description="é" * 512),
        make_sale_csv_line(description="é" * 513),
        SALES_HEADER,
        make_sale_csv_line() + ",",
        '"short\nrecord",1',
        " ",
        '""',
        "," * 18,
    )
    cost_header = ",".join(f'"{name.capitalize()}"' for name in COSTS.column_names)
    cost_csv = _lines(
        cost_header, '"Instance type total"' + ',"x"' * 11, "15/02/2025" + ",-1e2" * 11
    )
    edge_case_cost_csv = "Month,,A($)($),Total Costs($)\n2025-01-01,1,2,3\nInstance type total,1,2,3\n,1,2,3"
    rate_header = ",".join(RATES.column_names).upper()
    return [
        ("salesdata/2026-03-02/a.csv", MARCH, valid_csv),
        ("salesdata/a b+c%20é [1]/deep/er/b.v2.csv", APRIL, valid_csv),
        ("SalesData/flat.csv", MARCH, BOM + valid_csv.replace("\n", "\r\n").rstrip()),
        ("SalesData/data/flat.csv", APRIL, valid_csv.replace("\n", "\r")),
        ("salesdata.csv", APRIL, edge_case_csv),
        ("salesdata/k=v/_underscore.csv", MARCH, valid_csv),
        ("salesdata/10:30/.dot 10:30.csv", APRIL, valid_csv),
        ("salesdata/_held/x.csv", MARCH, valid_csv),
        ("salesdata/007/.old/x.csv", APRIL, valid_csv),
        ("salesdata/007/empty.csv", MARCH, ""),
        ("salesdata/007/mark only.csv", MARCH, BOM),
        ("salesdata/007/blank.csv", MARCH, "\r\n\n"),
        ("salesdata/007/late header.csv", APRIL, "\n\n" + SALES_HEADER),
        (
            "salesdata/007/headerless.csv",
            APRIL,
            _lines(make_sale_csv_line(), make_sale_csv_line()),
        ),
        ("salesdata/007/few.csv", MARCH, "Serial,sales_order_id\n1,2\n,x\n"),
        (
            "salesdata/007/more.csv",
            APRIL,
            "sales_order_id,Partition_0,a.b`c d,header\n1,x,y,\n",
        ),
        ("salesdata/007/doubled.csv", APRIL, "sales_order_id,sku,SKU\n1,2,3\n"),
        ("salesdata/007/unnamed.csv", APRIL, "sales_order_id,,\n1,2,3\n"),
        ("salesdata/007/swapped.csv", APRIL, _lines(",".join(reversed(SALES_COLUMNS)))),
        ("salesdata/007/x.CSV", MARCH, valid_csv),
        ("salesdata/007/x.csv.tmp", MARCH, valid_csv),
        (
            "Customer-Table.csv",
            MARCH,
            "id,customer_name\n'12',\"O'Neil, Sons\"\n13\n14,a,b\n,\n'15,x\n",
        ),
        ("costs/acct 1/r.csv", MARCH, BOM + cost_csv),
        ("costs/acct 2/r.csv", APRIL, edge_case_cost_csv),
        (
            "FX_Table/w1/r.csv",
            MARCH,
            _lines(rate_header, "06/06/2022" + ",1.5" * 28, ",N/A" + ",0" * 27, "x,1"),
        ),
        ("Ties.csv", APRIL, "a,b\n1,x\n"),
        ("Ties/0/t.csv", MARCH, "c\n1\n"),
        ("widen/1/a.csv", MARCH, "n,m,o,${system:java.home}\n1,,9007199254740993,1\n"),
        ("widen/2/a.csv", APRIL, "N,m,o,${system:java.home}\n1.5,3,-1,1\n"),
        ("words.csv.csv", MARCH, "a,b\nx,y\n"),
        ("folder.csv/inner.csv", MARCH, 'a;b;"c;d",e|f\r1;2'),
        ("9 Läger😀.csv", APRIL, "fields\n1\n"),
        ("_private.csv", MARCH, "Id,ID\n1,2\n"),
        ("nothing.csv", MARCH, ""),
    ]


def _make_sales() -> list[dict]:
    overrides = [
        {},
        {},
        {"status": None},
        {"status": "Returned", "partition_0": "2025-01-13"},
    ]
    overrides += [
        dict.fromkeys(SALES_COLUMNS),
        dict.fromkeys(SALES_COLUMNS),
        {"serial": None},
        {"serial": None},
    ]
    overrides += [
        {"category": text, "description": text, "sku": text, "serial": n}
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    overrides += [
        {"sales_date": day, "serial": 100 + n, "partition_0": "data"}
        for n, day in enumerate(EDGE_CASE_DATES)
    ]
    overrides += [
        {"sold_currency": code, "partition_0": "A b/c=%41"}
        for code in (" eur ", "usd", "XTS", "", None)
    ]
    overrides += [
        {"customer_id": key, "country_id": key, "partition_0": "007"}
        for key in (13, 14, 99, -1, None)
    ]
    overrides += [
        {
            "price_sold_per_device": MAX_LONG,
            "quantity": -3,
            "sku": " alp-10001 ",
            "serial": MAX_LONG,
        }
    ]
    overrides += [
        {"category": None, "subcategory": "x", "partition_0": "swap"},
        {"partition_0": ""},
    ]
    return [{**DEFAULT_SALE, **override} for override in overrides]


def _make_warehouse_sales() -> list[dict]:
    unchanged_rows = [
        row for row in _make_sales()[1:] if row["partition_0"] not in ("swap", "007")
    ]
    overrides = [
        {"category": "x", "subcategory": None, "partition_0": "swap"},
        {"partition_0": "withdrawn"},
    ]
    overrides += [{"status": "Returned", "partition_0": "2025-01-13"}]
    return unchanged_rows + [{**DEFAULT_SALE, **override} for override in overrides]


def _make_sales_staging() -> list[dict]:
    later_batch = {"partition_0": "2026-02-02"}
    overrides = [
        {},
        later_batch,
        {**later_batch, "status": None, "received_at": datetime(2025, 1, 1)},
        dict.fromkeys(SALES_COLUMNS),
    ]
    overrides += [
        {"serial": text, "grade": None, "bin_id": "B"} for text in EDGE_CASE_NUMBERS
    ]
    overrides += [
        {**later_batch, "serial": text, "bin_id": None} for text in EDGE_CASE_NUMBERS
    ]
    overrides += [
        {**later_batch, "customer_id": text, "serial": str(200 + n)}
        for n, text in enumerate(EDGE_CASE_NUMBERS)
    ]
    overrides += [
        {"quantity": text, "serial": str(300 + n)}
        for n, text in enumerate(EDGE_CASE_NUMBERS)
    ]
    overrides += [
        {"description": text, "sold_currency": text, "serial": str(n)}
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    overrides += [
        {**later_batch, "sales_date": day, "price_sold_per_device": str(MAX_LONG)}
        for day in EDGE_CASE_DATES
    ]
    defaults = {
        "received_at": datetime(2026, 1, 5, 23, 59),
        **{name: str(v) for name, v in DEFAULT_SALE.items()},
    }
    return [
        {"record_id": record_id, **defaults, **override}
        for record_id, override in enumerate(overrides, start=-2)
    ]


def _make_rates() -> list[dict]:
    chained_rates = dict.fromkeys(
        ("gbpusd", "eurgbp", "euraud", "jpyaud", "krwjpy", "hkdkrw", "twdhkd"), 2.0
    )
    rows = [
        {"rate_date": "30/12/2024", **dict.fromkeys(CURRENCY_PAIRS, 1.0)},
        {
            "rate_date": "02/01/2025",
            "gbpusd": 1.5,
            "eurusd": 1.1,
            "eurgbp": 0.9,
            "audusd": 0.7,
            "euraud": 1.6,
        },
        {
            "rate_date": "2025-01-02",
            "gbpusd": 1.25,
            "eurusd": NAN,
            "eurgbp": -1.0,
            "partition_0": "b",
        },
        {
            "rate_date": "2025-01-02",
            "gbpusd": 1.2,
            "eurusd": INFINITY,
            "audusd": 0.0,
            "partition_0": "b",
        },
        {"rate_date": "05/01/2025", **chained_rates},
        {"rate_date": "07/01/2025"},
        {"rate_date": "31/02/2025", "gbpusd": 9.0},
        {"rate_date": None, "gbpusd": 9.0},
    ]
    return [{"partition_0": "a", **row} for row in rows]


def _costs() -> list[dict]:
    rows = [
        ("a", "2025-01-01", 1.5, NAN, 1.5),
        ("a", "2025-01-01", 1.5, NAN, 1.5),
        ("a", "15/01/2025", 2.0, None, INFINITY),
        ("a", "2025-03-01", 4.0, -4.0, 0.004),
        ("a", None, 1.0, 1.0, 3.0),
        ("a", "Instance type total", 10.0, -INFINITY, 6.0),
        ("a", "Instance type total", 9.0, None, None),
        ("b", "instance type total", 1.0, 1.0, None),
        ("b", "2025-04-01", 0.0, 2.0, 2.0),
        ("b", "0001-01-01", 1.0, None, 1e308),
        ("b", "9999-12-31", 1.0, None, -1e308),
        ("b", "2025-05-01", None, None, 1e308),
        ("c", "Instance type total", None, 1.0, 1.0),
    ]
    columns = (
        "partition_0",
        "instance_type",
        "db_r5_large",
        "db_t2_medium",
        "total_costs",
    )
    return [dict(zip(columns, row, strict=True)) for row in rows]


SIMILAR_NAMES = ["", " ", "a", "b", "aa", "😀", "a😀", "bollt", "blot", "bölt"]
CUSTOMER_ROWS = [
    ("id", "customer_name", "q1"),
    ("12", "Acme  Ltd", "q1"),
    ("012", None, "q2"),
    ("'12'", "Acme  Ltd", "q3"),
    ("+12", None, "q3"),
    ("'13'", " ACME LTD ", "q1"),
    ("'13'", "Bolt", "q2"),
    ("14", "bolt", "q1"),
    ("14", "bolt", "q1"),
    ("-1", None, "q1"),
    ("-1", None, "q2"),
    *((str(20 + n), name, "q1") for n, name in enumerate(SIMILAR_NAMES)),
    *((text, "Odd id", "q1") for text in EDGE_CASE_NUMBERS),
]

COUNTRY_ROWS = [
    ("id", "city", "country", "sales_channel", "q1"),
    ("7", "Cork", "IE", "B2B", "q1"),
    ("'7'", None, "NA", "B2C", "q2"),
    ("007", None, "NA", None, "q2"),
    ("'13'", None, "NA", "B2C", "q1"),
    ("14", None, None, None, "q1"),
    ("15", None, None, None, "q1"),
    (None, "Nowhere", "XX", "B2B", "q1"),
]


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write one Parquet file per table. Rows are tuples or dicts; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        input_rows = tables.get(name, [])
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in input_rows
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list]:
    return {
        "source_files": _make_source_files(),
        "salesdata": _make_sales(),
        "warehouse_sales": _make_warehouse_sales(),
        "sales_staging": _make_sales_staging(),
        "customer_table": CUSTOMER_ROWS,
        "country_table": COUNTRY_ROWS,
        "fx_table": _make_rates(),
        "costs": _costs(),
    }
