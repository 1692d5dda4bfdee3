"""Warehouse table schemas: column names, types and maximum text lengths."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from tallydock.functions.names import find_duplicates
from tallydock.functions.values import (
    DATE,
    FORMATS,
    ID,
    INTEGER,
    NUMBER,
    TEXT,
    ValueFormat,
)

# Holds the name of the batch directory a row was delivered in. Lexicographically greater names are newer.
BATCH_COLUMN = "partition_0"
TEXT_WIDTH = 256


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``width`` is the maximum text length in code points. ``alias`` is the column name to use in
    catalogs that don't allow punctuation or reserved words.
    """

    name: str
    format: ValueFormat = TEXT
    width: int = TEXT_WIDTH
    alias: str | None = None
    required: bool = False

    @classmethod
    def from_dict(cls, column: Mapping) -> Field:
        """Build a field from a mapping of its attributes, with ``format`` given by name."""
        format_name = column.get("format", TEXT.name)
        if format_name not in FORMATS:
            raise ValueError(
                f"Column {column['name']!r} has the format {format_name!r}; choose among {list(FORMATS)}"
            )
        return cls(
            **{**column, "name": column["name"].lower(), "format": FORMATS[format_name]}
        )

    def as_dict(self) -> dict:
        return {**vars(self), "format": self.format.name}


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    If ``headed`` is false, files are read by position and the first record is treated as data. A cleaned
    load treats records whose first field is ``total_label`` as total rows and stores them separately.
    """

    name: str
    fields: tuple[Field, ...]
    headed: bool = True
    total_label: str | None = None

    def __post_init__(self):
        if duplicates := find_duplicates(self.column_names):
            raise ValueError(f"{self.name} declares the columns {duplicates} twice")

    @classmethod
    def from_dict(cls, table: Mapping) -> TableSpec:
        """Build a table spec from a mapping of its attributes, such as an entry in a JSON schema file."""
        return cls(**{**table, "fields": tuple(map(Field.from_dict, table["fields"]))})

    def as_dict(self) -> dict:
        return {**vars(self), "fields": [field.as_dict() for field in self.fields]}

    @property
    def column_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def plain_names(self) -> list[str]:
        return [field.alias or field.name for field in self.fields]

    @property
    def plain_schema(self) -> str:
        """The schema as a DDL string, using column aliases where defined."""
        return ", ".join(
            f"{field.alias or field.name} {field.format.sql_type}"
            for field in self.fields
        )

    def with_batch(self) -> TableSpec:
        """Return a copy with the batch column appended, matching the schema stored in the warehouse."""
        return replace(self, fields=(*self.fields, Field(BATCH_COLUMN)))

    def with_formats(self, formats: Mapping[str, ValueFormat]) -> TableSpec:
        fields = (replace(f, format=formats.get(f.name, f.format)) for f in self.fields)
        return replace(self, fields=tuple(fields))

    def requiring(self, names: Sequence[str]) -> TableSpec:
        return replace(
            self,
            fields=tuple(
                replace(f, required=f.required or f.name in names) for f in self.fields
            ),
        )

    def with_header(self, names: Sequence[str]) -> TableSpec:
        fields = (
            replace(f, name=name) for f, name in zip(self.fields, names, strict=True)
        )
        return replace(self, fields=tuple(fields), headed=True)


def positional_table(name: str, num_columns: int) -> TableSpec:
    """Build a spec with text columns ``col0``, ``col1`` and so on, for a table with no recognized header."""
    return TableSpec(
        name,
        tuple(Field(f"col{position}") for position in range(num_columns)),
        headed=False,
    )


# The schema of the monthly database billing export, and the label of its grand total row.
COSTS = TableSpec(
    "costs",
    (
        Field("instance type", alias="instance_type"),
        Field("db.r5.4xlarge($)", NUMBER, alias="db_r5_4xlarge"),
        Field("db.r6g.xlarge($)", NUMBER, alias="db_r6g_xlarge"),
        Field("db.r6g.4xlarge($)", NUMBER, alias="db_r6g_4xlarge"),
        Field("db.r6g.large($)", NUMBER, alias="db_r6g_large"),
        Field("db.r5.xlarge($)", NUMBER, alias="db_r5_xlarge"),
        Field("no instance type($)", NUMBER, alias="no_instance_type"),
        Field("db.r5.large($)", NUMBER, alias="db_r5_large"),
        Field("db.t3.medium($)", NUMBER, alias="db_t3_medium"),
        Field("db.t4g.medium($)", NUMBER, alias="db_t4g_medium"),
        Field("db.t2.medium($)", NUMBER, alias="db_t2_medium"),
        Field("total costs($)", NUMBER, alias="total_costs"),
    ),
)
COST_TOTAL_LABEL = "Instance type total"
COST_LABEL, *INSTANCE_COSTS, COST_TOTAL = COSTS.fields

COUNTRIES = positional_table("country_table", 4)
CUSTOMERS = positional_table("customer_table", 2)

# The currency pairs of the exchange rate table, in column order. gbpusd is the price of one GBP in USD.
CURRENCY_PAIRS = tuple("""
    gbpusd eurusd audusd eurgbp euraud gbpaud
    jpyusd jpyaud jpyeur jpygbp
    krwusd krwaud krweur krwgbp krwjpy
    hkdusd hkdaud hkdeur hkdgbp hkdjpy hkdkrw
    twdusd twdaud twdeur twdgbp twdjpy twdkrw twdhkd
    """.split())
RATES = TableSpec(
    "fx_table",
    (
        Field("date", alias="rate_date"),
        *(Field(pair, NUMBER) for pair in CURRENCY_PAIRS),
    ),
)

# The schema of the sales export: one row per order line.
SALES = TableSpec(
    "salesdata",
    (
        Field("category"),
        Field("subcategory"),
        Field("product_family"),
        Field("key_product"),
        Field("sku"),
        Field("description", width=512),
        Field("grade"),
        Field("country_id", INTEGER),
        Field("cost_currency"),
        Field("cost_per_device", INTEGER),
        Field("sales_date"),
        Field("sold_currency"),
        Field("price_sold_per_device", INTEGER),
        Field("status"),
        Field("customer_id", INTEGER),
        Field("quantity", INTEGER),
        Field("sales_order_id", INTEGER),
        Field("serial", INTEGER),
        Field("bin_id"),
    ),
)
SALES_COLUMNS = tuple(SALES.column_names)
SALE_KEY = ("sales_order_id", "serial")
PRODUCT_HIERARCHY = ("category", "subcategory", "product_family", "key_product")
SALES_WITH_IDS = SALES.with_formats({"country_id": ID, "customer_id": ID})

# A sales record parsed into string fields, with an ID assigned at ingestion.
RAW_RECORD_SCHEMA = ", ".join(
    [
        "record_id bigint",
        "received_at timestamp_ntz",
        *(f"{name} string" for name in (*SALES_COLUMNS, BATCH_COLUMN)),
    ]
)
# The columns that order records of the same sale, from oldest to latest.
RECORD_VERSION = ("received_at", "record_id")

# The plain load copies files as is, in this order.
DECLARED_TABLES = (COSTS, COUNTRIES, CUSTOMERS, RATES, SALES)

# The cleaned load gives the same tables descriptive column names, integer keys and parsed dates.
CLEANED_TABLES = (
    replace(COSTS.with_formats({COST_LABEL.name: DATE}), total_label=COST_TOTAL_LABEL),
    COUNTRIES.with_header(["id", "city", "country", "sales_channel"]).with_formats(
        {"id": ID}
    ),
    CUSTOMERS.with_header(["id", "customer_name"]).with_formats({"id": ID}),
    RATES.with_formats({"date": DATE}),
    SALES_WITH_IDS.with_formats({"sales_date": DATE}),
)
