"""Optional cleaning for raw warehouse data: string keys, string dates and total rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, when

from tallydock.functions.names import quoted
from tallydock.functions.values import DATE, ID, detect_date_format
from tallydock.operators.scaling import max_row_per_key
from tallydock.tables import BATCH_COLUMN

# The first field of a dimension export's header, which a headerless load stores as a data row.
ID_HEADER = "id"


def clean_keys(df: DataFrame, id_col: str) -> DataFrame:
    """Parse a string id into the integer ``clean_id``, record the parse ``outcome``, and drop header rows."""
    raw_id = col(quoted(id_col))
    outcome = (
        when(raw_id.isNull(), "missing")
        .when(col("clean_id").isNull(), "invalid")
        .when(raw_id.startswith("'"), "unwrapped")
        .otherwise("plain")
    )
    return (
        df.filter(~raw_id.eqNullSafe(ID_HEADER))
        .withColumn("clean_id", ID.read(quoted(id_col)))
        .withColumn("outcome", outcome)
    )


def parse_dates(df: DataFrame, text_col: str, parsed_col: str) -> DataFrame:
    """Insert the date column ``parsed_col`` directly after ``text_col``. Invalid dates become null."""
    select_exprs = [quoted(name) for name in df.columns]
    select_exprs.insert(
        df.columns.index(text_col) + 1,
        f"{DATE.read_sql(quoted(text_col))} AS {quoted(parsed_col)}",
    )
    return df.selectExpr(*select_exprs)


def summarize_date_parsing(df: DataFrame, text_col: str, parsed_col: str) -> DataFrame:
    """Return the :func:`parse_dates` result, detected format and row count for each distinct ``text_col`` value."""
    grouped = df.groupBy(
        col(quoted(text_col)).alias("date_text"),
        col(quoted(parsed_col)).alias("parsed_date"),
    )
    return grouped.agg(count("*").alias("row_count")).select(
        "date_text",
        "parsed_date",
        detect_date_format("date_text").alias("date_format"),
        "row_count",
    )


def split_total_rows(df: DataFrame, is_total: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into detail rows and total rows. Rows where ``is_total`` is null count as detail."""
    return df.filter(~is_total.eqNullSafe(True)), df.filter(is_total)


def get_latest_records(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per key from its latest batch, with the key's row count as ``deliveries``.

    Rows with a null in any key column can't be matched. They are all kept, and bypass the shuffle.
    """
    has_key = expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in key_cols))
    latest_df = max_row_per_key(
        df.filter(has_key), key_cols, [BATCH_COLUMN], count("*").alias("deliveries")
    )
    return latest_df.unionByName(
        df.filter(~has_key).selectExpr("*", "1L AS deliveries")
    )
