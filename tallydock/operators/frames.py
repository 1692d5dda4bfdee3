"""DataFrame reshaping helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallydock.functions.names import quoted, sql_array, sql_text
from tallydock.session import create_literal_df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def stack_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, prepending a ``table_name`` column."""
    return union_all(
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    )


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Return one summary row per column, using a single scan that shuffles one row per task.

    ``build_metrics`` maps a column name to the SQL aggregates to report for it. These appear after
    ``column_no`` (1-based) and ``column_name``. An empty table still yields one row per column.
    """
    summaries = []
    for column_no, name in enumerate(columns, start=1):
        fields = {
            "column_no": str(column_no),
            "column_name": sql_text(name),
            **build_metrics(name),
        }
        summaries.append(
            f"struct({', '.join(f'{sql} AS {quoted(key)}' for key, sql in fields.items())})"
        )
    return df.selectExpr(f"array({', '.join(summaries)}) AS summaries").selectExpr(
        "inline(summaries)"
    )


def count_matching_values(
    df: DataFrame, columns: Sequence[str], conditions: Mapping[str, str]
) -> DataFrame:
    """For each string column, count the rows whose ``value`` meets each condition.

    The output has the same shape as :func:`summarize_columns`. Columns are unpivoted first, so
    code for an expensive condition is generated only once.
    """
    values_sql = (
        f"CAST(array({', '.join(map(quoted, columns))}) AS array<string>) AS texts"
    )
    # A placeholder row, excluded from the counts, ensures an empty table still yields one row per column.
    placeholder = create_literal_df(
        df.sparkSession,
        [([None] * len(columns), False)],
        "texts array<string>, counts boolean",
    )
    return (
        df.selectExpr(values_sql, "true AS counts")
        .union(placeholder)
        .selectExpr("counts", "posexplode_outer(texts) AS (position, value)")
        .filter("position IS NOT NULL")
        .groupBy("position")
        .agg(
            *(
                expr(f"count_if(counts AND {condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
        .selectExpr(
            "position + 1 AS column_no",
            f"string({sql_array(columns)}[position]) AS column_name",
            *conditions,
        )
    )
