"""Build exchange rate lookups for any day and currency pair from a wide table of sparse quotes.

Window partitions and groups here hold at most one row per calendar day, or per currency pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    explode,
    expr,
    flatten,
    lead,
    lit,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from tallydock.functions.values import DATE, normalize_currency_code, finite_or_null
from tallydock.operators.scaling import LookupTable
from tallydock.tables import BATCH_COLUMN, CURRENCY_PAIRS

CURRENCIES = sorted({code for pair in CURRENCY_PAIRS for code in (pair[:3], pair[3:])})
CROSS_PAIRS = [pair for pair in CURRENCY_PAIRS if not pair.endswith("usd")]

# A cross rate is suspect if it deviates from the USD-implied rate by more than this fraction.
CROSS_RATE_TOLERANCE = 0.01


def _unpivot_rates(rates: DataFrame) -> DataFrame:
    dated_df = rates.withColumn("rate_day", DATE.read("rate_date")).filter(
        "rate_day IS NOT NULL"
    )
    return dated_df.unpivot(
        ["rate_day", BATCH_COLUMN], list(CURRENCY_PAIRS), "pair", "rate"
    )


def daily_quotes(rates: DataFrame) -> DataFrame:
    """Return the latest valid ``rate`` for each parsed date and pair, or null if there is none."""
    valid_quote = when(finite_or_null("rate") > 0, struct(BATCH_COLUMN, "rate"))
    return (
        _unpivot_rates(rates)
        .groupBy("rate_day", "pair")
        .agg(F.max(valid_quote)["rate"].alias("rate"))
    )


def _last_day(rates: DataFrame) -> Column:
    max_date = rates.agg(F.max(DATE.read("rate_date")).cast("string")).first()[0]
    return lit(max_date).cast("date")


def _forward_fill(quotes: DataFrame, end_date: Column) -> DataFrame:
    """Forward-fill each quote daily until the pair's next quote, or through ``end_date``."""
    valid_df = quotes.filter("rate IS NOT NULL").withColumnRenamed(
        "rate_day", "quote_day"
    )
    next_quote_day = lead("quote_day").over(
        Window.partitionBy("pair").orderBy("quote_day")
    )
    intervals_df = valid_df.withColumn(
        "valid_to", coalesce(date_sub(next_quote_day, 1), end_date)
    )
    daily_df = intervals_df.selectExpr(
        "*", "explode(sequence(0, datediff(valid_to, quote_day))) AS age"
    )
    return daily_df.selectExpr(
        "date_add(quote_day, age) AS rate_day",
        "upper(left(pair, 3)) AS from_currency",
        "upper(right(pair, 3)) AS to_currency",
        "rate",
        "quote_day",
    )


def daily_rates(rates: DataFrame) -> DataFrame:
    """Return forward-filled daily rates for every pair and its inverse over the table's date range."""
    return _forward_fill(daily_quotes(rates), _last_day(rates)).selectExpr(
        "rate_day",
        "stack(2, from_currency, to_currency, rate, to_currency, from_currency, 1 / rate)"
        " AS (from_currency, to_currency, rate)",
        "quote_day",
    )


class UsdRates:
    """As-of lookup of each currency's USD exchange rate.

    Each row is joined to a sorted array of its currency's quotes, which is binary searched by date, so
    the lookup size depends on the number of quotes rather than their date range.
    """

    def __init__(self, rates: DataFrame):
        usd_quotes = daily_quotes(rates).filter(
            "endswith(pair, 'usd') AND rate IS NOT NULL"
        )
        sorted_quotes = sort_array(collect_list(struct("rate_day", "rate")))
        quotes_by_currency = usd_quotes.groupBy(
            expr("upper(left(pair, 3)) AS _currency")
        ).agg(
            sorted_quotes["rate_day"].alias("_days"),
            sorted_quotes["rate"].alias("_rates"),
        )
        self._lookup = LookupTable(quotes_by_currency, ["_currency"])
        self._most_quotes = self._lookup.rows.selectExpr(
            "coalesce(max(size(_days)), 0)"
        ).collect()[0][0]

    def convert(
        self,
        df: DataFrame,
        amount: Column,
        currency_col: str,
        date_col: str,
        output_col: str,
    ) -> DataFrame:
        """Add ``amount`` in USD as ``output_col``; null if the currency has no quote on or before the row's date."""
        joined_df = self._lookup.attach(
            df.withColumns(
                {"_currency": normalize_currency_code(currency_col), "_at": lit(-1)}
            )
        )
        for bit in reversed(range(self._most_quotes.bit_length())):
            next_idx = f"_at + {1 << bit}"
            joined_df = joined_df.withColumn(
                "_at",
                expr(f"IF(get(_days, {next_idx}) <= {date_col}, {next_idx}, _at)"),
            )
        usd_amount = amount * expr("IF(_currency = 'USD', 1D, get(_rates, _at))")
        return joined_df.withColumn(output_col, usd_amount).drop(
            "_currency", "_days", "_rates", "_at"
        )


def _quotes_by_day(rates: DataFrame) -> DataFrame:
    """Return one row per day with ``quotes``, a map of rates for each pair and its inverse."""
    bidirectional_quotes = expr(
        "IF(rate IS NULL, NULL, array(struct(pair, rate),"
        " struct(right(pair, 3) || left(pair, 3) AS pair, 1 / rate AS rate)))"
    )
    quote_map = map_from_entries(flatten(collect_list(bidirectional_quotes)))
    return daily_quotes(rates).groupBy("rate_day").agg(quote_map.alias("quotes"))


def check_cross_rates(rates: DataFrame) -> DataFrame:
    """Compare each quoted cross rate with the one implied by that day's two USD quotes."""
    pairs_df = _quotes_by_day(rates).withColumn("pair", explode(lit(CROSS_PAIRS)))
    comparison_df = pairs_df.selectExpr(
        "rate_day",
        "pair",
        "quotes[pair] AS quoted_rate",
        "quotes[left(pair, 3) || 'usd'] / quotes[right(pair, 3) || 'usd'] AS implied_rate",
    ).filter("quoted_rate IS NOT NULL AND implied_rate IS NOT NULL")
    abs_diff = F.abs(col("quoted_rate") - col("implied_rate"))
    return comparison_df.withColumn(
        "suspect", abs_diff > col("implied_rate") * CROSS_RATE_TOLERANCE
    )


def fill_missing_rates(rates: DataFrame) -> DataFrame:
    """Derive a rate for each day and pair from the shortest conversion path through that day's quotes.

    Each day's graph has only one node per currency, so the breadth-first search runs within the row.
    """
    paths_type = (
        "array<struct<hops: int, route: string, rate: double, currency: string>>"
    )
    initial_paths = (
        f"CAST(array(struct(0, left(pair, 3), 1D, left(pair, 3))) AS {paths_type})"
    )
    next_paths = """
        array_compact(transform(array_except(currencies, reached.currency), next -> array_min(transform(
            filter(reached, chain -> map_contains_key(quotes, chain.currency || next)),
            chain -> named_struct(
                'hops', chain.hops + 1,
                'route', chain.route || '>' || next,
                'rate', chain.rate * quotes[chain.currency || next],
                'currency', next)))))"""
    bfs_step = f"IF(array_contains(reached.currency, right(pair, 3)), reached, reached || {next_paths})"
    bfs_expr = f"aggregate(sequence(2, size(currencies)), {initial_paths}, (reached, hop) -> {bfs_step})"
    return (
        _quotes_by_day(rates)
        .withColumn("currencies", lit(CURRENCIES))
        .withColumn("pair", explode(lit(list(CURRENCY_PAIRS))))
        .withColumn(
            "best",
            expr(
                f"get(filter({bfs_expr}, chain -> chain.currency = right(pair, 3)), 0)"
            ),
        )
        .select("rate_day", "pair", "best.route", "best.hops", "best.rate")
    )
