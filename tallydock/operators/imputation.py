"""Impute prices and categories for new records from previously loaded sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from tallydock.functions.values import INTEGER, normalize_text
from tallydock.operators.scaling import LookupTable, max_row_per_key
from tallydock.tables import PRODUCT_HIERARCHY
from tallydock.workspace import materialize

PRICE_FACTORS = (*PRODUCT_HIERARCHY, "grade", "sold_currency")
# Bin width for log prices. Binning limits the distinct values a task holds when computing medians.
PRICE_STEP = 0.02
# Grouping keys for each median polish sweep, in order. Currency comes first because it has the largest
# effect, and is swept again once the product effects are removed.
PRICE_SWEEPS = (
    ("sold_currency",),
    *(PRODUCT_HIERARCHY[:depth] for depth in range(1, len(PRODUCT_HIERARCHY) + 1)),
    ("grade",),
    ("sold_currency",),
    PRODUCT_HIERARCHY,
)

# Smoothing pseudocount: a feature's reliability is matching sales / (total sales + FEATURE_SMOOTHING).
FEATURE_SMOOTHING = 2


def estimate_prices(sales: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``stated_price`` and ``estimated_price``, in the record's currency, to raw ``records``.

    A price is modelled as a product of factors for the currency, the grade and each level of the
    product hierarchy, so an unseen product falls back to its nearest known parent level. Sales are
    first aggregated into a histogram of log prices per factor combination. Each effect is then the
    median residual in its group (median polish), which is robust to outliers such as mistyped prices.
    """
    factors = {
        f"_{name}": coalesce(normalize_text(name), lit("")) for name in PRICE_FACTORS
    }
    residuals = materialize(
        sales.filter("price_sold_per_device > 0")
        .groupBy(
            *PRICE_FACTORS,
            expr(f"rint(ln(price_sold_per_device) / {PRICE_STEP}D) AS _steps"),
        )
        .agg(count("*").alias("_sales"))
        .withColumns(factors)
        .drop(*PRICE_FACTORS)
    )
    median = expr("rint(percentile(_steps, 0.5, _sales)) AS _effect")
    overall_median = residuals.agg(median).collect()[0][0] or 0.0
    residuals = residuals.withColumn("_steps", col("_steps") - overall_median)
    estimates = records.withColumns({**factors, "_steps": lit(overall_median)})
    for sweep in PRICE_SWEEPS:
        keys = [f"_{name}" for name in sweep]
        effects = LookupTable(residuals.groupBy(keys).agg(median), keys)
        residuals = (
            effects.attach(residuals)
            .withColumn("_steps", expr("_steps - _effect"))
            .drop("_effect")
        )
        estimates = (
            effects.attach(estimates)
            .withColumn("_steps", expr("_steps + nvl(_effect, 0)"))
            .drop("_effect")
        )
    stated_price = INTEGER.read("price_sold_per_device")
    return estimates.select(
        *records.columns,
        when(stated_price > 0, stated_price).alias("stated_price"),
        exp(col("_steps") * PRICE_STEP).alias("estimated_price"),
    )


def fill_categories(sales: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``stated_category``, ``predicted_category`` and ``filled_category`` to raw ``records``.

    The classifier is a decision list: each unigram and bigram feature predicts its most frequent
    category, and a description is labelled by its most reliable feature. With no known feature, it
    falls back to the most frequent category overall. Each distinct description is classified once.
    """
    examples = (
        sales.select("description", normalize_text("category").alias("label"))
        .dropna()
        .groupBy("description", "label")
        .agg(count("*").alias("sales"))
    )
    label_counts = (
        examples.withColumn("clue", explode(_ngram_features()))
        .groupBy("clue", "label")
        .agg(F.sum("sales").alias("agreeing"))
    )
    rules = max_row_per_key(
        label_counts, ["clue"], ["agreeing"], F.sum("agreeing").alias("sales")
    ).selectExpr(
        "clue",
        "label",
        f"IF(clue = '', 0, agreeing / (sales + {FEATURE_SMOOTHING})) AS reliability",
    )
    features = (
        records.select("description")
        .dropna()
        .distinct()
        .withColumn("clue", explode(_ngram_features()))
    )
    predictions = (
        LookupTable(rules, ["clue"])
        .attach(features, "inner")
        .groupBy("description")
        .agg(expr("max(struct(reliability, label)).label AS predicted_category"))
    )
    stated_category = normalize_text("category")
    return (
        LookupTable(predictions, ["description"])
        .attach(records)
        .select(
            *records.columns,
            stated_category.alias("stated_category"),
            "predicted_category",
            coalesce(stated_category, "predicted_category").alias("filled_category"),
        )
    )


def _ngram_features() -> Column:
    """Extract a description's unigrams and bigrams, plus an empty-string fallback feature.

    Numbers are used only in bigrams, since a number alone could be a model, a size or a length.
    """
    text = lower("description")
    token = r"[\p{L}\p{N}]++"
    separator = r"[^\p{L}\p{N}]++"
    unigrams = regexp_extract_all(text, lit(rf"\p{{N}}++(?!\p{{L}})|({token})"), 1)
    bigrams = regexp_extract_all(
        text, lit(f"(?=({token}{separator}{token})|){token}"), 1
    )
    return array_distinct(concat(unigrams, bigrams, array(lit(""))))
