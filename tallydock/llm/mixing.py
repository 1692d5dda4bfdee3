"""Mix sources according to target weights, with a cap on the number of epochs per source.

The budget is allocated by weight. A source whose allocation exceeds its maximum epochs is capped, and the
excess is redistributed to the others by weight until all fit (capped water-filling). Every document is then
included once per full epoch, and the fractional epoch is sampled in a seeded order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from tallydock.llm.frames import materialize, text_or_empty
from tallydock.operators.scaling import LookupTable, with_global_row_number

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SAMPLE_KEY_BITS = 63


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_global_row_number(
            sources.withColumn("order", _source_key()), "order", "position"
        )
        weight = lit(list(map(float, weights)))[
            ((col("position") - 1) % len(weights)).cast("int")
        ]
        return numbered.withColumn("weight", weight).drop("order", "position")

    return add_weights


@dataclass(frozen=True)
class MixPlan:
    """The result of :func:`plan_mix`: document sizes and epochs per source.

    ``parts_repeats`` is true if a fractional epoch's cutoff splits a group of rows with the same id and text.
    """

    sizes: DataFrame
    sources: LookupTable
    seed: int
    parts_repeats: bool

    def report(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``copies``."""
        with_copies = self._with_copies(self.sizes)
        return with_copies.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of the planned ``docs`` unchanged, repeated by its number of copies."""
        keyed = docs.select(
            struct("*").alias("row"),
            _source_key().alias("key"),
            _sample_key(self.seed).alias("draw"),
        )
        repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
        return self._with_copies(keyed).select("row", repeats).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        """Add the ``copies`` column. Ties at an epoch cutoff are broken by a range-partitioned row number."""
        with_copies = self.sources.attach(df, "inner").withColumn(
            "copies", expr("whole + IF(draw <= last_draw, 1, 0)")
        )
        if not self.parts_repeats:
            return with_copies
        is_tied = expr("draw <=> parted_draw")
        row_hash = xxhash64(to_json(struct(*df.columns)))
        order = struct(
            "key",
            row_hash.alias("values"),
            monotonically_increasing_id().alias("serial"),
        )
        numbered = with_global_row_number(
            materialize(with_copies.filter(is_tied).withColumn("order", order)),
            "order",
            "position",
        )
        first_positions = LookupTable(
            numbered.groupBy("key").agg(F.min("position").alias("first_position")),
            ["key"],
        )
        copies = expr("whole + IF(position - first_position < parted_rows, 1, 0)")
        tied_rows = first_positions.attach(numbered, "inner").withColumn(
            "copies", copies
        )
        return with_copies.filter(~is_tied).unionByName(
            tied_rows.select(with_copies.columns)
        )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the word count of ``docs``, capping each source at ``max_epochs``.

    Documents are never split, so a source misses its target by at most half a document. The result is
    deterministic regardless of input partitioning. If the caps make the budget unreachable, every source
    with a positive weight is at its cap. Null is treated as a regular source, and null text counts as zero
    words. Rows with the same id and text count as separate documents.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("budget and max_epochs can't be negative")
    sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            _source_key().alias("key"),
            _sample_key(seed).alias("draw"),
            regexp_count(text_or_empty(), lit(_WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
    )
    source_totals = sizes.groupBy("source", "key").agg(
        F.sum("size").alias("source_size"), count("*").alias("docs")
    )
    weighted = materialize(
        weighting(source_totals).withColumn("weight", greatest("weight", lit(0.0)))
    )
    total_words, max_source_docs = weighted.agg(
        F.sum("source_size"), F.max("docs")
    ).first()

    cap = col("source_size") * float(max_epochs)
    allocation = col("weight") * _solve_words_per_weight(
        weighted, cap, budget * (total_words or 0)
    )
    epochs = when(
        (allocation >= cap) & (col("weight") > 0), float(max_epochs)
    ).otherwise(coalesce(try_divide(allocation, "source_size"), lit(0.0)))
    sources = weighted.select(
        "key",
        "source_size",
        least(allocation, cap).alias("target"),
        floor(epochs).alias("whole"),
    )
    cutoffs = _find_epoch_cutoffs(sizes, sources, max_source_docs or 1)
    source_plan = LookupTable(sources.join(cutoffs, "key", "left"), ["key"])
    return MixPlan(
        sizes,
        source_plan,
        seed,
        not source_plan.rows.filter("parted_draw IS NOT NULL").isEmpty(),
    )


def _source_key() -> Column:
    """Return a non-null join key that preserves the sort order of ``source``, with nulls last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))


def _sample_key(seed: int) -> Column:
    """Return a seeded hash that determines a document's sampling order within its source."""
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", text_or_empty()), 1)


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Solve for the words per unit of weight allocated to uncapped sources, which rises as more are capped."""
    rate = 0.0
    while True:
        is_capped = col("weight") * rate >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_rate = (
            (budget - (capped_words or 0.0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def _find_epoch_cutoffs(
    sizes: DataFrame, sources: DataFrame, max_source_docs: int
) -> DataFrame:
    """Find ``last_draw``, the last sample key included in each source's fractional epoch.

    If the cutoff splits rows that share a sample key, that key is ``parted_draw``, and ``parted_rows`` of
    those rows are also included.

    The key range is divided into about as many slices as there are documents per slice. Running totals over
    the slices identify the one containing the cutoff, so only that slice's documents need sorting.
    """
    shift = _SAMPLE_KEY_BITS - max_source_docs.bit_length() // 2
    sliced = sizes.withColumn("slice", shiftright("draw", shift))

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum("words").over(Window.partitionBy("key").orderBy(order_col)) - col(
            "words"
        )

    slice_totals = sliced.groupBy("key", "slice").agg(F.sum("size").alias("words"))
    cutoff_slices = (
        slice_totals.withColumn("before", sum_preceding_words("slice"))
        .join(sources, "key")
        .selectExpr(
            "key", "slice", "words", "target - whole * source_size - before AS wanted"
        )
        .filter("wanted > 0 AND wanted <= words")
        .drop("words")
    )
    candidates = sliced.join(materialize(cutoff_slices), ["key", "slice"])
    candidates = candidates.groupBy("key", "wanted", "draw").agg(
        F.sum("size").alias("words"), count("*").alias("docs")
    )
    sample_count_expr = "IF(words = 0, IF(room >= 0, docs, 0), floor(room * docs / words + 0.5)) AS fitting"
    sample_counts = candidates.withColumn(
        "room", col("wanted") - sum_preceding_words("draw")
    ).selectExpr("*", sample_count_expr)
    return sample_counts.groupBy("key").agg(
        expr(
            "coalesce(max(IF(fitting >= docs, draw, NULL)), min(draw) - 1) AS last_draw"
        ),
        expr("max(draw) FILTER (WHERE fitting BETWEEN 1 AND docs - 1) AS parted_draw"),
        expr(
            "max(fitting) FILTER (WHERE fitting BETWEEN 1 AND docs - 1) AS parted_rows"
        ),
    )
