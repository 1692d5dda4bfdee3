"""Find toxic passages as maximal-scoring segments of token log-odds, and score documents by them.

A token's score is the log-odds of it occurring in toxic rather than clean text. Its Dirichlet prior
comes from the token's stem, and the stem's from the whole sample, so unseen inflections are scored too.
Tokens without significant evidence share a slightly negative background score, which ends a passage. Each
segment gets a p-value from an extreme-value distribution fitted to clean text, correcting for document length.
The segments' surprisals (negative log p-values) are summed and calibrated to a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    broadcast,
    col,
    count_if,
    desc,
    left,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from tallydock.llm.frames import (
    rows_to_columns,
    map_batches,
    map_stream,
    iter_rows,
    materialize,
    select_texts,
)
from tallydock.llm.segments import GumbelDistribution, find_maximal_segments

THRESHOLD = 0.7
PASSAGE_P_VALUE = 0.05
FOLDS = 4

STEM_LENGTH = 5
PRIOR_STRENGTH = 2.0
# Minimum log-odds and likelihood-ratio statistic for a token or stem to count as toxic.
MIN_LOG_ODDS = 2.0
MIN_SIGNIFICANCE = 18.0

_TOKEN_PATTERN = re.compile(r"[^\W_]+")
_PREDICTION_SCHEMA = "score double, passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"


@dataclass(frozen=True)
class Lexicon:
    """Log-odds scores for lowercase tokens and stems, with a background score for all other tokens."""

    tokens: dict[str, float]
    stems: dict[str, float]
    background: float


class _Scanner(dict):
    """Finds maximal segments using a lexicon, caching the score of each raw token."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon

    def __missing__(self, raw_token: str) -> float:
        token, lexicon = raw_token.lower(), self._lexicon
        self[raw_token] = lexicon.tokens.get(token) or lexicon.stems.get(
            token[:STEM_LENGTH], lexicon.background
        )
        return self[raw_token]

    def segments(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Return the token count and maximal segments of ``text``."""
        if len(self) > 1 << 18:
            self.clear()
        tokens = _TOKEN_PATTERN.findall(text)
        return len(tokens), find_maximal_segments(
            np.fromiter(map(self.__getitem__, tokens), float, len(tokens))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: a document's toxicity log-odds are ``intercept`` plus ``slope`` times its total surprisal."""

    lexicon: Lexicon
    law: GumbelDistribution
    intercept: float
    slope: float

    def judge(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, tuple, tuple]]:
        """Yield each batch with the toxicity score and significant passages of each row's ``text``."""
        scanner = _Scanner(self.lexicon)
        for batch in batches:
            yield batch, *rows_to_columns(
                self._judge(scanner, text or "") for text in batch["text"].to_pylist()
            )

    def _judge(self, scanner: _Scanner, text: str) -> tuple[float, list[tuple]]:
        num_tokens, segments = scanner.segments(text)
        if not segments:
            return _sigmoid(self.intercept), []
        surprisals = self.law.surprise(
            np.array([score for _, _, score in segments]), num_tokens
        )
        token_spans = [match.span() for match in _TOKEN_PATTERN.finditer(text)]
        passages = [
            (token_spans[start][0], token_spans[end - 1][1], score, p_value)
            for (start, end, score), p_value in zip(
                segments, np.exp(-surprisals).tolist(), strict=True
            )
            if p_value <= PASSAGE_P_VALUE
        ]
        return _sigmoid(self.intercept + self.slope * surprisals.sum()), passages


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 200_000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Train on at most ``max_docs`` documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    The lexicon keeps up to ``max_terms`` tokens and as many stems, ranked by significance. Calibration
    is cross-fitted: each training text is scored with an out-of-fold lexicon. Label rows with a null are
    ignored, and conflicting labels resolve to toxic. With fewer than two classes, all texts get the same score.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        bool_or(col("toxic").cast("int") == 1).alias("toxic")
    )
    sampled_labels = broadcast(doc_labels.orderBy(xxhash64("doc_id")).limit(max_docs))
    fold = pmod(xxhash64("text"), lit(FOLDS)).cast("int").alias("fold")
    sample_df = materialize(
        select_texts(docs).join(sampled_labels, "doc_id").select("text", "toxic", fold)
    )
    *fold_lexicons, lexicon = _train_lexicons(_count_tokens(sample_df), max_terms)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        scanners = list(map(_Scanner, fold_lexicons))
        for batch in batches:
            rows = [
                (toxic, *scanners[fold].segments(text))
                for text, toxic, fold in iter_rows([batch])
            ]
            yield rows_to_columns(
                (toxic, num_tokens, [score for *_, score in segments])
                for toxic, num_tokens, segments in rows
            )

    scores_df = materialize(
        map_stream(
            sample_df, scan_batches, "toxic boolean, tokens long, scores array<double>"
        )
    )
    stat_exprs = [
        "size(scores)",
        "aggregate(scores, 0D, (total, score) -> total + score)",
        "tokens",
    ]
    clean_stats = (
        scores_df.filter("NOT toxic")
        .selectExpr(*(f"coalesce(sum({expr}), 0)" for expr in stat_exprs))
        .first()
    )
    distribution = GumbelDistribution.fit(
        clean_stats[0], round(clean_stats[1], 6), clean_stats[2], MIN_LOG_ODDS
    )

    def compute_surprisals(batch: pa.RecordBatch) -> list:
        return rows_to_columns(
            (
                (
                    round(distribution.surprise(np.array(scores), num_tokens).sum(), 1)
                    if scores
                    else 0.0
                ),
                toxic,
            )
            for toxic, num_tokens, scores in iter_rows([batch])
        )

    outcomes = (
        map_batches(scores_df, compute_surprisals, "surprise double, toxic boolean")
        .groupBy("surprise", "toxic")
        .count()
    )
    return ToxicityModel(
        lexicon,
        distribution,
        *_fit_logistic(np.array(sorted(outcomes.collect()), float).reshape(-1, 3)),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability (``score``) and significant ``passages``.

    Each passage has ``start`` and exclusive ``end`` code point offsets, ``log_odds`` and ``p_value``. Scores
    depend only on the text. Null and empty texts score the same as any text with no toxic tokens.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            [batch["doc_id"], scores, passages]
            for batch, scores, passages in model.judge(batches)
        )

    return map_stream(
        select_texts(docs), score_batches, f"doc_id long, {_PREDICTION_SCHEMA}"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            batch.filter(np.array(scores) < threshold).columns
            for batch, scores, _ in model.judge(batches)
        )

    renamed_df = docs.toDF(
        *(
            "text" if name.lower() == "text" else f"other_{i}"
            for i, name in enumerate(docs.columns)
        )
    )
    return map_stream(renamed_df, filter_batches, renamed_df.schema.toDDL()).toDF(
        *docs.columns
    )


def _count_tokens(sample_df: DataFrame) -> DataFrame:
    """Return ``toxic`` and ``clean`` counts per ``token``: one per held-out fold, then one for the full sample.

    In toxic text a token counts once per distinct pair of neighbouring tokens, so duplicates of a
    toxic document don't inflate the scores of all its words.
    """

    def count_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            clean_counts = defaultdict(Counter)
            toxic_contexts = defaultdict(set)
            for text, is_toxic, fold in iter_rows([batch]):
                tokens = list(map(str.lower, _TOKEN_PATTERN.findall(text)))
                if is_toxic:
                    contexts = map(
                        " ".join, zip(["", *tokens], [*tokens[1:], ""], strict=False)
                    )
                    toxic_contexts[fold].update(zip(tokens, contexts, strict=False))
                else:
                    clean_counts[fold].update(tokens)
            for fold, counts in clean_counts.items():
                yield [
                    list(counts),
                    [None] * len(counts),
                    [fold] * len(counts),
                    list(counts.values()),
                ]
            for fold, pairs in toxic_contexts.items():
                yield rows_to_columns(
                    (token, context, fold, 0) for token, context in pairs
                )

    occurrences_df = map_stream(
        sample_df,
        count_occurrences,
        "token string, context string, fold int, clean long",
    )
    is_toxic = col("context").isNotNull()
    contexts_df = occurrences_df.groupBy(
        "token", when(is_toxic, F.hash("context")).alias("context")
    ).agg(
        F.expr("bit_or(shiftleft(1, fold)) AS folds"),
        *(
            F.expr(f"sum(IF(fold = {fold}, 0, clean)) AS clean_{fold}")
            for fold in range(FOLDS + 1)
        ),
    )
    toxic = (
        count_if(is_toxic & (col("folds") != 1 << fold)) for fold in range(FOLDS + 1)
    )
    clean = (F.sum(f"clean_{fold}") for fold in range(FOLDS + 1))
    return materialize(
        contexts_df.groupBy("token").agg(
            array(*toxic).alias("toxic"), array(*clean).alias("clean")
        )
    )


def _train_lexicons(counts_df: DataFrame, max_terms: int) -> list[Lexicon]:
    """Train one lexicon per held-out fold, followed by one on the full sample."""
    folds = range(FOLDS + 1)
    sums = [
        array(*(F.sum(col(label)[fold]) for fold in folds)).alias(label)
        for label in ("toxic", "clean")
    ]
    totals = [
        (toxic or 0, clean or 0)
        for toxic, clean in zip(*counts_df.agg(*sums).first(), strict=True)
    ]
    g_statistics = array(*(_g_statistic(fold, *totals[fold]) for fold in folds))

    def select_top_terms(terms_df: DataFrame, skip_threshold: Column) -> DataFrame:
        scored_df = terms_df.withColumn("significance", g_statistics).withColumn(
            "best", array_max("significance")
        )
        ranked_df = scored_df.filter(
            skip_threshold | (col("best") >= MIN_SIGNIFICANCE)
        ).orderBy(desc("best"), "token")
        return ranked_df.limit(max_terms).select(
            "token", "toxic", "clean", "significance"
        )

    stemmed_df = counts_df.withColumn("stem", left("token", lit(STEM_LENGTH)))
    stems_df = materialize(
        select_top_terms(
            stemmed_df.groupBy(col("stem").alias("token")).agg(*sums), lit(False)
        )
    )
    candidate_stems = broadcast(stems_df.selectExpr("token AS stem", "true AS suspect"))
    token_rows = select_top_terms(
        stemmed_df.join(candidate_stems, "stem", "left"), col("suspect")
    ).collect()
    stem_rows = stems_df.collect()
    return [_lexicon(stem_rows, token_rows, fold, *totals[fold]) for fold in folds]


def _g_statistic(fold: int, total_toxic: int, total_clean: int) -> Column:
    """Return the G statistic for terms overrepresented in toxic text, and zero for all others."""
    if not (total_toxic and total_clean):
        return lit(0.0)
    share = total_toxic / (total_toxic + total_clean)
    toxic = col("toxic")[fold]
    clean = col("clean")[fold]

    def deviance(observed: Column, prob: float) -> Column:
        return when(
            observed > 0, 2 * observed * log(observed / ((toxic + clean) * prob))
        ).otherwise(0.0)

    return when(
        toxic > share * (toxic + clean),
        deviance(toxic, share) + deviance(clean, 1 - share),
    ).otherwise(0.0)


def _lexicon(
    stem_rows: list[tuple],
    token_rows: list[tuple],
    fold: int,
    total_toxic: int,
    total_clean: int,
) -> Lexicon:
    base_log_odds = math.log((total_toxic + 1) / (total_clean + 1))

    def log_odds(toxic: list[int], clean: list[int], prior: float) -> float:
        pseudocount = PRIOR_STRENGTH * _sigmoid(base_log_odds + prior)
        return (
            math.log(
                (toxic[fold] + pseudocount)
                / (clean[fold] + PRIOR_STRENGTH - pseudocount)
            )
            - base_log_odds
        )

    stem_scores = {
        stem: score
        for stem, toxic, clean, significance in stem_rows
        if significance[fold] >= MIN_SIGNIFICANCE
        and (score := log_odds(toxic, clean, 0.0)) >= MIN_LOG_ODDS
    }
    token_scores = {}
    non_toxic_tokens = []
    toxic_hits = 0
    clean_hits = 0
    for token, toxic, clean, significance in token_rows:
        prior = stem_scores.get(token[:STEM_LENGTH], 0.0)
        score = log_odds(toxic, clean, prior)
        if score >= MIN_LOG_ODDS and (prior or significance[fold] >= MIN_SIGNIFICANCE):
            # The stem's counts include the token's, so cap the score to avoid double counting.
            token_scores[token] = min(score, max(prior, log_odds(toxic, clean, 0.0)))
            toxic_hits = toxic_hits + toxic[fold]
            clean_hits = clean_hits + clean[fold]
        elif prior:
            non_toxic_tokens.append(token)
    background = min(
        math.log((total_toxic - toxic_hits + 1) / (total_clean - clean_hits + 1))
        - base_log_odds,
        -1e-3,
    )
    return Lexicon(
        token_scores | dict.fromkeys(non_toxic_tokens, background),
        stem_scores,
        background,
    )


def _sigmoid(log_odds: float | np.ndarray) -> float | np.ndarray:
    return np.exp(-np.logaddexp(0.0, -log_odds))


def _fit_logistic(outcomes: np.ndarray) -> tuple[float, float]:
    """Fit a logistic intercept and slope to (surprisal, label, count) rows, under a weak Gaussian prior."""
    surprisal, label, count = outcomes.T
    features = np.stack([np.ones_like(surprisal), surprisal], axis=1)
    penalty = np.array([0.1, 1.0])

    def loss(weights: np.ndarray) -> float:
        return (
            count @ np.logaddexp(0.0, (1 - 2 * label) * (features @ weights))
            + penalty @ weights**2 / 2
        )

    weights = np.zeros(2)
    while True:
        probs = _sigmoid(features @ weights)
        hessian = (features.T * count * probs * (1 - probs)) @ features + np.diag(
            penalty
        )
        step = np.linalg.solve(
            hessian, features.T @ (count * (label - probs)) - penalty * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights + step) < 1e-9:
            return float(weights[0]), max(float(weights[1]), 0.0)
        weights += step
