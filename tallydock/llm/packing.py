"""Pack documents into full training sequences of several lengths.

Each document is routed to the shortest tier that fits it; documents longer than the longest tier are first
split into full windows. From the longest tier down, documents are packed best-fit decreasing, and the gaps
are filled with documents from shorter tiers. At most one document per window is split, to fill the last gap.
The windows of each tier are then assigned to steps of equal size and nearly equal attention cost.

Pieces are shuffled into pools by a seeded hash, so sequences sample from the whole corpus, a long
document is distributed across many tasks, and the result doesn't depend on input partitioning.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import count, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tallydock.llm.frames import (
    rows_to_columns,
    map_batches,
    map_stream,
    iter_rows,
    materialize,
    select_texts,
)
from tallydock.llm.tokens import ID_FORMAT, TEXT_BATCH_BYTES, SharedEncoder
from tallydock.operators.scaling import LookupTable, with_global_row_number

TIERS = (128, 512, 2048)
STEP_TOKENS = 32768
POOL_DOCS = 2048
# Maximum rows per id that are kept in separate sequences. Separating more would leave many sequences nearly empty.
MAX_SEPARATED_COPIES = 16

PIECE_SCHEMA = (
    "doc_id long, copy int, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, tier int, step_id long, ids binary"
)


class Piece(NamedTuple):
    """A span of ``length`` tokens at offset ``start`` in the pool entry with index ``item``."""

    length: int
    item: int
    start: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    step_tokens: int = STEP_TOKENS,
    pool_docs: int = POOL_DOCS,
    seed: int = 0,
) -> DataFrame:
    """Tokenize ``docs``, append ``end_id`` to each, and return one row per piece of a packed sequence.

    A piece holds ``length`` token ``ids`` (32-bit little-endian) from position ``start`` of a document with
    ``doc_tokens`` tokens. It is placed at ``offset`` in ``sequence_id``, whose length is its ``tier``; only the
    last sequence in a pool of about ``pool_docs`` documents may be shorter. Sequences with the same ``step_id``
    share a tier and total ``step_tokens``, except for one partial step per pool and tier.

    Null or empty text encodes to just ``end_id``. Rows with the same ``doc_id``, including null, are all packed
    and numbered from 0 in ``copy``. They never share a sequence unless there are more than
    :data:`MAX_SEPARATED_COPIES`, in which case they are shuffled and packed like unrelated documents.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or step_tokens < tiers[-1]:
        raise ValueError("tiers must be positive and no longer than a step")
    encoder = SharedEncoder(docs.sparkSession, tokenizer_file, end_id)
    dtype, max_length = encoder.dtype, tiers[-1]

    def tokenize_and_split(batch: pa.RecordBatch) -> list:
        row_keys = iter_rows([batch.select(["doc_id", "version", "number"])])
        return rows_to_columns(
            (
                *row_key,
                start,
                len(token_ids),
                token_ids[start : start + max_length].tobytes(),
            )
            for row_key, token_ids in zip(
                row_keys, encoder.local.encode(batch["text"]), strict=True
            )
            for start in range(0, len(token_ids), max_length)
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for shard, shard_rows in groupby(iter_rows(batches), itemgetter(0)):
            sequence_ids = count(shard << 32)
            for _, rows in groupby(shard_rows, itemgetter(1)):
                while pool := list(islice(rows, 4 * pool_docs)):
                    yield rows_to_columns(
                        _pack_pool(pool, dtype, tiers, step_tokens, sequence_ids)
                    )

    num_rows, texts = _number_skewed_ids(
        select_texts(docs).withColumn("version", xxhash64("text"))
    )
    schema = (
        "doc_id long, version long, number int, start long, doc_tokens long, ids binary"
    )
    sort_key = xxhash64("doc_id", "version", "number", "start", lit(seed))
    num_shards = max(1, math.ceil(num_rows / pool_docs))
    shard = pmod(xxhash64("doc_id", "number", "start", lit(seed)), lit(num_shards))
    # Rank longer texts first so that all chunks of a text get the same row number.
    duplicate_window = Window.partitionBy("shard", "doc_id", "number", "start").orderBy(
        desc("doc_tokens"), "version"
    )
    pooled = (
        map_batches(texts, tokenize_and_split, schema, TEXT_BATCH_BYTES)
        .withColumn("shard", shard)
        .repartition("shard")
        .withColumn("pool", row_number().over(duplicate_window) - 1)
        .sortWithinPartitions("shard", "pool", sort_key)
        .selectExpr(
            "shard",
            "pool",
            "coalesce(number, pool) AS copy",
            "doc_id",
            "start",
            "doc_tokens",
            "ids",
        )
    )
    return map_stream(pooled, pack_partition, PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``tier``, ``step_id``, ``ids`` and ``lengths`` for attention masking."""
    parts = sort_array(collect_list(struct("offset", "length", "ids"))).alias("parts")
    return (
        pieces.groupBy("sequence_id", "tier", "step_id")
        .agg(parts)
        .selectExpr(
            "* EXCEPT (parts)",
            "parts.length AS lengths",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def fill_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Pack items of the given lengths into windows for the ascending ``tiers``. At most one window is partial."""
    pending = sorted(Piece(length, item, 0) for item, length in enumerate(lengths))
    windows = {size: [] for size in tiers}
    while pending:
        tier_idx = bisect_left(tiers, pending[-1].length)
        split_idx = bisect_left(pending, (tiers[tier_idx - 1] + 1,)) if tier_idx else 0
        open_windows = _best_fit_decreasing(pending[split_idx:], tiers[tier_idx])
        pending = pending[:split_idx]
        while open_windows:
            gap, _, pieces = open_windows.popleft()
            while gap and (pending or open_windows):
                # Once the shorter tiers are exhausted, redistribute the pieces of the emptiest window.
                pending = pending or sorted(open_windows.pop()[2])
                pieces.append(_take_filler(pending, gap))
                gap -= pieces[-1].length
            windows[tiers[tier_idx]].append(pieces)
    return windows


def balance_steps(
    windows: list[list[Piece]], windows_per_step: int
) -> list[list[list[Piece]]]:
    """Assign windows in descending cost order to the least-loaded step with fewer than ``windows_per_step``.

    Attention is limited to each piece, so a window's cost is the sum of its pieces' squared lengths.
    """
    costs = [sum(piece.length**2 for piece in window) for window in windows]
    order = sorted(range(len(windows)), key=lambda window_idx: -costs[window_idx])
    steps = [[] for _ in range(len(windows) // windows_per_step)]
    load_heap = [(0, step_idx) for step_idx in range(len(steps))]
    remainder = []
    for window_idx in order:
        if not load_heap:
            remainder.append(windows[window_idx])
            continue
        load, step_idx = heapq.heappop(load_heap)
        steps[step_idx].append(windows[window_idx])
        if len(steps[step_idx]) < windows_per_step:
            heapq.heappush(load_heap, (load + costs[window_idx], step_idx))
    return [*steps, remainder] if remainder else steps


def _number_skewed_ids(texts: DataFrame) -> tuple[int, DataFrame]:
    """Return the row count and ``texts`` with a row ``number`` within each skewed id, or null for other ids.

    An id is skewed if it has more than :data:`MAX_SEPARATED_COPIES` rows. It may account for a large share of
    the input, so numbering is range-partitioned rather than done in a single task.
    """
    keyed = texts.withColumn("key", struct("doc_id"))
    key_counts = keyed.groupBy("key").count()
    num_rows, max_count = key_counts.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    null_number = lit(None).cast("int").alias("number")
    if max_count <= MAX_SEPARATED_COPIES:
        return num_rows, texts.select("*", null_number)
    skewed_keys = LookupTable(
        key_counts.filter(col("count") > MAX_SEPARATED_COPIES).select("key"), ["key"]
    )
    # Identical rows differ only by a nondeterministic serial; materialize it so task retries see the same values.
    order = struct("doc_id", "version", monotonically_increasing_id().alias("serial"))
    ranked = with_global_row_number(
        materialize(skewed_keys.attach(keyed, "semi").withColumn("order", order)),
        "order",
        "position",
    )
    first_positions = LookupTable(
        ranked.groupBy("key").agg(F.min("position").alias("first")), ["key"]
    )
    numbered = first_positions.attach(ranked, "inner").selectExpr(
        *texts.columns, "int(position - first) AS number"
    )
    return num_rows, skewed_keys.attach(keyed, "anti").select(
        *texts.columns, null_number
    ).unionByName(numbered)


def _best_fit_decreasing(
    sorted_pieces: list[Piece], capacity: int
) -> deque[tuple[int, int, list[Piece]]]:
    """Bin-pack pieces sorted by ascending length into ``(gap, tiebreaker, pieces)`` windows, fullest first."""
    windows = []
    for tiebreaker, piece in enumerate(reversed(sorted_pieces)):
        best_fit_idx = bisect_left(windows, (piece.length,))
        gap, _, pieces = (
            windows.pop(best_fit_idx)
            if best_fit_idx < len(windows)
            else (capacity, tiebreaker, [])
        )
        pieces.append(piece)
        insort(windows, (gap - piece.length, tiebreaker, pieces))
    return deque(windows)


def _take_filler(pending: list[Piece], gap: int) -> Piece:
    """Pop the longest pending piece that fits ``gap``, or split ``gap`` tokens off the end of the shortest."""
    num_fitting = bisect_left(pending, (gap + 1,))
    if num_fitting:
        return pending.pop(num_fitting - 1)
    length, item, start = pending[0]
    pending[0] = Piece(length - gap, item, start)
    return Piece(gap, item, start + length - gap)


def _pack_pool(
    pool: list[tuple],
    dtype: np.dtype,
    tiers: Sequence[int],
    step_tokens: int,
    sequence_ids: Iterator[int],
) -> Iterator[tuple]:
    """Pack one pool and yield :data:`PIECE_SCHEMA` rows. A step's id is the id of its first sequence."""
    token_ids = [np.frombuffer(row[-1], dtype) for row in pool]
    for tier, windows in fill_windows(list(map(len, token_ids)), tiers).items():
        for step in balance_steps(windows, step_tokens // tier):
            step_sequence_ids = list(islice(sequence_ids, len(step)))
            for sequence_id, window in zip(step_sequence_ids, step, strict=True):
                offset = 0
                for length, item, start in window:
                    *_, copy, doc_id, chunk_start, doc_tokens, _ = pool[item]
                    piece_bytes = (
                        token_ids[item][start : start + length]
                        .astype(ID_FORMAT)
                        .tobytes()
                    )
                    yield doc_id, copy, chunk_start + start, length, doc_tokens, sequence_id, offset, tier, step_sequence_ids[
                        0
                    ], piece_bytes
                    offset += length
