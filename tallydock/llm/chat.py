"""Render conversations for training after a minimum-cost repair of their role order.

A turn may be merged into the previous turn or relabelled, and empty turns may be inserted. Dynamic
programming over the automaton of valid role transitions selects the minimum-cost set of edits.

Very long conversations are never collected into one row. Each part is reduced to a small state transition
cost matrix. The matrices are tree-reduced, and a top-down pass assigns each part its entry and exit states.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
)

from tallydock.llm.frames import (
    rows_to_columns,
    map_batches,
    iter_rows,
    materialize,
    text_or_empty,
)
from tallydock.llm.turns import (
    ChatFormat,
    TurnAutomaton,
    min_plus_product,
    find_min_cost_path,
)
from tallydock.operators.scaling import LookupTable, with_global_row_number

PART_TURNS = 1024
DEFAULT_FORMAT = ChatFormat()

_RENDERING_SCHEMA = (
    "text string, roles array<string>, assistant_spans array<struct<start: long, end: long>>, "
    "n_turns long, n_merged long, n_relabelled long, n_inserted long, cost double"
)


def format_conversations(
    conversations: DataFrame,
    chat_format: ChatFormat = DEFAULT_FORMAT,
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Repair and render conversations from (``conv_id``, ``turn``, ``role``, ``text``) rows, preserving all text.

    Returns one row per ``conv_id`` and ``part``, with the fields of :class:`~tallydock.llm.turns.Rendering`.
    Conversations are split into parts of up to ``part_turns`` turns, numbered from 0. The parts' texts
    concatenate to the full rendering, and their costs sum to the minimum repair cost.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Rows are deduplicated on all four
    columns. Null text is treated as empty, a null or unknown role is assigned the best-fitting role, and
    rows with a null ``conv_id`` form a single conversation.
    """
    if part_turns < 2:
        raise ValueError("a part must hold at least two turns")
    automaton = TurnAutomaton(chat_format)
    fields = (
        isnull("turn").alias("unnumbered"),
        "turn",
        col("role").cast("string").alias("role"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    turns = conversations.select(
        struct("conv_id").alias("key"),
        struct(*fields, text_or_empty().alias("text")).alias("turn"),
    )
    oversized_keys = materialize(
        turns.groupBy("key").count().filter(col("count") > part_turns).select("key")
    )
    if oversized_keys.isEmpty():
        parts = _group_conversations(turns, automaton)
    else:
        oversized_lookup = LookupTable(oversized_keys, ["key"])
        parts = _group_conversations(
            oversized_lookup.attach(turns, "anti"), automaton
        ).unionByName(
            _split_conversations(
                oversized_lookup.attach(turns, "semi"), automaton, part_turns
            )
        )

    def render_batch(batch: pa.RecordBatch) -> list:
        return rows_to_columns(
            (conv_id, part, *automaton.render(*args))
            for conv_id, part, *args in iter_rows([batch])
        )

    render_inputs = parts.select("key.conv_id", "part", "turns", "entry", "exit")
    return map_batches(
        render_inputs,
        render_batch,
        f"conv_id {render_inputs.dtypes[0][1]}, part long, {_RENDERING_SCHEMA}",
    )


def _group_conversations(turns: DataFrame, automaton: TurnAutomaton) -> DataFrame:
    conversations = turns.groupBy("key").agg(
        sort_array(collect_set("turn")).alias("turns")
    )
    return conversations.selectExpr(
        "*", "0L AS part", f"{automaton.first} AS entry", f"{automaton.last} AS exit"
    )


def _split_conversations(
    turns: DataFrame, automaton: TurnAutomaton, part_turns: int
) -> DataFrame:
    """Split conversations into parts, each with its ``turns`` and its ``entry`` and ``exit`` states."""
    numbered = with_global_row_number(
        turns.distinct().select(struct("key", "turn").alias("order")),
        "order",
        "position",
    )
    numbered = materialize(numbered.select("order.*", "position"))
    bounds = LookupTable(
        numbered.groupBy("key").agg(
            F.min("position").alias("first"), count("*").alias("size")
        ),
        ["key"],
    )
    parts = materialize(
        bounds.attach(numbered, "inner")
        .groupBy("key", expr(f"(position - first) DIV {part_turns} AS part"))
        .agg(
            sort_array(collect_list("turn")).alias("turns"),
            expr("any(position - first = size - 1) AS is_last"),
        )
    )

    def compute_costs(batch: pa.RecordBatch) -> list:
        return rows_to_columns(
            (key, part, min_plus_product(automaton.step_costs(roles, is_last)).tolist())
            for key, part, roles, is_last in iter_rows([batch])
        )

    key_schema = f"key {dict(parts.dtypes)['key']}, part long"
    costs = map_batches(
        parts.select("key", "part", "turns.role", "is_last"),
        compute_costs,
        _schema_with_costs(key_schema),
    )
    max_part = parts.agg(F.max("part")).first()[0]
    return parts.drop("is_last").join(
        _resolve_boundary_states(costs, max_part, automaton, part_turns, key_schema),
        ["key", "part"],
    )


def _schema_with_costs(key_schema: str) -> str:
    return f"{key_schema}, costs array<array<double>>"


def _resolve_boundary_states(
    costs: DataFrame,
    max_part: int,
    automaton: TurnAutomaton,
    fan_in: int,
    key_schema: str,
) -> DataFrame:
    """Compute each part's ``entry`` and ``exit`` states on its conversation's minimum-cost path from ``costs``."""
    grouped = costs.groupBy("key", expr(f"part DIV {fan_in} AS parent"))
    parents = materialize(
        grouped.agg(expr("sort_array(collect_list(struct(part, costs))).costs")).toDF(
            "key", "part", "run"
        )
    )

    def combine_costs(batch: pa.RecordBatch) -> list:
        return rows_to_columns(
            (key, part, min_plus_product(np.array(matrices)).tolist())
            for key, part, matrices in iter_rows([batch])
        )

    def assign_child_states(batch: pa.RecordBatch) -> list:
        return rows_to_columns(
            (key, part * fan_in + offset, *states)
            for key, part, matrices, entry_state, exit_state in iter_rows([batch])
            for offset, states in enumerate(
                pairwise(
                    find_min_cost_path(np.array(matrices), entry_state, exit_state)
                )
            )
        )

    if max_part < fan_in:
        parent_states = parents.withColumns(
            {"entry": lit(automaton.first), "exit": lit(automaton.last)}
        )
    else:
        parent_costs = map_batches(
            parents, combine_costs, _schema_with_costs(key_schema)
        )
        parent_states = parents.join(
            _resolve_boundary_states(
                parent_costs, max_part // fan_in, automaton, fan_in, key_schema
            ),
            ["key", "part"],
        )
    return map_batches(
        parent_states, assign_child_states, f"{key_schema}, entry int, exit int"
    )
