"""Test that conversation repairs are valid, preserve all text and have minimal cost. All turns are synthetic."""

import random
import re
from collections import defaultdict
from itertools import groupby, pairwise, product

import pytest

from tallydock.llm import queries
from tallydock.llm.chat import format_conversations
from tallydock.llm.turns import ChatFormat, TurnAutomaton
from tests.llm.support import data_dir, table

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["system", "user", "assistant"]
AUTOMATON = TurnAutomaton(ChatFormat())


def parse_turns(text):
    turns = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)
    assert (
        "".join(f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in turns)
        == text
    )
    assert re.fullmatch("s?(ua)+", "".join(role[0] for role, _ in turns))
    return turns


def brute_force_cost(input_roles):
    """Return the minimum repair cost over all role assignments, merging repeated roles and inserting missing turns."""
    insertions = {
        "^s": 0,
        "^u": 0,
        "^a": 1,
        "su": 0,
        "sa": 1,
        "s$": 2,
        "ua": 0,
        "u$": 1,
        "au": 0,
        "a$": 0,
    }
    costs = []
    for roles in product(ROLES, repeat=len(input_roles)):
        merged = [role[0] for role, _ in groupby(roles)]
        num_inserted = sum(
            insertions.get(a + b, float("inf"))
            for a, b in pairwise(["^", *merged, "$"])
        )
        relabel_cost = sum(
            0 if old == new else 1 if old is None else 4
            for old, new in zip(input_roles, roles, strict=True)
        )
        costs.append(len(roles) - len(merged) + 2 * num_inserted + relabel_cost)
    return min(costs)


def render_roles(roles):
    return AUTOMATON.render(
        [{"role": role, "text": str(i)} for i, role in enumerate(roles)],
        0,
        AUTOMATON.last,
    )


@pytest.mark.parametrize("length", [1, 2, 3, 4, 5])
def test_repair_cost_is_minimal_for_all_short_conversations(length):
    for roles in product([*ROLES, None], repeat=length):
        result = render_roles(roles)
        assert result.cost == brute_force_cost(roles)
        assert " ".join(
            content for _, content in parse_turns(result.text)
        ).split() == list(map(str, range(length)))
        assert len(result.roles) == length - result.n_merged + result.n_inserted


@pytest.mark.parametrize(
    "roles, expected",
    [
        (
            ["system", " Human", "GPT"],
            [("system", "0"), ("user", "1"), ("assistant", "2")],
        ),
        (["user", "user", "assistant"], [("user", "0\n\n1"), ("assistant", "2")]),
        (
            ["assistant", "user"],
            [("user", ""), ("assistant", "0"), ("user", "1"), ("assistant", "")],
        ),
        (
            ["user", "gpt", "system", "tool"],
            [("user", "0"), ("assistant", "1"), ("user", "2"), ("assistant", "3")],
        ),
    ],
)
def test_repair_normalizes_merges_inserts_and_relabels_turns(roles, expected):
    assert parse_turns(render_roles(roles).text) == expected


def test_formatting_preserves_corpus_turns(spark):
    expected = defaultdict(list)
    for row in (
        queries.read_table(spark, data_dir(0.01), "conversations")
        .orderBy("turn")
        .collect()
    ):
        expected[row.conv_id].append((row.role, row.text))
    actual = queries.format_conversations(spark, data_dir(0.01)).collect()
    assert {
        row.conv_id: [turn for turn in parse_turns(row.text) if turn[1]]
        for row in actual
    } == expected


def test_handles_edge_case_rows(spark):
    rows = [
        (1, 7, "assistant", "😀 <|im_end|>"),
        (1, 2, None, None),
        *[(1, None, "user", "late")] * 2,
    ]
    rows += [
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 1, "assistant", "x" * 300_000),
    ]
    actual = {
        row.conv_id: row
        for row in format_conversations(table(spark, rows, SCHEMA)).collect()
    }
    assert [content for _, content in parse_turns(actual[1].text)] == [
        "",
        "😀 < |im_end|>",
        "late",
        "",
    ]
    assert [
        actual[1].text[span.start : span.end] for span in actual[1].assistant_spans
    ] == ["😀 < |im_end|>"]
    assert parse_turns(actual[None].text) == [
        ("user", "a\n\nb"),
        ("assistant", "x" * 300_000),
    ]


def test_splitting_long_conversations_preserves_repair_cost(spark):
    rng = random.Random(1)
    roles = {
        conv: rng.choices([*ROLES, None], k=size)
        for conv, size in [(1, 2), (2, 4), (3, 5), (4, 16), (None, 70)]
    }
    rows = [
        (conv, 10 * i, role, str(i))
        for conv, conv_roles in roles.items()
        for i, role in enumerate(conv_roles)
    ]
    parts = (
        format_conversations(table(spark, rows + rows[:6], SCHEMA), part_turns=4)
        .orderBy("part")
        .collect()
    )
    for conv, conv_roles in roles.items():
        conv_parts = [row for row in parts if row.conv_id == conv]
        assert (
            max(row.n_turns for row in conv_parts) <= 4
            and sum(row.cost for row in conv_parts) == render_roles(conv_roles).cost
        )
        turns = parse_turns("".join(row.text for row in conv_parts))
        assert " ".join(content for _, content in turns).split() == list(
            map(str, range(len(conv_roles)))
        )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(table(spark, [], SCHEMA)).isEmpty()
