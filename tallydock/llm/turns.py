"""Repair chat turns with minimum-cost edits against an automaton of valid role transitions, and render them."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

import numpy as np

START, END = "<start>", "<end>"

# An optional system turn, then alternating user and assistant turns, ending with the assistant.
ALTERNATING = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", END),
}
# Alternative role names used by chat datasets.
ALIASES = {
    "human": "user",
    "prompter": "user",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
}


@dataclass(frozen=True)
class ChatFormat:
    """Allowed role transitions (``follows``), repair costs and turn delimiters."""

    follows: Mapping[str, Sequence[str]] = field(default_factory=lambda: ALTERNATING)
    aliases: Mapping[str, str] = field(default_factory=lambda: ALIASES)
    merge_cost: float = 1.0
    insert_cost: float = 2.0
    relabel_cost: float = 4.0
    # Cost of labelling a turn whose role is null or unknown.
    label_cost: float = 1.0
    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    separator: str = "\n\n"


class Rendering(NamedTuple):
    """Rendered ``text``, the ``roles`` of the turns it opens, and the code point spans of assistant content."""

    text: str
    roles: list[str]
    assistant_spans: list[tuple[int, int]]
    n_turns: int
    n_merged: int
    n_relabelled: int
    n_inserted: int
    cost: float


def min_plus_product(costs: np.ndarray) -> np.ndarray:
    """Combine the cost matrices of consecutive steps into the minimum total cost between each pair of states."""
    return reduce(lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), costs)


def find_min_cost_path(
    costs: np.ndarray, start_state: int, end_state: int
) -> list[int]:
    """Return the states on the minimum-cost path from ``start_state`` to ``end_state``, including both.

    Ties are broken at each step by the lowest state index.
    """
    remaining_cost = np.full((len(costs) + 1, costs.shape[1]), np.inf)
    remaining_cost[-1, end_state] = 0
    for step in reversed(range(len(costs))):
        remaining_cost[step] = (costs[step] + remaining_cost[step + 1]).min(axis=1)
    states = [start_state]
    for step, matrix in enumerate(costs):
        states.append(int((matrix[states[-1]] + remaining_cost[step + 1]).argmin()))
    return states


class TurnAutomaton:
    """Weighted automaton whose state is the current turn's role. Each input turn is one step, as is the end."""

    def __init__(self, chat_format: ChatFormat):
        self.format = chat_format
        self.states = [
            START,
            *(role for role in chat_format.follows if role != START),
            END,
        ]
        self.first, self.last = 0, len(self.states) - 1
        self._fillers = {state: self._fillers_from(state) for state in self.states}
        if any(END not in self._fillers[state] for state in self.states[:-1]):
            raise ValueError("every role must be able to lead to the end")
        self._costs = {
            role: np.array(
                [
                    [self._cost(role, source, target) for target in self.states]
                    for source in self.states
                ]
            )
            for role in [None, *self.states[1:]]
        }

    def step_costs(self, roles: Sequence[str | None], is_last: bool) -> np.ndarray:
        """Return a transition cost matrix for each turn, plus one for the end if ``is_last``."""
        return np.array(
            [self._costs[role] for role in [*map(self._known, roles), *[END] * is_last]]
        )

    def render(
        self, turns: Sequence[dict], start_state: int, end_state: int
    ) -> Rendering:
        """Repair and render ``turns``. A turn is closed when the next opens, so renderings can be concatenated."""
        raw_roles = [turn["role"] for turn in turns]
        costs = self.step_costs(raw_roles, end_state == self.last)
        path = find_min_cost_path(costs, start_state, end_state)
        parts = []
        roles = []
        spans = []
        length = 0
        n_merged = 0
        n_inserted = 0
        for step in range(len(costs)):
            source, target = self.states[path[step]], self.states[path[step + 1]]
            if self._merges(source, target):
                prefix = self.format.separator
                n_merged = n_merged + 1
            else:
                fillers = self._fillers[source][target]
                prefix = self._markers([source, *fillers, target])
                n_inserted = n_inserted + len(fillers)
                roles += [role for role in (*fillers, target) if role != END]
            text = "" if target == END else self._defused(turns[step]["text"])
            parts += [prefix, text]
            length += len(prefix) + len(text)
            if target == "assistant" and text:
                spans.append((length - len(text), length))
        n_relabelled = sum(
            self._known(role) != self.states[state]
            for role, state in zip(raw_roles, path[1:], strict=False)
        )
        cost = float(costs[np.arange(len(costs)), path[:-1], path[1:]].sum())
        return Rendering(
            "".join(parts),
            roles,
            spans,
            len(turns),
            n_merged,
            n_relabelled,
            n_inserted,
            cost,
        )

    def _known(self, role: str | None) -> str | None:
        name = (role or "").strip().lower()
        name = self.format.aliases.get(name, name)
        return name if name in self.states[1:-1] else None

    def _fillers_from(self, state: str) -> dict[str, tuple[str, ...]]:
        """Map each reachable state to the shortest sequence of empty turns needed to reach it."""
        fillers, queue = {}, deque([(state, ())])
        while queue:
            role, path = queue.popleft()
            for next_role in self.format.follows.get(role, ()):
                if next_role not in fillers:
                    fillers[next_role] = path
                    queue.append((next_role, (*path, next_role)))
        return fillers

    def _opening_cost(self, source: str, target: str) -> float:
        fillers = self._fillers[source].get(target)
        return np.inf if fillers is None else len(fillers) * self.format.insert_cost

    def _merges(self, source: str, target: str) -> bool:
        return source == target and self.format.merge_cost <= self._opening_cost(
            source, target
        )

    def _cost(self, role: str | None, source: str, target: str) -> float:
        if source == END or target == START or (target == END) != (role == END):
            return np.inf
        role_cost = (
            0.0
            if role == target
            else self.format.label_cost if role is None else self.format.relabel_cost
        )
        return role_cost + (
            self.format.merge_cost
            if self._merges(source, target)
            else self._opening_cost(source, target)
        )

    def _markers(self, states: list[str]) -> str:
        closings = (
            "" if state == START else f"{self.format.closing}\n"
            for state in states[:-1]
        )
        openings = (
            "" if state == END else f"{self.format.opening}{state}\n"
            for state in states[1:]
        )
        return "".join(
            closing + opening
            for closing, opening in zip(closings, openings, strict=True)
        )

    def _defused(self, text: str) -> str:
        """Escape turn markers in ``text`` by inserting a space, to prevent turn injection."""
        for marker in (self.format.opening, self.format.closing):
            if len(marker) > 1:
                text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text
