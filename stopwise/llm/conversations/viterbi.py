"""Viterbi decoding of the minimum-cost edit sequence for one conversation chunk.

Each row is encoded as a two-character symbol: its role's initial and its fault code. A state
records the last role in the repaired conversation so far. A cost vector holds the cost-to-go from
each state, normalized by subtracting the minimum so that vectors differing by a constant are equal.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate
from math import inf
from typing import NamedTuple

Costs = tuple[int, ...]

EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"
SOUND = "-"

# Maps each state to the expected role and the resulting state.
_EXPECTED_TRANSITIONS = {
    EMPTY: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}
# Sentinel appended after the last row.
_END_SYMBOL = "$$"


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a row is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    # Extra penalty for a truncated row that is not deleted.
    truncated: int = 5

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                f"No cost may be negative, and inserting must cost something: {self}"
            )


class Edit(NamedTuple):
    """A Delete, Insert, Keep or Rerole edit, identified by its initial, and the role it assigns."""

    initial: str
    role: str | None
    cost: int
    state: int


class Viterbi:
    """Backward cost pass and forward trace. Few cost vectors can occur, so steps are memoized."""

    def __init__(self, prices: EditCosts) -> None:
        self._prices = prices
        self.before, self._choices = cache(self.before), cache(self._choices)
        self.at_end = self.before((0,) * len(STATES), _END_SYMBOL)

    def before(self, costs_after: Costs, symbol: str) -> Costs:
        """Compute the normalized costs before a row from the costs after it."""
        costs = self._totals(costs_after, symbol)
        return tuple(cost - min(costs) for cost in costs)

    def costs_at_start(
        self,
        symbols: Sequence[str],
        costs_after: Costs,
        assumed_costs: Costs | None = None,
    ) -> Costs | None:
        """Return the costs before a chunk, or None on converging with those from `assumed_costs`."""
        for symbol in reversed(symbols):
            if costs_after == assumed_costs:
                return None
            costs_after = self.before(costs_after, symbol)
            assumed_costs = assumed_costs and self.before(assumed_costs, symbol)
        return costs_after

    def trace(
        self, symbols: Sequence[str], state: int, costs_after: Costs, is_last: bool
    ) -> list[Edit]:
        """Return a chunk's minimum-cost edits from `state`, breaking ties by smallest initials."""
        if is_last:
            symbols = [*symbols, _END_SYMBOL]
            costs_after = (0,) * len(STATES)
        suffix_costs = list(
            accumulate(reversed(symbols[1:]), self.before, initial=costs_after)
        )
        edits = []
        for symbol, costs in zip(symbols, reversed(suffix_costs)):
            edits += self._choices(state, symbol, costs)
            state = edits[-1].state
        return edits[:-1] if is_last else edits

    def _choices(self, state: int, symbol: str, costs_after: Costs) -> tuple[Edit, ...]:
        """Return the optimal insertions before a row, if any, followed by the row's own edit."""
        totals = self._totals(costs_after, symbol)
        insertion = self._insertion(state)
        candidates = [
            (edit.cost + costs_after[edit.state], edit)
            for edit in self._edits(state, symbol)
        ]
        _, best = min(
            [*candidates, (insertion.cost + totals[insertion.state], insertion)]
        )
        return (
            (best, *self._choices(best.state, symbol, costs_after))
            if best == insertion
            else (best,)
        )

    def _totals(self, costs_after: Costs, symbol: str) -> list[int]:
        totals = [
            min(
                (
                    edit.cost + costs_after[edit.state]
                    for edit in self._edits(state, symbol)
                ),
                default=inf,
            )
            for state in STATES
        ]
        # Order matters: insertions lead to AFTER_USER, and from there to AFTER_ASSISTANT.
        for state in (AFTER_USER, AFTER_ASSISTANT, AFTER_SYSTEM, EMPTY):
            insertion = self._insertion(state)
            totals[state] = min(totals[state], insertion.cost + totals[insertion.state])
        return totals

    def _insertion(self, state: int) -> Edit:
        role, next_state = _EXPECTED_TRANSITIONS[state]
        return Edit("I", role, self._prices.insert, next_state)

    def _edits(self, state: int, symbol: str) -> Iterator[Edit]:
        if symbol == _END_SYMBOL:
            if state in (EMPTY, AFTER_ASSISTANT):
                yield Edit("", None, 0, state)
            return
        (role_initial, fault_code), (role, next_state), prices = (
            symbol,
            _EXPECTED_TRANSITIONS[state],
            self._prices,
        )
        yield Edit("D", None, prices.delete, state)
        if fault_code not in (BLANK, DUPLICATE):
            penalty = prices.truncated if fault_code == TRUNCATED else 0
            yield Edit("R", role, prices.rerole + penalty, next_state)
            if role_initial == role[0]:
                yield Edit("K", None, penalty, next_state)
            elif role_initial == "s" and state == EMPTY:
                yield Edit("K", None, penalty, AFTER_SYSTEM)
