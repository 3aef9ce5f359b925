"""Minimum-cost edits that repair a sequence of dialogue turns, using Hirschberg's algorithm (1975).

A valid dialogue is either empty or an optional system turn followed by user/assistant pairs. This
is modeled as a four-state machine in which each turn is a *step*: the set of state transitions that
editing the turn allows. A forward and a backward pass select the best state at the midpoint, and
both halves are solved recursively. Each pass only keeps vectors of four costs in memory.

Each turn is encoded as one symbol: its role's initial (`s`, `u` or `a`; `x` for any other role), in
upper case if truncated, or `UNUSABLE` if it must be deleted. `END` terminates a conversation.
"""

from collections.abc import Sequence
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
UNUSABLE, END = "-", "$"

# Edit operations: delete, insert, keep and reassign role.
EDIT_COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATION_COST = 1

# Indexed by state: the next state per role initial, and the role for an inserted or reassigned turn.
_NEXT_STATE = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_CLOSING_EDITS = ("", "II", "I", "")


class Transition(NamedTuple):
    """A state transition within a step. For a given source, `edits` sorts in edit script order."""

    source: int
    target: int
    cost: int
    edits: str


Step = Sequence[Transition]


def symbols_to_steps(symbols: str) -> list[Step]:
    """Map each symbol to its step. A complete conversation starts and ends in `START`."""
    return [_STEPS_BY_SYMBOL[symbol] for symbol in symbols]


def find_min_cost_path(
    steps: Sequence[Step], source: int, target: int
) -> list[Transition]:
    """Return the minimum-cost path from `source` to `target`, with one transition per step.

    Ties are broken by the lexicographically smallest edit script.
    """
    if len(steps) == 1:
        return [
            edge for edge in steps[0] if (edge.source, edge.target) == (source, target)
        ]
    left = steps[: len(steps) // 2]
    right = steps[len(steps) // 2 :]
    forward_costs = _forward_pass(left, source)
    backward_costs = _backward_pass(right, target)
    *_, mid_state = min(
        (cost + backward_costs[state], rank, state)
        for state, (cost, rank) in forward_costs.items()
        if state in backward_costs
    )
    return find_min_cost_path(left, source, mid_state) + find_min_cost_path(
        right, mid_state, target
    )


def compose_steps(steps: Sequence[Step]) -> Step:
    """Compose several steps into one. `edits` holds the edit script's rank instead of the script."""
    return [
        Transition(source, target, cost, str(rank))
        for source in STATES
        for target, (cost, rank) in _forward_pass(steps, source).items()
    ]


def edit_script(symbols: str, source: int, target: int) -> tuple[int, str, list[tuple]]:
    """Return the total cost, the edit script, and an (input index, new role) pair per output turn.

    The index is None for inserted turns, and the new role is None for kept turns.
    """
    path = find_min_cost_path(symbols_to_steps(symbols), source, target)
    turns = []
    for index, (state, _, _, edits) in enumerate(path):
        for edit in edits.removesuffix("D"):
            role = None if edit == "K" else _EXPECTED_ROLE[state]
            turns.append((None if edit == "I" else index, role))
            state = _advance_with_expected_role(state)
    return sum(edge.cost for edge in path), "".join(edge.edits for edge in path), turns


def _forward_pass(steps: Sequence[Step], source: int) -> dict[int, tuple[int, int]]:
    """Return the minimum cost and the rank of the best edit script for each reachable state.

    Edit scripts for the same number of turns are never prefixes of each other, so their
    lexicographic order can be tracked by rank without storing the scripts.
    """
    reachable = {source: (0, 0)}
    for step in steps:
        best = {}
        for edge in step:
            if edge.source in reachable:
                cost, rank = reachable[edge.source]
                candidate = cost + edge.cost, rank, edge.edits
                best[edge.target] = min(best.get(edge.target, candidate), candidate)
        ranked = sorted(best.items(), key=lambda entry: entry[1][1:])
        reachable = {
            state: (candidate[0], rank)
            for rank, (state, candidate) in enumerate(ranked)
        }
    return reachable


def _backward_pass(steps: Sequence[Step], target: int) -> dict[int, int]:
    """Return the minimum cost to `target` from each state that can reach it."""
    costs = {target: 0}
    for step in reversed(steps):
        source_costs = {}
        for edge in step:
            if edge.target in costs:
                cost = edge.cost + costs[edge.target]
                source_costs[edge.source] = min(
                    source_costs.get(edge.source, cost), cost
                )
        costs = source_costs
    return costs


def _advance_with_expected_role(state: int) -> int:
    return _NEXT_STATE[state][_EXPECTED_ROLE[state][0]]


def _make_transition(
    source: int, target: int, edits: str, truncated: bool = False
) -> Transition:
    penalty = TRUNCATION_COST if truncated and not edits.endswith("D") else 0
    return Transition(source, target, sum(map(EDIT_COSTS.get, edits)) + penalty, edits)


def _build_turn_step(symbol: str) -> Step:
    """Build the best transition for each (source, target) pair of one turn.

    At most two insertions before the turn are considered, since more would only form a cycle.
    """
    candidates = []
    for source in STATES:
        state = source
        for insertions in ("", "I", "II"):
            targets = {"D": state}
            if symbol != UNUSABLE:
                targets |= {
                    "K": _NEXT_STATE[state].get(symbol.lower()),
                    "R": _advance_with_expected_role(state),
                }
            candidates += [
                _make_transition(source, target, insertions + edit, symbol.isupper())
                for edit, target in targets.items()
                if target is not None
            ]
            state = _advance_with_expected_role(state)
    return list({edge[:2]: edge for edge in sorted(candidates, reverse=True)}.values())


_STEPS_BY_SYMBOL = {
    symbol: _build_turn_step(symbol) for symbol in f"suaxSUAX{UNUSABLE}"
} | {
    END: [
        _make_transition(state, START, edits)
        for state, edits in enumerate(_CLOSING_EDITS)
    ]
}
