"""Minimum-cost edits that make roles alternate, solved as a shortest path with integer weights.

The high bits of a path's weight hold its cost. The low bits are a fixed-width field holding its
edit codes, one octal digit each, left-aligned and zero-padded. Weights therefore compare by cost
first and then lexicographically by edit sequence, so a single ``min`` also breaks ties.

A *shape* is a role sequence with one character per row: ``s``, ``u``, ``a`` or ``o`` for a system,
user, assistant or other role (upper case if the row is truncated), or :data:`UNUSABLE`.
:data:`END` terminates it.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

UNUSABLE, END = "x", "."
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, DONE = range(5)

# Delete, insert, keep and reassign role, in ASCII order. Encoded as digits starting at 1.
EDIT_COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATION_COST = 1

_DIGIT_BITS = 3
_DIGITS_PER_STEP = 2
_TO_DIGITS = str.maketrans("".join(EDIT_COSTS), "1234")
_TO_LETTERS = str.maketrans("1234", "".join(EDIT_COSTS))
_CLOSING_INSERTS = {START: "", AFTER_SYSTEM: "II", AFTER_USER: "I", AFTER_ASSISTANT: ""}


class Transition(NamedTuple):
    """A transition to ``state``, with its cost and the octal ``digits`` it appends to the path."""

    state: int
    cost: int
    digits: str


# Outgoing transitions, indexed by source state.
Step = Sequence[Sequence[Transition]]


class Repair(NamedTuple):
    """The cost, audit string and resulting messages of a repair.

    Each message is a pair of source row index (None if inserted) and new role (None if unchanged).
    """

    cost: int
    audit: str
    messages: list[tuple[int | None, str | None]]


def cheapest_repair(shape: str, first: int = START, last: int = DONE) -> Repair:
    """Find the minimum-cost repair of ``shape`` from state ``first`` to state ``last``."""
    path = _find_shortest_paths(build_steps(shape), first)[last]
    audit = path.digits.translate(_TO_LETTERS)
    state = first
    row_indices = iter(range(len(shape)))
    messages = []
    for edit in audit:
        source = None if edit == "I" else next(row_indices)
        if edit != "D":
            role = None if edit == "K" else _expected_role(state)
            state = _after(state, (role or shape[source].lower())[0])
            messages.append((source, role))
    return Repair(path.cost, audit, messages)


def build_steps(shape: str) -> list[Step]:
    """Return one step for each character of ``shape``."""
    return [_STEPS_BY_SYMBOL[symbol] for symbol in shape]


def compose_steps(steps: Sequence[Step]) -> Step:
    """Compose steps into one, replacing each shortest path's digits with its lexicographic rank.

    Paths from one state to different states differ in some edit before either ends. Their ranks
    therefore break ties exactly as the full edit sequences would, regardless of what follows.
    """
    ranked = [
        sorted(
            _find_shortest_paths(steps, state).values(), key=lambda path: path.digits
        )
        for state in range(DONE)
    ]
    return [
        [path._replace(digits=str(n)) for n, path in enumerate(paths, 1)]
        for paths in ranked
    ]


def trace_best_path(steps: Sequence[Step], first: int, last: int) -> list[int]:
    """Return the states along the shortest path, including both endpoints.

    Each step must be a result of :func:`compose_steps`.
    """
    states = [first]
    for step, rank in zip(steps, _find_shortest_paths(steps, first)[last].digits):
        states.append(step[states[-1]][int(rank) - 1].state)
    return states


def _find_shortest_paths(steps: Sequence[Step], first: int) -> dict[int, Transition]:
    """Return the shortest path to each reachable end state, collapsed into one transition."""
    width = _DIGITS_PER_STEP * len(steps)
    cost_unit = 1 << _DIGIT_BITS * width
    weights = {first: 0}
    for step in steps:
        next_weights: dict[int, int] = {}
        for state, weight in weights.items():
            padding = _trailing_zeros(weight | cost_unit) // _DIGIT_BITS
            for transition in step[state]:
                edit_bits = int(f"0{transition.digits}", 8) << _DIGIT_BITS * (
                    padding - len(transition.digits)
                )
                candidate = weight + transition.cost * cost_unit + edit_bits
                next_weights[transition.state] = min(
                    candidate, next_weights.get(transition.state, candidate)
                )
        weights = next_weights
    return {
        state: Transition(
            state, weight // cost_unit, f"{weight % cost_unit:o}".rstrip("0")
        )
        for state, weight in weights.items()
    }


def _trailing_zeros(number: int) -> int:
    return (number & -number).bit_length() - 1


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def _after(state: int, role_initial: str) -> int | None:
    """Return the state after a message with this role, or None if the role is not allowed here."""
    if role_initial == _expected_role(state)[0]:
        return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER
    return AFTER_SYSTEM if (state, role_initial) == (START, "s") else None


def _moves(state: int, symbol: str) -> Iterator[Transition]:
    """Yield the possible transitions for one row.

    At most one insert precedes the row, since two would cycle back to the same expected role.
    """

    def make_transition(target: int, edits: str, extra_cost: int = 0) -> Transition:
        cost = sum(EDIT_COSTS[edit] for edit in edits) + extra_cost
        return Transition(target, cost, edits.translate(_TO_DIGITS))

    def advance(from_state: int) -> int:
        return _after(from_state, _expected_role(from_state)[0])

    if symbol == END:
        yield make_transition(DONE, _CLOSING_INSERTS[state])
        return
    penalty = TRUNCATION_COST * symbol.isupper()
    for inserts, current_state in (("", state), ("I", advance(state))):
        yield make_transition(current_state, f"{inserts}D")
        if symbol != UNUSABLE:
            yield make_transition(advance(current_state), f"{inserts}R", penalty)
            if (next_state := _after(current_state, symbol.lower())) is not None:
                yield make_transition(next_state, f"{inserts}K", penalty)


_STEPS_BY_SYMBOL = {
    symbol: [list(_moves(state, symbol)) for state in range(DONE)]
    for symbol in f"suaoSUAO{UNUSABLE}{END}"
}
