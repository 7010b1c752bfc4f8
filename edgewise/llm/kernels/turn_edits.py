"""Find the minimum-cost edits that make a conversation's role initials match ``(s?(ua)+)?``.

A conversation is encoded as one symbol per turn: ``BLANK``, ``DUPLICATE``, or the role's initial
(``o`` for any other role), in upper case if the text is truncated. A cost vector holds the minimum
cost of the remaining turns from each state of the role pattern's state machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import inf, isqrt

CostVector = Sequence[float]

BLANK, DUPLICATE = "_", "="
STATES = START, INSTRUCTED, ASKED, ANSWERED = range(4)

_DELETE, _INSERT, _REROLE, _TRUNCATED = 4, 3, 3, 3

# Terminal cost of each state: an incomplete exchange must be padded with empty turns.
AT_THE_END = (0, 2 * _INSERT, _INSERT, 0)

# For each state, the next state after the expected user or assistant turn.
_ONWARD = (ASKED, ASKED, ANSWERED, ASKED)
_KEEPS = {
    (START, "s"): INSTRUCTED,
    (START, "u"): ASKED,
    (INSTRUCTED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}


def encode_turn(role: str, last_char: str, repeated: bool) -> str:
    """Encode a turn as a symbol. ``last_char`` is its last visible character, or empty if blank."""
    if not last_char:
        return BLANK
    if repeated:
        return DUPLICATE
    initial = role[0] if role.startswith(("s", "u", "a")) else "o"
    return initial if last_char in ".!?" else initial.upper()


def cheapest_edits(
    symbols: str, state: int = START, after: CostVector | None = None
) -> tuple[str, int, int]:
    """Return the lexicographically first minimum-cost edit script, its cost and the final state.

    ``after`` is the cost vector of the subsequent turns, or None if there are none. A backward pass
    checkpoints the cost vectors at about sqrt(n) positions. The forward pass recomputes one block
    of vectors at a time from its checkpoint and picks the first optimal edit at each step.
    """
    block_size = isqrt(len(symbols)) or 1
    starts = range(0, len(symbols), block_size)
    checkpoints = [AT_THE_END if after is None else after]
    for start in reversed(starts[1:]):
        checkpoints.append(
            compute_backward_costs(symbols[start : start + block_size], checkpoints[-1])
        )

    edits, total_cost = [], 0
    for start in starts:
        block_edits, block_cost, state = _walk(
            symbols[start : start + block_size], state, checkpoints.pop()
        )
        edits.append(block_edits)
        total_cost += block_cost
    while after is None and AT_THE_END[state]:
        edits.append("I")
        total_cost = total_cost + _INSERT
        state = _ONWARD[state]
    return "".join(edits), total_cost, state


def compute_backward_costs(symbols: str, after: CostVector) -> CostVector:
    """Compute the cost vector before the given turns from the cost vector after them."""
    for turn in reversed(symbols):
        after = _backward_step(turn, after)
    return after


def build_transfer_matrix(symbols: str) -> list[CostVector]:
    """Build the matrix of minimum edit costs for the turns, indexed by end state, then start state."""
    return [
        compute_backward_costs(symbols, [0 if s == end else inf for s in STATES])
        for end in STATES
    ]


def apply_transfer_matrix(
    matrix: Sequence[CostVector], after: CostVector
) -> CostVector:
    """Compute the result of ``compute_backward_costs`` from the turns' transfer matrix alone."""
    return [min(matrix[end][state] + after[end] for end in STATES) for state in STATES]


def _iter_candidate_edits(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Yield ``(edit, cost, next_state)`` for each edit that consumes the turn."""
    yield "D", _DELETE, state
    if turn not in (BLANK, DUPLICATE):
        truncation_penalty = _TRUNCATED * turn.isupper()
        if (state, turn.lower()) in _KEEPS:
            yield "K", truncation_penalty, _KEEPS[state, turn.lower()]
        yield "R", _REROLE + truncation_penalty, _ONWARD[state]


def _backward_step(turn: str, after: CostVector) -> CostVector:
    costs = [
        min(
            cost + after[target]
            for _, cost, target in _iter_candidate_edits(turn, state)
        )
        for state in STATES
    ]
    # Every insertion transitions to or from ASKED, so relax that state first.
    for state in (ASKED, ANSWERED, INSTRUCTED, START):
        costs[state] = min(costs[state], _INSERT + costs[_ONWARD[state]])
    return costs


def _walk(block: str, state: int, checkpoint: CostVector) -> tuple[str, int, int]:
    cost_vectors = [checkpoint]
    for turn in reversed(block):
        cost_vectors.append(_backward_step(turn, cost_vectors[-1]))
    edits, total_cost = [], 0
    for turn in block:
        before, after, edit = cost_vectors.pop(), cost_vectors[-1], "I"
        while edit == "I":
            optimal_edits = [
                c
                for c in _iter_candidate_edits(turn, state)
                if c[1] + after[c[2]] == before[state]
            ]
            if _INSERT + before[_ONWARD[state]] == before[state]:
                optimal_edits.append(("I", _INSERT, _ONWARD[state]))
            edit, cost, state = min(optimal_edits)
            edits.append(edit)
            total_cost += cost
    return "".join(edits), total_cost, state
