"""Minimum-cost edits that make conversation roles alternate, computed with min-plus matrix products.

Each turn is encoded as a symbol for its role and defect. Valid role sequences, `(s?(ua)+)?` by initial, are the paths
through a four-state automaton. The transfer matrix of a run of turns holds the minimum edit cost between each pair of
states, so the matrix of two concatenated runs is the product of their matrices. It is computed once per rule of a
grammar shared by many conversations.

An audit string is an edit script with one initial per edit. It is never copied during multiplication: each entry is a
rope node that stores only the intermediate state between its halves. Tie-breaking does not read it either. Inserts
precede a turn, so no audit string of a run is a prefix of another, and they sort by left half, then by right half.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, product
from typing import NamedTuple

import numpy as np

from tableferry.llm.grammar import Grammar, build_re_pair_grammar

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
EDIT_COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

# A turn's symbol is its condition plus the 1-based index of its role's initial in `ROLE_INITIALS` (0 for other roles).
ROLE_INITIALS = "sua"
SOUND, TRUNCATED, WORTHLESS = 0, 4, 8
# End-of-conversation symbol. It transitions back to the `CLOSED` state.
END = 12

CLOSED, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

_NUM_STATES = 4
_TRANSITIONS = {
    (CLOSED, "s"): AFTER_SYSTEM,
    (CLOSED, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_INFINITE_COST = 1 << 56
# `rank` is the ASCII sort position of an entry's audit string among entries with the same start state.
_ENTRY_DTYPE = np.dtype([("cost", "<i8"), ("rank", "i1"), ("via", "i1")])

# An edit operation and the role it assigns to the turn, if any.
Step = tuple[str, str | None]


class Run(NamedTuple):
    """The symbols of consecutive turns, with their start and end states."""

    symbols: bytes
    before: int = CLOSED
    after: int = CLOSED


class Repair(NamedTuple):
    """The minimum-cost edits for a run. Each output turn is `(index in the run or None, new role or None)`."""

    cost: int
    audit: str
    turns: list[tuple[int | None, str | None]]


def repair_runs(runs: Sequence[Run]) -> list[Repair]:
    """Return the minimum-cost repair of each run, breaking ties by the ASCII order of the audit string."""
    grammar = build_re_pair_grammar([run.symbols for run in runs], END + 1)
    terminal_transitions = _best_terminal_transitions()
    matrices = _compute_symbol_matrices(grammar, terminal_transitions)
    via_states = matrices["via"].tobytes()

    def backtrack(root: int, run: Run) -> Repair:
        stack = [(root, run.before, run.after)]
        audit = []
        turns = []
        turn_index = 0
        while stack:
            symbol, start, end = node = stack.pop()
            if symbol > END:
                (left, right), via = (
                    grammar.rules[symbol - END - 1],
                    via_states[(symbol * _NUM_STATES + start) * _NUM_STATES + end],
                )
                stack += (right, via, end), (left, start, via)
                continue
            for edit, role in terminal_transitions[node][1]:
                audit.append(edit)
                if edit != DELETE:
                    turns.append((None if edit == INSERT else turn_index, role))
            turn_index += 1
        return Repair(
            int(matrices["cost"][root, run.before, run.after]), "".join(audit), turns
        )

    return list(map(backtrack, grammar.roots, runs))


def transfer_matrices(sequences: Sequence[bytes]) -> list[bytes]:
    """Return the packed transfer matrix of each symbol sequence."""
    grammar = build_re_pair_grammar(sequences, END + 1)
    return [
        matrix.tobytes()
        for matrix in _compute_symbol_matrices(grammar, _best_terminal_transitions())[
            grammar.roots
        ]
    ]


def chain_product(packed: Sequence[bytes]) -> bytes:
    """Multiply the packed matrices of consecutive runs into a single packed matrix."""
    return reduce(_min_plus_multiply, _unpack_matrices(packed)).tobytes()


def chain_states(
    packed: Sequence[bytes], before: int, after: int
) -> list[tuple[int, int]]:
    """Return the start and end state of each run on the optimal path through consecutive runs."""
    _, *prefix_products = accumulate(_unpack_matrices(packed), _min_plus_multiply)
    end_states = [after]
    for prefix_product in reversed(prefix_products):
        end_states.append(int(prefix_product["via"][0, before, end_states[-1]]))
    return list(zip([before, *end_states[:0:-1]], reversed(end_states), strict=True))


def _unpack_matrices(packed: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), _ENTRY_DTYPE).reshape(
        -1, 1, _NUM_STATES, _NUM_STATES
    )


def _compute_symbol_matrices(
    grammar: Grammar,
    terminal_transitions: dict[tuple[int, int, int], tuple[int, list[Step]]],
) -> np.ndarray:
    """Compute the transfer matrix of every symbol bottom-up, vectorized over each level of rules."""
    matrices = np.zeros(
        (grammar.terminals + len(grammar.rules), _NUM_STATES, _NUM_STATES), _ENTRY_DTYPE
    )
    matrices["cost"] = _INFINITE_COST
    for symbol, start in product(range(END + 1), range(_NUM_STATES)):
        paths = {
            end: terminal_transitions[symbol, start, end]
            for end in range(_NUM_STATES)
            if (symbol, start, end) in terminal_transitions
        }
        for rank, (_, end, cost) in enumerate(
            sorted((steps, end, cost) for end, (cost, steps) in paths.items())
        ):
            matrices[symbol, start, end] = cost, rank, 0
    rules = np.array(grammar.rules, np.int64)
    for level in map(np.array, grammar.levels()):
        left, right = rules[level - grammar.terminals].T
        matrices[level] = _min_plus_multiply(matrices[left], matrices[right])
    return matrices


def _min_plus_multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the batched min-plus product of two stacks of matrices."""
    costs = left["cost"][:, :, :, None] + right["cost"][:, None, :, :]
    via = (costs * _NUM_STATES + left["rank"][:, :, :, None]).argmin(axis=2)
    best_left = np.take_along_axis(left, via, 2)
    best_right = np.take_along_axis(right, via, 1)
    products = np.empty(left.shape, _ENTRY_DTYPE)
    products["cost"], products["via"] = (
        np.minimum(best_left["cost"] + best_right["cost"], _INFINITE_COST),
        via,
    )
    products["rank"] = (
        (best_left["rank"] * _NUM_STATES + best_right["rank"])
        .argsort(axis=2)
        .argsort(axis=2)
    )
    return products


def _best_terminal_transitions() -> dict[tuple[int, int, int], tuple[int, list[Step]]]:
    """Map each feasible `(terminal, start state, end state)` to its minimum cost and edit steps."""
    best = {}
    for symbol, start in product(range(END + 1), range(_NUM_STATES)):
        for end, steps in _enumerate_edits(symbol, start):
            stays_truncated = TRUNCATED <= symbol < WORTHLESS and steps[-1][0] != DELETE
            candidate = (
                sum(EDIT_COSTS[edit] for edit, _ in steps)
                + TRUNCATED_COST * stays_truncated,
                steps,
            )
            best[symbol, start, end] = min(
                candidate, best.get((symbol, start, end), candidate)
            )
    return best


def _enumerate_edits(symbol: int, state: int) -> Iterator[tuple[int, list[Step]]]:
    """Yield `(end state, steps)` for up to two inserts followed by an edit of the turn itself.

    A third insert would only return to the state reached by the first.
    """
    role_initial = f"?{ROLE_INITIALS}"[symbol % TRUNCATED]
    inserts = []
    for _ in range(3):
        expected_role = "assistant" if state == AFTER_USER else "user"
        if symbol != END:
            yield state, [*inserts, (DELETE, None)]
        elif state in (CLOSED, AFTER_ASSISTANT):
            yield CLOSED, inserts
        if symbol < WORTHLESS:
            yield _TRANSITIONS[state, expected_role[0]], [
                *inserts,
                (REROLE, expected_role),
            ]
            if (state, role_initial) in _TRANSITIONS:
                yield _TRANSITIONS[state, role_initial], [*inserts, (KEEP, None)]
        state = _TRANSITIONS[state, expected_role[0]]
        inserts = [*inserts, (INSERT, expected_role)]
