"""Re-Pair compression (Larsson and Moffat, 2000): build one grammar of binary rules shared by many sequences."""

import heapq
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

Pair = tuple[int, int]

_BOUNDARY = -1


class Grammar(NamedTuple):
    """A grammar where symbols below `terminals` are terminals and `terminals + n` expands to the pair `rules[n]`.

    Rules refer only to earlier symbols. Expanding `roots[n]` yields sequence `n`.
    """

    terminals: int
    rules: list[Pair]
    roots: list[int]

    def levels(self) -> list[list[int]]:
        """Group the nonterminals by height, so that each group depends only on terminals and earlier groups."""
        heights = [0] * self.terminals
        groups = defaultdict(list)
        for symbol, (left, right) in enumerate(self.rules, self.terminals):
            heights.append(max(heights[left], heights[right]) + 1)
            groups[heights[symbol]].append(symbol)
        return [groups[height] for height in sorted(groups)]


def build_re_pair_grammar(
    sequences: Sequence[Sequence[int]], num_terminals: int
) -> Grammar:
    """Replace the most frequent adjacent pair with a new symbol until no pair repeats across the sequences.

    The remaining symbols of each sequence are then combined into a balanced binary tree. Sequences must be non-empty.
    """
    index = _PairIndex(sequences)
    rules = []
    roots = []
    while pair := index.most_frequent():
        index.replace(pair, num_terminals + len(rules))
        rules.append(pair)
    for start in index.starts:
        remaining = index.read(start)
        while len(remaining) > 1:
            next_symbol = num_terminals + len(rules)
            pairs = list(zip(remaining[::2], remaining[1::2], strict=False))
            rules += pairs
            remaining = [
                *range(next_symbol, next_symbol + len(pairs)),
                *remaining[2 * len(pairs) :],
            ]
        roots += remaining
    return Grammar(num_terminals, rules, roots)


class _PairIndex:
    """Sequences stored as one doubly linked list, with each pair's positions and a priority queue of repeated pairs."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.starts, self._symbols = [], [_BOUNDARY]
        for sequence in sequences:
            self.starts.append(len(self._symbols))
            self._symbols += [*sequence, _BOUNDARY]
        self._next = list(range(1, len(self._symbols) + 1))
        self._previous = list(range(-1, len(self._symbols) - 1))
        self._places: dict[Pair, set[int]] = defaultdict(set)
        self._queue: list[tuple[int, int, Pair]] = []
        for pos, pair in enumerate(pairwise(self._symbols)):
            self._places[pair].add(pos)
        for pair in self._places:
            self._enqueue(pair)

    def most_frequent(self) -> Pair | None:
        """Pop the most frequent pair, or return None if none repeats. A queued pair's count can only decrease."""
        while self._queue:
            neg_count, _, pair = heapq.heappop(self._queue)
            if len(self._places[pair]) == -neg_count:
                return pair
            self._enqueue(pair)
        return None

    def replace(self, pair: Pair, symbol: int) -> None:
        """Replace every occurrence of `pair` with `symbol`, resolving overlaps from left to right."""
        symbols, positions, (left, right), new_pairs = (
            self._symbols,
            self._places,
            pair,
            set(),
        )
        for pos in sorted(positions[pair]):
            if pos not in positions[pair]:
                continue
            prev_pos = self._previous[pos]
            right_pos = self._next[pos]
            next_pos = self._next[right_pos]
            positions[symbols[prev_pos], left].discard(prev_pos)
            positions[right, symbols[next_pos]].discard(right_pos)
            symbols[pos], self._next[pos], self._previous[next_pos] = (
                symbol,
                next_pos,
                pos,
            )
            for start, new_pair in (
                (prev_pos, (symbols[prev_pos], symbol)),
                (pos, (symbol, symbols[next_pos])),
            ):
                positions[new_pair].add(start)
                new_pairs.add(new_pair)
        del positions[pair]
        for new_pair in new_pairs:
            self._enqueue(new_pair)

    def read(self, pos: int) -> list[int]:
        """Return the symbols from `pos` to the end of its sequence."""
        symbols = []
        while self._symbols[pos] != _BOUNDARY:
            symbols.append(self._symbols[pos])
            pos = self._next[pos]
        return symbols

    def _enqueue(self, pair: Pair) -> None:
        # Break frequency ties in favor of older symbols to keep the grammar shallow.
        if len(self._places[pair]) > 1 and _BOUNDARY not in pair:
            heapq.heappush(self._queue, (-len(self._places[pair]), max(pair), pair))
