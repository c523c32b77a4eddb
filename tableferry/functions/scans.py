"""Stateful scans over the tokens of a string in a single column expression, e.g. to track bracket depth."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    concat,
    element_at,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    sqrt,
    transform,
)

from tableferry.functions.binding import evaluate_once

_MIN_CHUNK_SIZE = 16


def scan_tokens(
    text: Column,
    pattern: str,
    update_state: Callable[[Column, Column], Column],
    emit: Callable[..., Column],
) -> Column:
    """Return an array of `emit(token, state_before, state_after, index)` for each match of the pattern.

    The state is an integer that starts at 0. `update_state(state, token)` returns the next state.
    """

    def scan(tokens: Column) -> Column:
        def emit_tokens(states: Column) -> Column:
            return transform(
                tokens, lambda token, i: emit(token, states[i], states[i + 1], i)
            )

        return evaluate_once(_scan_states(tokens, update_state), emit_tokens)

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), scan)


def _scan_states(
    tokens: Column, update_state: Callable[[Column, Column], Column]
) -> Column:
    """Compute the running states in chunks, because each `aggregate` step copies its whole accumulator."""
    token_count = greatest(array_size(tokens), lit(1))
    chunk_size = greatest(sqrt(token_count).cast("int"), lit(_MIN_CHUNK_SIZE))

    def append_state(states: Column, token: Column) -> Column:
        return concat(states, array(update_state(element_at(states, -1), token)))

    def append_chunk(chunks: Column, start: Column) -> Column:
        states = aggregate(
            F.slice(tokens, start, chunk_size),
            F.slice(element_at(chunks, -1), -1, 1),
            append_state,
        )
        return concat(chunks, array(F.slice(states, 2, chunk_size)))

    return flatten(
        aggregate(sequence(lit(1), token_count, chunk_size), lit([[0]]), append_chunk)
    )
