"""Traverse pagination chains in which each page holds the token of the next page."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    flatten,
    isnotnull,
    lit,
    posexplode,
)

from tableferry.execution import broadcast_if_small, stage

# Scopes with at most this many links are collected into a single row (a few megabytes) and traversed sequentially.
MAX_LINKS_PER_ROW = 100_000
_STEPS_PER_CHECK = 4


def walk_chains(
    starts_df: DataFrame,
    links_df: DataFrame,
    scope: Sequence[str],
    max_links_per_row: int = MAX_LINKS_PER_ROW,
) -> DataFrame:
    """Return the page tokens in each chain, stopping at a token with no successor or at a cycle.

    Most scopes have few pages, so their links are collected into one row and traversed there. Larger scopes
    are never collected: they are traversed with joins, in O(log n) iterations for a chain of length n.

    Args:
        starts_df: One row per chain: the scope, any non-null labels, and its first `page_token`.
        links_df: The `next_token` for each scope and `page_token`. It is scanned multiple times.
        scope: The columns within which tokens are unique.
        max_links_per_row: The maximum number of links for which a scope is collected into one row.

    Returns:
        The columns of `starts_df` once per visited `page_token`, with its zero-based `position`.
    """
    scope = list(scope)
    links_df = links_df.where(isnotnull("next_token")).select(
        *scope, "page_token", "next_token"
    )
    large_scopes = (
        links_df.groupBy(*scope)
        .count()
        .where(col("count") > max_links_per_row)
        .select(*scope)
    )
    if large_scopes.isEmpty():
        return _walk_collected_links(starts_df, links_df, scope)
    large_scopes = broadcast_if_small(stage(large_scopes))
    small_df = _walk_collected_links(
        starts_df.join(large_scopes, scope, "anti"),
        links_df.join(large_scopes, scope, "anti"),
        scope,
    )
    large_df = _walk_by_pointer_doubling(
        starts_df.join(large_scopes, scope, "semi"),
        links_df.join(large_scopes, scope, "semi"),
        scope,
    )
    return small_df.unionByName(large_df)


def _walk_collected_links(
    starts_df: DataFrame, links_df: DataFrame, scope: list[str]
) -> DataFrame:
    @arrow_udf("array<string>")
    def build_paths(start_tokens: pa.Array, pairs: pa.Array) -> pa.Array:
        token_lists = (
            () if tokens is None else tokens
            for tokens in pairs.to_numpy(zero_copy_only=False)
        )
        successors = (
            dict(zip(tokens[::2], tokens[1::2], strict=True)) for tokens in token_lists
        )
        return pa.array(
            map(list, map(_path, start_tokens.to_pylist(), successors)),
            pa.list_(pa.string()),
        )

    pairs_df = links_df.groupBy(*scope).agg(
        flatten(collect_list(array("page_token", "next_token"))).alias("_pairs")
    )
    chain_cols = [name for name in starts_df.columns if name != "page_token"]
    visits = posexplode(build_paths("page_token", "_pairs")).alias(
        "position", "page_token"
    )
    return starts_df.join(pairs_df, scope, "left").select(*chain_cols, visits)


def _path(token: str | None, successors: Mapping[str, str]) -> Iterator[str]:
    seen = {None}
    while token not in seen:
        seen.add(token)
        yield token
        token = successors.get(token)


def _walk_by_pointer_doubling(
    starts_df: DataFrame, links_df: DataFrame, scope: list[str]
) -> DataFrame:
    """Traverse chains by pointer doubling, with one join per iteration.

    `state_df` holds two row types. A *visit* has a `position` and is one of a chain's first `stride` tokens. A
    *jump* has an `_origin` that is `stride` links before its token. Advancing every row by the jump from its
    token yields the next `stride` visits and jumps of twice the length.
    """
    position = col("position")
    is_visit = isnotnull("position")
    first_visits_df = starts_df.withColumn("position", lit(0).cast("bigint"))
    state_df = first_visits_df.unionByName(
        links_df.toDF(*scope, "_origin", "page_token"), allowMissingColumns=True
    )
    for step in count(1):
        stride = 2 ** (step - 1)
        jumps_df = (
            state_df.where(~is_visit)
            .select(*scope, "_origin", "page_token")
            .toDF(*scope, "_from", "page_token")
        )
        next_df = (
            state_df.withColumnRenamed("page_token", "_from")
            .join(jumps_df, [*scope, "_from"])
            .drop("_from")
        )
        state_df = next_df.withColumn("position", position + stride).unionByName(
            state_df.where(is_visit)
        )
        if step % _STEPS_PER_CHECK:
            state_df = stage(state_df)
            continue
        # Keep only the first visit to each token so that cyclic chains terminate.
        state_df = stage(
            state_df.groupBy(*starts_df.columns, "_origin").agg(
                F.min(position).alias("position")
            )
        )
        if state_df.where(position == 2 * stride - 1).isEmpty():
            return state_df.where(is_visit).drop("_origin")
