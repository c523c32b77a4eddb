"""Incremental sync cursors tracked per account, parent or table.

The number of cursors grows with the number of scopes in the data, so they are stored in a table and joined,
never collected to the driver. A row's `state_key` is a prefix such as `departments/` followed by the scope.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    struct,
    substr,
    when,
)

from tableferry.operators.lookups import join_lookup

CURSOR_SCHEMA = (
    "state_key string, cursor_at timestamp, last_id bigint, page_token string"
)


def state_key(prefix: str | Column, scope_col: str) -> Column:
    """Build a cursor's state key from the prefix and the value of `scope_col`."""
    return concat(lit(prefix), col(scope_col))


def filter_cursors_by_prefix(
    cursors_df: DataFrame, prefix: str, scope_col: str
) -> DataFrame:
    """Return the cursors whose key starts with `prefix`, with the rest of the key as `scope_col`."""
    key = col("state_key")
    scope = substr(key, lit(len(prefix) + 1)).alias(scope_col)
    return cursors_df.where(key.startswith(prefix)).select(scope, "*").drop("state_key")


def add_cursor_time(
    df: DataFrame, cursors_df: DataFrame, prefix: str, scope_col: str, alias: str
) -> DataFrame:
    """Add each row's cursor timestamp as the column `alias`, or null if its scope has no cursor."""
    times_df = filter_cursors_by_prefix(cursors_df, prefix, scope_col).select(
        scope_col, col("cursor_at").alias(alias)
    )
    return join_lookup(df, times_df, scope_col, "left")


def filter_newer_than_cursor(
    df: DataFrame, cursors_df: DataFrame, prefix: str, scope_col: str, time_col: str
) -> DataFrame:
    """Return rows with a timestamp strictly after their scope's cursor. Scopes without one have no lower bound."""
    is_newer = coalesce(col(time_col) > col("cursor_at"), isnotnull(time_col))
    return (
        add_cursor_time(df, cursors_df, prefix, scope_col, "cursor_at")
        .where(is_newer)
        .drop("cursor_at")
    )


def filter_new_children(
    parents_df: DataFrame,
    children_df: DataFrame,
    cursors_df: DataFrame,
    prefix: str,
    parent_id_col: str,
    time_col: str,
) -> DataFrame:
    """Return the child rows of the given parents that are newer than their parent's cursor."""
    matched_df = join_lookup(
        children_df, parents_df.select(parent_id_col).distinct(), parent_id_col, "semi"
    )
    return filter_newer_than_cursor(
        matched_df, cursors_df, prefix, parent_id_col, time_col
    )


def backfill_new_tables(
    df: DataFrame,
    cursors_df: DataFrame,
    prefix: str,
    table_col: str,
    time_col: str,
    initial_time: datetime,
) -> DataFrame:
    """Filter a multi-table feed, resuming known tables from their cursors and backfilling new ones.

    New tables start from `initial_time`. Adds `read_from` and `sync_mode`, which is `resume` or `backfill`.
    """
    sync_cols = {
        "read_from": coalesce("cursor_at", lit(initial_time)),
        "sync_mode": when(isnull("cursor_at"), "backfill").otherwise("resume"),
    }
    sync_df = (
        add_cursor_time(df, cursors_df, prefix, table_col, "cursor_at")
        .withColumns(sync_cols)
        .drop("cursor_at")
    )
    return sync_df.where(col(time_col) > col("read_from"))


def advance_cursors(
    cursors_df: DataFrame,
    df: DataFrame,
    key: Column,
    time_col: str,
    id_col: str | None = None,
) -> DataFrame:
    """Advance each cursor to the maximum (timestamp, id) of its rows. Cursors never move backward.

    Args:
        cursors_df: All saved cursors. Those with no matching rows are returned unchanged.
        df: The rows that were read. Rows with a null timestamp advance nothing, but a new key gets an empty cursor.
        key: The expression for a row's state key.
        time_col: The timestamp column of `df`.
        id_col: The tie-breaker column for equal timestamps, if the cursor tracks one.

    Returns:
        The updated cursors, with an `advanced` column that flags those that moved.
    """
    last_id = col(id_col) if id_col else lit(None).cast("bigint")
    latest = F.max(
        when(
            isnotnull(time_col),
            struct(col(time_col).alias("cursor_at"), last_id.alias("last_id")),
        )
    )
    watermarks_df = df.groupBy(key.alias("state_key")).agg(latest.alias("_mark"))
    watermark = col("_mark")
    saved_cursor = struct("cursor_at", "last_id")
    has_advanced = watermark.isNotNull() & (watermark > saved_cursor)
    return (
        cursors_df.join(watermarks_df, "state_key", "full")
        .withColumns(
            {
                "_mark": when(has_advanced, watermark).otherwise(saved_cursor),
                "advanced": has_advanced,
            }
        )
        .select("state_key", "_mark.*", "page_token", "advanced")
    )


def update_page_tokens(
    cursors_df: DataFrame, df: DataFrame, key: Column, token: Column
) -> DataFrame:
    """Set the page token of each row's cursor, or clear it where `token` is null. Keys must be unique."""
    tokens_df = df.select(
        key.alias("state_key"), struct(token.alias("token")).alias("_new")
    )
    page_token = when(isnull("_new"), col("page_token")).otherwise(col("_new.token"))
    return (
        cursors_df.join(tokens_df, "state_key", "full")
        .withColumn("page_token", page_token)
        .drop("_new")
    )
