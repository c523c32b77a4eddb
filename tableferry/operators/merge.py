"""Upsert, update and delete operations on keyed tables. Each operation returns the updated table.

Deletes are soft: the row keeps its values and has `_deleted` set to true.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    max_by,
    raise_error,
    struct,
    when,
)

from tableferry.errors import IncompleteKeyError
from tableferry.execution import stage
from tableferry.functions.keys import has_null_key, row_id
from tableferry.operators.key_sets import KeySet
from tableferry.operators.lookups import join_lookup
from tableferry.operators.schema import evolve_schema
from tableferry.specs import DELETED, ROW_ID, SYNCED_AT, TableSpec, quoted


def get_latest_records(
    df: DataFrame, key: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest full record per key by the `order` columns, plus any additional per-key aggregates.

    Uses an aggregation rather than a window, so each task reduces a hot key to one row before the shuffle.
    """
    values = struct(*(quoted(name) for name in df.columns if name not in key))
    latest_df = df.groupBy(*key).agg(
        max_by(values, struct(*order)).alias("_winner"), *aggregates
    )
    return latest_df.select(*key, "_winner.*", *latest_df.columns[len(key) + 1 :])


def require_complete_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Validate the key columns. A missing column raises immediately; a null value raises at execution time."""
    if missing_columns := [name for name in key if name not in df.columns]:
        raise IncompleteKeyError(f"the key columns {missing_columns} are not given")
    null_key_error = when(
        has_null_key(key), raise_error(f"incomplete key: a null in {', '.join(key)}")
    )
    # Emit the key from a generator so that a null filter inferred from a later join is not pushed below the check.
    checked_key = inline(array(null_key_error.otherwise(struct(*key))))
    return (
        df.select("*", checked_key)
        .drop(*(df[name] for name in key))
        .select(*map(quoted, df.columns))
    )


def add_sync_metadata(
    df: DataFrame, synced_at: datetime | Column, **labels: str | Column
) -> DataFrame:
    """Add `_deleted` (false), `_synced_at` and any label columns, such as a batch id or source."""
    metadata = {DELETED: False, SYNCED_AT: synced_at, **labels}
    return df.withColumns({name: lit(value) for name, value in metadata.items()})


def upsert(target: DataFrame | None, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert new rows and replace existing ones, including soft-deleted rows. Keys in `batch` must be unique.

    Only the key columns of `batch` are joined, so a small batch can avoid shuffling a large target.
    """
    if target is None:
        return batch
    target, batch = evolve_schema(target, batch)
    return batch.unionByName(target.join(batch.select(*key), list(key), "left_anti"))


def upsert_if_newer(
    target: DataFrame | None, batch: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Upsert into a table that stores its `order` columns, so late-arriving rows never overwrite newer ones.

    Only target rows whose keys may be in the batch are shuffled and compared. Keys must not be null.
    """
    if target is None:
        return get_latest_records(batch, key, order)
    batch = stage(batch)
    keys = KeySet(batch, key)
    return get_latest_records(
        batch.unionByName(keys.candidates(target)), key, order
    ).unionByName(keys.ruled_out(target))


def keyless_upsert(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert into a table without a primary key, deduplicating on `_row_id`, a hash of the row's values.

    Columns whose names start with an underscore are metadata and are excluded from the hash.
    """

    def add_row_id(df: DataFrame) -> DataFrame:
        return df.withColumn(
            ROW_ID, row_id(name for name in df.columns if not name.startswith("_"))
        )

    if target is None:
        return add_row_id(batch).dropDuplicates([ROW_ID])
    evolved_target, batch = evolve_schema(target, stage(batch))
    if not set(target.dtypes) <= set(evolved_target.dtypes):
        # Widening a column changes the string that is hashed, so recompute the row ids.
        evolved_target = add_row_id(evolved_target)
    return upsert(evolved_target, add_row_id(batch).dropDuplicates([ROW_ID]), [ROW_ID])


def to_history_spec(spec: TableSpec, version_col: str) -> TableSpec:
    """Return a spec that retains every version of a row by adding the version column to the key."""
    return (
        spec if version_col in spec.key else replace(spec, key=(*spec.key, version_col))
    )


def soft_delete(
    target: DataFrame, keys_df: DataFrame, key: Sequence[str], synced_at: datetime
) -> DataFrame:
    """Soft-delete the rows with the given keys. Unmatched and duplicate keys are ignored."""
    marked_df = _mark(target, keys_df, key)
    return _set_columns_where(
        marked_df, col("_marked") & ~col(DELETED), {DELETED: True}, synced_at
    ).drop("_marked")


def soft_truncate(target: DataFrame, synced_at: datetime) -> DataFrame:
    """Soft-delete all rows."""
    return _set_columns_where(target, ~col(DELETED), {DELETED: True}, synced_at)


def update_by_keys(
    target: DataFrame,
    keys_df: DataFrame,
    key: Sequence[str],
    values: Mapping[str, Any],
    synced_at: datetime,
) -> DataFrame:
    """Set columns to `values` in the rows with the given keys. Does not insert rows or restore deleted ones."""
    return _set_columns_where(
        _mark(target, keys_df, key), col("_marked"), values, synced_at
    ).drop("_marked")


def resolve_keys(
    df: DataFrame, selection: Column | DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the full keys of the rows that match a predicate or a DataFrame of partial keys."""
    if isinstance(selection, Column):
        return df.where(selection).select(*key)
    return join_lookup(df, selection.distinct(), selection.columns, "semi").select(*key)


def update_where(
    target: DataFrame,
    selection: Column | DataFrame,
    key: Sequence[str],
    values: Mapping[str, Any],
    synced_at: datetime,
) -> DataFrame:
    """Resolve a predicate or partial keys to full keys, and update those rows."""
    return update_by_keys(
        target, resolve_keys(target, selection, key), key, values, synced_at
    )


def delete_where(
    target: DataFrame,
    selection: Column | DataFrame,
    key: Sequence[str],
    synced_at: datetime,
) -> DataFrame:
    """Resolve a predicate or partial keys to full keys, and soft-delete those rows."""
    return soft_delete(target, resolve_keys(target, selection, key), key, synced_at)


def _mark(target: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    marked_keys = (
        require_complete_key(keys_df, key)
        .select(*key)
        .distinct()
        .withColumn("_marked", lit(True))
    )
    return target.join(marked_keys, list(key), "left")


def _set_columns_where(
    df: DataFrame, condition: Column, values: Mapping[str, Any], synced_at: datetime
) -> DataFrame:
    return df.withColumns(
        {
            name: when(condition, lit(value).cast(df.schema[name].dataType)).otherwise(
                df[name]
            )
            for name, value in {**values, SYNCED_AT: synced_at}.items()
        }
    )
