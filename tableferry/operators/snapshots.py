"""Operators for sources that provide full exports or row versions instead of a change log.

All exports are passed in a single DataFrame, with a timestamp column identifying each row's export.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    size,
    struct,
    when,
)

from tableferry.execution import BROADCAST_LIMIT_BYTES
from tableferry.functions.keys import has_null_key
from tableferry.operators.changes import DELETE, UPDATE, UPSERT
from tableferry.operators.key_sets import KeySet
from tableferry.operators.lookups import join_lookup
from tableferry.operators.merge import get_latest_records, upsert
from tableferry.operators.numbering import assign_ids
from tableferry.specs import DELETED, SYNCED_AT


def get_snapshot_as_of(
    versions: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    visible_at_col: str,
    as_of: datetime,
) -> DataFrame:
    """Return a point-in-time snapshot: the latest version of each row that was visible at `as_of`."""
    return get_latest_records(versions.where(col(visible_at_col) <= as_of), key, order)


def filter_changed_key_versions(
    versions: DataFrame,
    key: Sequence[str],
    is_new: Column,
    broadcast_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Return all versions of the keys that have a new version, to avoid shuffling unchanged keys.

    Old versions of a changed key are kept because one of them may still be the latest. If there are too many changed
    keys to broadcast, the result also includes some unchanged keys, each with all of its versions.
    """
    # Wrap the key in a struct for null-safe matching.
    keyed_df = versions.withColumn("_key", struct(*key))
    return (
        KeySet(keyed_df.where(is_new), ["_key"], broadcast_bytes)
        .candidates(keyed_df)
        .drop("_key")
    )


def full_refresh(
    target: DataFrame | None,
    exports: DataFrame,
    key: Sequence[str],
    time_col: str,
    order: Sequence[str],
) -> DataFrame:
    """Apply any number of exports in a single pass, as if truncating and reloading the table from each in order.

    Each key takes its values and `_synced_at` from the latest export that contains it, and is soft-deleted
    unless that is the most recent export. Rows with a null key column are skipped.
    """
    latest_df = get_latest_records(
        exports.where(~has_null_key(key)), key, [time_col, *order]
    ).drop(*order)
    merged_df = upsert(
        target,
        latest_df.withColumnRenamed(time_col, SYNCED_AT).withColumn(
            DELETED, lit(False)
        ),
        key,
    )
    latest_export_time = exports.select(F.max(time_col)).scalar()
    return merged_df.withColumn(
        DELETED, coalesce(col(SYNCED_AT) < latest_export_time, col(DELETED))
    )


def track_first_seen(
    target: DataFrame | None,
    exports: DataFrame,
    key: Sequence[str],
    time_col: str,
    order: Sequence[str],
) -> DataFrame:
    """Merge new exports into a table that records when, and in how many exports, each key was observed.

    Adds `first_seen_at`, `last_seen_at` and `runs_seen`. Other columns come from the key's latest record.
    """
    deduped_df = (
        get_latest_records(exports.where(~has_null_key(key)), [*key, time_col], order)
        .drop(*order)
        .withColumns({"first_seen_at": col(time_col), "runs_seen": lit(1)})
        .withColumnRenamed(time_col, "last_seen_at")
    )
    combined_df = deduped_df if target is None else deduped_df.unionByName(target)
    renamed_df = combined_df.withColumnsRenamed(
        {"first_seen_at": "_first", "runs_seen": "_runs"}
    )
    aggregates = (
        F.min("_first").alias("first_seen_at"),
        F.sum("_runs").alias("runs_seen"),
    )
    return get_latest_records(renamed_df, key, ["last_seen_at"], *aggregates).drop(
        "_first", "_runs"
    )


def diff_exports(
    exports: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
    time_col: str,
    order: Sequence[str],
) -> DataFrame:
    """Build a change log by diffing consecutive full exports, starting from an empty table.

    Each change has the timestamp of the export in which it was detected, and that export's number as its `seq`.
    """
    numbered_exports = assign_ids(
        exports.select(time_col).distinct(), [time_col], "seq"
    )
    next_exports = numbered_exports.select(
        (col("seq") - 1).alias("seq"), col(time_col).alias("_next_export")
    )
    export_lookup = numbered_exports.join(next_exports, "seq", "left")
    valid_df = exports.where(~has_null_key(key)).select(
        *key, time_col, *compare_cols, *order
    )

    # After deduplication each key has at most one row per export, which bounds the window partition size.
    key_window = Window.partitionBy(*key).orderBy("seq")
    seq = col("seq")
    changed_cols = (
        when(~col(name).eqNullSafe(lag(name).over(key_window)), name)
        for name in compare_cols
    )
    diff_df = join_lookup(
        get_latest_records(valid_df, [*key, time_col], order), export_lookup, time_col
    ).withColumns(
        {
            "_was_there": lag(seq).over(key_window).eqNullSafe(seq - 1),
            "_stays": lead(seq).over(key_window).eqNullSafe(seq + 1),
            "_differing": array_compact(array(*changed_cols)),
        }
    )

    write_op = when(~col("_was_there"), UPSERT).when(size("_differing") > 0, UPDATE)
    delete_op = when(~col("_stays") & isnotnull("_next_export"), DELETE)
    ops = array_compact(array(write_op, delete_op))
    is_delete = col("op") == DELETE
    return diff_df.withColumn("op", explode(ops)).select(
        when(is_delete, seq + 1).otherwise(seq).alias("seq"),
        when(is_delete, col("_next_export")).otherwise(col(time_col)).alias(time_col),
        "op",
        *key,
        *(when(~is_delete, col(name)).alias(name) for name in compare_cols),
        when(col("op") == UPDATE, col("_differing")).alias("set_columns"),
    )
