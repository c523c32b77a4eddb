"""Apply an ordered change log of upserts, partial updates, soft deletes and truncates.

A change log has the table's columns plus three metadata columns: `op`, `seq` (the order of the changes) and
`set_columns` (the columns an update supplies, which distinguishes "set to null" from "omitted").

The log is not replayed. A key's final state depends only on its last upsert, its last delete and the last
change to each column, and each of those is a max aggregate. The *net change* per key is therefore a single
aggregation that supports map-side partial aggregation and is unaffected by row order, partitioning or duplicates.
"""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from tableferry.functions.keys import has_null_key
from tableferry.operators.merge import require_complete_key
from tableferry.operators.quality import ValidationResult, quarantine
from tableferry.specs import DELETED, SYNCED_AT, TableSpec

UPSERT = "upsert"
UPDATE = "update"
DELETE = "delete"
TRUNCATE = "truncate"
CHECKPOINT = "checkpoint"


def is_op(*ops: str) -> Column:
    """Return whether a change is one of the given operations."""
    return col("op").isin(*ops)


def is_row_change() -> Column:
    """Return whether a change is row-level and therefore requires a key."""
    return is_op(UPSERT, UPDATE, DELETE)


def last_seq_for_op(op: str) -> Column:
    """Return an aggregate expression for the highest `seq` of the given operation."""
    return F.max(when(is_op(op), col("seq")))


def validate_change_keys(log_df: DataFrame, spec: TableSpec) -> ValidationResult:
    """Quarantine upserts, updates and deletes that have a null key column."""
    return quarantine(log_df, {"missing_key": is_row_change() & has_null_key(spec.key)})


def net_changes(log_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Reduce a log to one row per key, failing on a change with an incomplete key.

    Returns:
        The key; `_upsert_seq` and `_delete_seq`; and for each other column a struct of the `seq` and `value`
        of the last change that set it. All are null where there was no such change.
    """
    is_upsert = is_op(UPSERT)
    is_update = is_op(UPDATE)
    set_columns = col("set_columns")
    seq = col("seq")

    def get_last_write(name: str) -> Column:
        sets_column = is_upsert | (is_update & array_contains(set_columns, name))
        return F.max(when(sets_column, struct(seq, col(name).alias("value")))).alias(
            name
        )

    return (
        require_complete_key(log_df.where(is_row_change()), spec.key)
        .groupBy(*spec.key)
        .agg(
            last_seq_for_op(UPSERT).alias("_upsert_seq"),
            last_seq_for_op(DELETE).alias("_delete_seq"),
            *map(get_last_write, spec.value_columns),
        )
    )


def merge_net_changes(
    left_df: DataFrame | None, right_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Merge the net changes of two log segments. The segments may overlap and be in any order."""
    if left_df is None:
        return right_df
    max_exprs = (
        F.max(name).alias(name) for name in right_df.columns if name not in spec.key
    )
    return left_df.unionByName(right_df).groupBy(*spec.key).agg(*max_exprs)


def apply_net_changes(
    target_df: DataFrame,
    net_df: DataFrame,
    spec: TableSpec,
    truncate_seq: Column | int | None,
    synced_at: datetime,
) -> DataFrame:
    """Apply net changes and the log's last truncate, if any, to the table snapshot that precedes the log."""
    stored = {
        name: col(f"stored.{name}")
        for name in (*spec.value_columns, DELETED, SYNCED_AT)
    }
    last_writes = {name: col(f"net.{name}") for name in spec.value_columns}
    is_set = {name: last_write.isNotNull() for name, last_write in last_writes.items()}
    is_upserted = isnotnull("_upsert_seq")
    is_deleted = _is_deleted_after_changes(truncate_seq) | (
        ~is_upserted & stored[DELETED]
    )
    is_modified = reduce(
        or_, is_set.values(), is_upserted | (is_deleted != stored[DELETED])
    )
    return (
        target_df.alias("stored")
        .join(net_df.alias("net"), list(spec.key), "full")
        .where(is_upserted | stored[DELETED].isNotNull())
        .select(
            *spec.key,
            *(
                when(is_set[name], last_write["value"])
                .otherwise(stored[name])
                .alias(name)
                for name, last_write in last_writes.items()
            ),
            is_deleted.alias(DELETED),
            when(is_modified, lit(synced_at))
            .otherwise(stored[SYNCED_AT])
            .alias(SYNCED_AT),
        )
    )


def apply_changes(
    target_df: DataFrame, log_df: DataFrame, spec: TableSpec, synced_at: datetime
) -> DataFrame:
    """Return the table with all changes in the log applied in `seq` order.

    An upsert inserts or replaces a row and clears its deleted flag. An update sets the specified columns of an
    existing row, even a soft-deleted one. A delete soft-deletes one row, and a truncate soft-deletes every row
    that exists at that point. Any other operation is ignored.
    """
    return apply_net_changes(
        target_df,
        net_changes(log_df, spec),
        spec,
        _last_truncate_seq(log_df),
        synced_at,
    )


def apply_updates(
    target_df: DataFrame, log_df: DataFrame, spec: TableSpec, synced_at: datetime
) -> DataFrame:
    """Apply only the log's partial updates. Supplied columns change, and no row is inserted or undeleted."""
    return apply_net_changes(
        target_df, net_changes(log_df.where(is_op(UPDATE)), spec), spec, None, synced_at
    )


def compact_changes(log_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Summarize the net effect of a change log on each key.

    Returns:
        The key; `replaces`, whether the row is upserted; `set_columns` and their values; `ends_deleted`;
        and `changes`, the number of distinct changes compacted into the row.
    """
    counts_df = (
        log_df.where(is_row_change())
        .groupBy(*spec.key)
        .agg(count_distinct("seq").alias("changes"))
    )
    set_column_names = (when(isnotnull(name), name) for name in spec.value_columns)
    return (
        net_changes(log_df, spec)
        .join(counts_df, list(spec.key))
        .select(
            *spec.key,
            isnotnull("_upsert_seq").alias("replaces"),
            array_compact(array(*set_column_names)).alias("set_columns"),
            *(col(name)["value"].alias(name) for name in spec.value_columns),
            _is_deleted_after_changes(_last_truncate_seq(log_df)).alias("ends_deleted"),
            "changes",
        )
    )


def build_compacted_log(
    log_df: DataFrame, compacted_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Convert the output of `compact_changes` to a compacted log with the same effect on any table.

    The result has one truncate if `log_df` has any, then an upsert or update per key, then the deletes.
    """
    write_op = when(col("replaces"), UPSERT).when(size("set_columns") > 0, UPDATE)
    steps = posexplode(array(write_op, when(col("ends_deleted"), DELETE))).alias(
        "step", "op"
    )
    row_changes_df = (
        compacted_df.select("*", steps)
        .where(isnotnull("op"))
        .select(
            (col("step") + 1).cast("bigint").alias("seq"),
            "op",
            *spec.columns,
            "set_columns",
        )
    )
    truncate_df = (
        log_df.where(is_op(TRUNCATE))
        .select(lit(0).cast("bigint").alias("seq"), "op")
        .distinct()
    )
    return row_changes_df.unionByName(truncate_df, allowMissingColumns=True)


def count_changes(log_df: DataFrame, spec: TableSpec, run_col: str) -> DataFrame:
    """Count operations by type, changes with a missing key and redelivered rows for each `run_col` value."""
    known_ops = (UPSERT, UPDATE, DELETE, TRUNCATE, CHECKPOINT)
    is_missing_key = (is_row_change() & has_null_key(spec.key)).alias("keyless")
    delivery_counts_df = log_df.groupBy(run_col, "seq", "op", is_missing_key).count()
    return delivery_counts_df.groupBy(run_col).agg(
        *(count_if(is_op(op)).alias(f"{op}s") for op in known_ops),
        count_if(~is_op(*known_ops)).alias("other_ops"),
        count_if("keyless").alias("missing_key"),
        F.sum(col("count") - 1).alias("redelivered"),
    )


def _last_truncate_seq(log_df: DataFrame) -> Column:
    return log_df.where(is_op(TRUNCATE)).select(F.max("seq")).scalar()


def _is_deleted_after_changes(truncate_seq: Column | int | None) -> Column:
    last_delete_seq = greatest("_delete_seq", lit(truncate_seq).cast("bigint"))
    return coalesce(last_delete_seq > col("_upsert_seq"), last_delete_seq.isNotNull())
