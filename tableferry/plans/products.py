"""Jobs that sync the `products` table from the `product_changes` change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    when,
)

from tableferry.destination import Destination
from tableferry.execution import create_local_df
from tableferry.operators import changes, merge
from tableferry.operators.changes import CHECKPOINT, DELETE, TRUNCATE, UPSERT, is_op
from tableferry.operators.incremental import is_after_cursor
from tableferry.operators.schema import validate_schema
from tableferry.sources.tables import read_table, table_path
from tableferry.specs import DELETED, TableSpec

PRODUCTS = TableSpec(
    "products",
    key=("product_id",),
    columns={
        "product_id": "LONG",
        "product_name": "STRING",
        "category": "STRING",
        "price": "DOUBLE",
        "in_stock": "BOOLEAN",
    },
)
_RUN_SUMMARY_SCHEMA = """
    sync_no int, live_rows bigint, deleted_rows bigint, live_in_stock bigint, live_price_sum double,
    last_seq bigint"""


def product_change_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Apply the feed's upserts, partial updates, soft deletes and truncates to `products` and return the table.

    The feed's schema is validated against the table spec first, and changes without a key are quarantined.
    The last applied `seq` is saved as the cursor for the next run. If changes can arrive late, with a `seq`
    behind the cursor, use `streaming.jobs.stream_changes` instead.
    """
    target = target or Destination(spark)
    feed_df = spark.read.parquet(table_path(data_dir, "product_changes"))
    validate_schema(feed_df, PRODUCTS)
    unapplied_df = _filter_after_saved_seq(feed_df, target)
    _apply_and_write_changes(
        target, _read_current_products(data_dir, target), unapplied_df
    )
    target.commit(unapplied_df.agg(F.max("seq").alias("last_seq")))
    return _read_products_with_delete_flag(target)


def checkpointed_change_commit(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Apply only the changes before the feed's last checkpoint, deferring later changes from an interrupted run.

    The checkpoint is saved as the cursor for the next run. Returns the table with a `pending_changes` count per row.
    """
    target = target or Destination(spark)
    unapplied_df = _filter_after_saved_seq(
        read_table(spark, data_dir, "product_changes"), target
    )
    checkpoint_seq = unapplied_df.where(is_op(CHECKPOINT)).agg(F.max("seq")).first()[0]
    is_checkpointed = (
        lit(False) if checkpoint_seq is None else col("seq") < checkpoint_seq
    )
    _apply_and_write_changes(
        target,
        _read_current_products(data_dir, target),
        unapplied_df.where(is_checkpointed),
    )
    target.commit(
        last_seq=(
            target.state.get("last_seq") if checkpoint_seq is None else checkpoint_seq
        )
    )

    pending_df = unapplied_df.where(~is_checkpointed & changes.is_row_change())
    pending_counts_df = pending_df.groupBy("product_id").agg(
        count_distinct("seq").alias("pending_changes")
    )
    return (
        _read_products_with_delete_flag(target)
        .join(pending_counts_df, "product_id", "left")
        .fillna({"pending_changes": 0})
    )


def sync_next_run(spark: SparkSession, data_dir: str, target: Destination) -> bool:
    """Apply and commit the feed's next run after the saved `sync_no`. This is the entry point for schedulers.

    Returns False and leaves the tables and state unchanged if no run is pending.
    """
    state = write_next_run(spark, data_dir, target)
    if state:
        target.commit(**state)
    return bool(state)


def write_next_run(
    spark: SparkSession, data_dir: str, target: Destination
) -> dict[str, int] | None:
    """Apply the next run to the table, append a summary to `product_runs` and return the state to commit."""
    feed_df = read_table(spark, data_dir, "product_changes")
    feed_df = feed_df.where(is_after_cursor("sync_no", target.state.get("sync_no")))
    runs_df = feed_df.groupBy("sync_no").agg(
        F.max("seq"), changes.last_seq_for_op(TRUNCATE)
    )
    if not (next_run := runs_df.orderBy("sync_no").first()):
        return None
    sync_no, last_seq, truncate_seq = next_run

    accepted_df = _quarantine_invalid_changes(
        target, feed_df.where(col("sync_no") == sync_no)
    )
    net_changes_df = changes.net_changes(accepted_df, PRODUCTS)
    current_df = _read_current_products(data_dir, target)
    target.replace(
        PRODUCTS.name,
        changes.apply_net_changes(
            current_df, net_changes_df, PRODUCTS, truncate_seq, target.now
        ),
    )

    is_live = ~col(DELETED)
    summary_df = target.table(PRODUCTS.name).agg(
        lit(sync_no).alias("sync_no"),
        count_if(is_live).alias("live_rows"),
        count_if(DELETED).alias("deleted_rows"),
        count_if(is_live & col("in_stock")).alias("live_in_stock"),
        coalesce(F.sum(when(is_live, col("price"))), lit(0.0)).alias("live_price_sum"),
        lit(last_seq).cast("bigint").alias("last_seq"),
    )
    target.append("product_runs", summary_df)
    return {"sync_no": sync_no, "last_seq": last_seq}


def product_sync_runs_restart(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Apply all pending runs after a simulated crash and return a summary of the table after each run.

    The first run is aborted after its table is written but before its state is committed. The destination is
    then reloaded, and processing resumes from the last committed state.
    """
    target = target or Destination(spark)
    write_next_run(spark, data_dir, target)
    target.reload()
    while sync_next_run(spark, data_dir, target):
        target.reload()
    runs_df = target.stored("product_runs")
    return (
        create_local_df(spark, [], _RUN_SUMMARY_SCHEMA) if runs_df is None else runs_df
    )


def product_upsert(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Merge only the feed's upserts, keeping the latest per key and restoring matching soft-deleted rows."""
    target = target or Destination(spark)
    upserts_df = (
        _read_valid_changes(spark, data_dir)
        .where(is_op(UPSERT))
        .select(*PRODUCTS.columns, "seq", "emitted_at")
    )
    latest_df = merge.add_sync_metadata(
        merge.get_latest_records(upserts_df, PRODUCTS.key, ["seq"]), col("emitted_at")
    )
    merged_df = merge.upsert(
        _read_current_products(data_dir, target),
        latest_df.drop("seq", "emitted_at"),
        PRODUCTS.key,
    )
    target.replace(PRODUCTS.name, merged_df)
    target.commit()
    return target.table(PRODUCTS.name)


def product_patch(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Apply only the feed's partial updates, distinguishing explicit nulls from omitted columns."""
    target = target or Destination(spark)
    current_df = _read_current_products(data_dir, target)
    target.replace(
        PRODUCTS.name,
        changes.apply_updates(
            current_df, _read_valid_changes(spark, data_dir), PRODUCTS, target.now
        ),
    )
    target.commit()
    return _read_products_with_delete_flag(target)


def product_soft_delete(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Apply only the feed's soft deletes, preserving row values. `newly_deleted` marks rows deleted in this run."""
    target = target or Destination(spark)
    deletes_df = _read_valid_changes(spark, data_dir).where(is_op(DELETE))
    current_df = _read_current_products(data_dir, target).withColumn(
        "was_live", ~col(DELETED)
    )
    return _commit_soft_deletes(
        target, merge.soft_delete(current_df, deletes_df, PRODUCTS.key, target.now)
    )


def product_soft_truncate(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Soft-delete every product, e.g. before a reload. `newly_deleted` marks rows deleted in this run."""
    target = target or Destination(spark)
    current_df = _read_current_products(data_dir, target).withColumn(
        "was_live", ~col(DELETED)
    )
    return _commit_soft_deletes(target, merge.soft_truncate(current_df, target.now))


def change_log_compaction(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Compact the feed to one net change per product and write the result as an equivalent change feed."""
    target = target or Destination(spark)
    feed_df = _read_valid_changes(spark, data_dir)
    target.replace("net_changes", changes.compact_changes(feed_df, PRODUCTS))
    net_changes_df = target.table("net_changes")
    target.replace(
        "compacted_changes",
        changes.build_compacted_log(feed_df, net_changes_df, PRODUCTS),
    )
    target.commit()
    set_names = array_join("set_columns", ",").alias("set_names")
    return net_changes_df.select(
        "product_id",
        "replaces",
        set_names,
        *PRODUCTS.value_columns,
        "ends_deleted",
        "changes",
    )


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sync run's operations by type, along with its null-key and redelivered rows."""
    return changes.count_changes(
        read_table(spark, data_dir, "product_changes"), PRODUCTS, "sync_no"
    )


def _read_current_products(data_dir: str, target: Destination) -> DataFrame:
    """Return the stored `products` table, or the initial snapshot if none has been written yet."""
    stored_df = target.stored(PRODUCTS.name)
    return (
        read_table(target.spark, data_dir, "products")
        if stored_df is None
        else stored_df
    )


def _read_valid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.validate_change_keys(
        read_table(spark, data_dir, "product_changes"), PRODUCTS
    ).accepted


def _filter_after_saved_seq(feed_df: DataFrame, target: Destination) -> DataFrame:
    return feed_df.where(is_after_cursor("seq", target.state.get("last_seq")))


def _quarantine_invalid_changes(
    target: Destination, changes_df: DataFrame
) -> DataFrame:
    accepted_df, rejected_df = changes.validate_change_keys(changes_df, PRODUCTS)
    target.quarantine("quarantined_changes", rejected_df)
    return accepted_df


def _apply_and_write_changes(
    target: Destination, current_df: DataFrame, changes_df: DataFrame
) -> None:
    target.replace(
        PRODUCTS.name,
        changes.apply_changes(
            current_df,
            _quarantine_invalid_changes(target, changes_df),
            PRODUCTS,
            target.now,
        ),
    )


def _commit_soft_deletes(target: Destination, products_df: DataFrame) -> DataFrame:
    flagged_df = products_df.withColumn(
        "newly_deleted", col("was_live") & col(DELETED)
    ).drop("was_live")
    target.replace(PRODUCTS.name, flagged_df)
    target.commit()
    return _read_products_with_delete_flag(target, "newly_deleted")


def _read_products_with_delete_flag(
    target: Destination, *extra_columns: str
) -> DataFrame:
    return target.table(PRODUCTS.name).select(
        *PRODUCTS.columns, DELETED, *extra_columns
    )
