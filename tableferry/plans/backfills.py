"""Jobs that split a large initial customer load into batches, so that it can be resumed or prioritised."""

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, try_add

from tableferry.destination import Destination
from tableferry.execution import SplitRows, create_local_df, materialize
from tableferry.functions.times import ISO_MILLISECONDS, format_timestamp
from tableferry.loading import get_saved_timestamp
from tableferry.operators import incremental
from tableferry.operators.changes import DELETE, UPSERT, apply_changes
from tableferry.operators.extract import ExtractFn, extract_changes, row_wise
from tableferry.operators.merge import add_sync_metadata
from tableferry.operators.numbering import assign_ids
from tableferry.plans.customers import CUSTOMERS, VERSION_ORDER, read_current_customers
from tableferry.sources.tables import read_table
from tableferry.specs import TableSpec

FIRST_ID = 1
CUSTOMERS_BY_RANGE = TableSpec(
    "customers",
    key=CUSTOMERS.key,
    columns={
        "customer_id": "LONG",
        "start_id": "LONG",
        "end_id": "LONG",
        **CUSTOMERS.columns,
    },
)
CUSTOMERS_BY_LOAD = TableSpec(
    "customers",
    key=CUSTOMERS.key,
    columns={
        "customer_id": "LONG",
        "email": "STRING",
        "updated_at": "UTC_DATETIME",
        "phase": "STRING",
        "load_no": "INT",
        "slice_start": "UTC_DATETIME",
    },
)
CUSTOMER_EMAILS = TableSpec(
    "customer_emails",
    CUSTOMERS.key,
    {"customer_id": "LONG", "version_id": "LONG", "email": "STRING"},
)
EMAIL_CHANGE_SCHEMA = "op string, customer_id bigint, version_id bigint, email string"


def time_window_sync(
    spark: SparkSession,
    data_dir: str,
    target: Destination | None = None,
    start: datetime = datetime(2024, 6, 1, tzinfo=UTC),
    step: timedelta = timedelta(days=30),
) -> DataFrame:
    """Load customer versions from `start` to the run time in time windows, committing after each window.

    The source is scanned once for all pending windows. Returns a summary of every window, including empty ones.
    """
    target = target or Destination(spark)
    if target.now <= start:
        raise ValueError(f"the run time {target.now} is not after the start {start}")
    windows = incremental.build_time_slices(start, target.now, step)
    watermark = get_saved_timestamp(target, "window_end") or start
    updated_at = col("updated_at")
    pending_versions = (
        read_table(spark, data_dir, "customer_versions")
        .where((updated_at > watermark) & (updated_at <= target.now))
        .withColumn(
            "window_no", incremental.time_slice_number("updated_at", start, step)
        )
    )
    versions_by_window = SplitRows(pending_versions.distinct(), "window_no")
    for window in windows:
        if window.end > watermark:
            target.append("customer_versions", versions_by_window.part(window.number))
            target.commit(window_end=window.end)

    window_stats = (
        target.table("customer_versions")
        .groupBy("window_no")
        .agg(
            count("*").alias("versions"),
            count_distinct("customer_id").alias("customers"),
            F.max(updated_at).alias("last_updated_at"),
        )
    )
    window_bounds = create_local_df(
        spark, windows, "window_no int, start timestamp, end timestamp"
    ).select(
        "window_no",
        format_timestamp(col("start"), ISO_MILLISECONDS).alias("from_text"),
        format_timestamp(col("end"), ISO_MILLISECONDS).alias("to_text"),
    )
    return window_bounds.join(window_stats, "window_no", "left").fillna(
        {"versions": 0, "customers": 0}
    )


def id_step_sync(
    spark: SparkSession,
    data_dir: str,
    target: Destination | None = None,
    step: int = 1000,
) -> DataFrame:
    """Load customers in fixed-size ID ranges from the saved start ID, continuing past empty ranges.

    The next run starts at the highest ID plus one, because new customers may still fall into the last range.
    """
    target = target or Destination(spark)
    customers = read_current_customers(spark, data_dir, *CUSTOMERS.value_columns)
    new_customers = customers.where(
        col("customer_id") >= target.state.get("next_start_id", FIRST_ID)
    )
    target.upsert(
        CUSTOMERS_BY_RANGE,
        incremental.assign_id_ranges(new_customers, "customer_id", FIRST_ID, step),
    )
    loaded_customers = target.rows(CUSTOMERS_BY_RANGE)
    target.commit(
        loaded_customers.agg(
            try_add(F.max("customer_id"), lit(1)).alias("next_start_id")
        )
    )
    return loaded_customers


def priority_first_sync(
    spark: SparkSession,
    data_dir: str,
    target: Destination | None = None,
    step: timedelta = timedelta(days=1),
    history: timedelta = timedelta(days=5),
    max_backfill_loads: int | None = None,
) -> DataFrame:
    """Load the most recently updated customers first, then backfill older time slices, newest first.

    Each load is committed separately. A run first catches up from the forward cursor, then resumes the
    backfill from the backward cursor, loading at most `max_backfill_loads` slices if set.
    """
    target = target or Destination(spark)
    first_run = get_saved_timestamp(target, "first_run") or target.now
    forward_cursor = get_saved_timestamp(target, "forward_cursor") or first_run - step
    backward_cursor = get_saved_timestamp(target, "backward_cursor") or first_run - step
    slices = incremental.build_backfill_slices(
        first_run - step, first_run - history, step
    )
    pending_slices = [
        time_slice for time_slice in slices if time_slice.start < backward_cursor
    ][:max_backfill_loads]

    updated_at = col("updated_at")
    cutoff = pending_slices[-1].start if pending_slices else forward_cursor
    customers = materialize(
        read_current_customers(spark, data_dir, "email", "updated_at").where(
            updated_at >= cutoff
        )
    )

    def upsert_slice(
        df: DataFrame, phase: str, load_no: int, slice_start: datetime
    ) -> None:
        load_metadata = {
            "phase": lit(phase),
            "load_no": lit(load_no),
            "slice_start": lit(slice_start),
        }
        target.upsert(CUSTOMERS_BY_LOAD, df.withColumns(load_metadata))

    if target.now > forward_cursor:
        upsert_slice(
            customers.where(updated_at >= forward_cursor), "recent", 0, forward_cursor
        )
        target.commit(
            first_run=first_run,
            forward_cursor=target.now,
            backward_cursor=backward_cursor,
        )
    for slice_no, start, end in pending_slices:
        upsert_slice(
            customers.where((updated_at >= start) & (updated_at < end)),
            "backfill",
            slice_no,
            start,
        )
        target.commit(backward_cursor=start)
    return target.rows(CUSTOMERS_BY_LOAD)


@row_wise
def emit_email_changes(
    _shard_start: int, versions: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit mailing list changes: an upsert for each version with a non-empty email, otherwise a delete."""
    for batch in versions:
        has_email = pc.fill_null(pc.not_equal(batch["email"], ""), False)
        yield pa.record_batch(
            {
                "op": pc.if_else(has_email, UPSERT, DELETE),
                "customer_id": batch["customer_id"],
                "version_id": batch["version_id"],
                "email": pc.if_else(
                    has_email, batch["email"], pa.nulls(len(batch), pa.string())
                ),
            }
        )


def sharded_change_extract(
    spark: SparkSession,
    data_dir: str,
    target: Destination | None = None,
    routine: ExtractFn = emit_email_changes,
    schema: str = EMAIL_CHANGE_SCHEMA,
    spec: TableSpec = CUSTOMER_EMAILS,
    shard_size: int = 1000,
) -> DataFrame:
    """Run an extraction routine over each ID range of customer versions, and apply the changes it emits.

    Returns the changes with their index within each shard. They are applied in order of shard, then index.
    """
    target = target or Destination(spark)
    versions = read_table(spark, data_dir, "customer_versions").distinct()
    versions_with_ranges = incremental.assign_id_ranges(
        versions, "customer_id", FIRST_ID, shard_size
    )
    shards = versions_with_ranges.withColumnRenamed("start_id", "shard_start").drop(
        "end_id"
    )
    changes = extract_changes(shards, "shard_start", VERSION_ORDER, routine, schema)

    change_log = assign_ids(changes, ["shard_start", "emit_index"], "seq")
    if "set_columns" not in change_log.columns:
        change_log = change_log.withColumn(
            "set_columns", lit(None).cast("array<string>")
        )
    existing_df = target.stored(spec.name)
    if existing_df is None:
        existing_df = add_sync_metadata(
            create_local_df(spark, [], spec.schema), target.now
        )
    target.replace(spec.name, apply_changes(existing_df, change_log, spec, target.now))
    target.commit()
    return changes
