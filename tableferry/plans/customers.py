"""Jobs that replicate a customer table from a lagging read replica.

`customer_versions` holds every version of every row and the time it became visible, so a job can be run as of
any point in time. The scheduled jobs below run once per entry in `run_times`, and differ in how they resume
from the previous run.
"""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    isnotnull,
    percentile_approx,
    trunc,
    unix_micros,
    when,
)

from tableferry.destination import Destination
from tableferry.functions.numbers import floor_div
from tableferry.functions.times import utc_date
from tableferry.loading import (
    resync,
    get_saved_timestamp,
    get_saved_watermark,
    sync_batch,
)
from tableferry.operators import incremental
from tableferry.operators.cleaning import decode_base64, encode_base64
from tableferry.operators.incremental import TimeCursor
from tableferry.operators.merge import to_history_spec, get_latest_records
from tableferry.operators.snapshots import (
    filter_changed_key_versions,
    get_snapshot_as_of,
)
from tableferry.sources.tables import read_table
from tableferry.specs import SYNCED_AT, TableSpec, text_columns

CUSTOMERS = TableSpec(
    "customers",
    key=("customer_id",),
    columns={
        "customer_id": "LONG",
        **text_columns("first_name", "last_name", "email"),
        "updated_at": "UTC_DATETIME",
    },
)
VERSIONED_CUSTOMERS = TableSpec(
    "customers", CUSTOMERS.key, {**CUSTOMERS.columns, "version_id": "LONG"}
)
ENCODED_CUSTOMERS = TableSpec(
    "encoded_customers",
    key=CUSTOMERS.key,
    columns={
        "customer_id": "LONG",
        **text_columns("id_base64", "name_base64", "email_base64"),
    },
)
VERSION_ORDER = ("version_id",)
QUARTERLY_RUNS = (
    datetime(2024, 4, 1, tzinfo=UTC),
    datetime(2024, 7, 1, tzinfo=UTC),
    datetime(2024, 10, 1, tzinfo=UTC),
    datetime(2025, 1, 1, tzinfo=UTC),
)
REPLAY_BUFFER = timedelta(hours=2)


def read_current_customers(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the ID and the given columns from the latest version of each customer."""
    versions = read_table(spark, data_dir, "customer_versions").select(
        "customer_id", *columns, *VERSION_ORDER
    )
    return get_latest_records(versions, CUSTOMERS.key, VERSION_ORDER).drop(
        *VERSION_ORDER
    )


def read_replica_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime, is_new: Column | None = None
) -> DataFrame:
    """Read a point-in-time snapshot of the replica. Customers with no version matching `is_new` may be omitted."""
    versions = read_table(spark, data_dir, "customer_versions")
    if is_new is not None:
        versions = filter_changed_key_versions(
            versions, CUSTOMERS.key, is_new & (col("visible_at") <= as_of)
        )
    return get_snapshot_as_of(
        versions, CUSTOMERS.key, VERSION_ORDER, "visible_at", as_of
    )


def key_based_replication(
    spark: SparkSession,
    data_dir: str,
    target: Destination | None = None,
    run_times: Sequence[datetime] = QUARTERLY_RUNS,
    start: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Replicate using only `updated_at` as the cursor. Late-arriving rows at or before the cursor are missed."""
    return _replicate(
        spark,
        data_dir,
        target,
        run_times,
        CUSTOMERS,
        TimeCursor("updated_at", start=start),
    )


def database_keyset_sync(
    spark: SparkSession,
    data_dir: str,
    target: Destination | None = None,
    run_times: Sequence[datetime] = QUARTERLY_RUNS,
) -> DataFrame:
    """Replicate using a (timestamp, ID) keyset cursor, so that rows sharing a timestamp are not skipped on resume."""
    return _replicate(
        spark,
        data_dir,
        target,
        run_times,
        CUSTOMERS,
        TimeCursor("updated_at", CUSTOMERS.key),
    )


def history_mode_sync(
    spark: SparkSession,
    data_dir: str,
    target: Destination | None = None,
    run_times: Sequence[datetime] = QUARTERLY_RUNS,
    start: datetime = datetime(1970, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Retain every synced version of each customer by adding `updated_at` to the primary key."""
    cursor = TimeCursor("updated_at", CUSTOMERS.key, start)
    return _replicate(
        spark,
        data_dir,
        target,
        run_times,
        to_history_spec(CUSTOMERS, "updated_at"),
        cursor,
    )


def replay_window_sync(
    spark: SparkSession,
    data_dir: str,
    target: Destination | None = None,
    run_times: Sequence[datetime] = QUARTERLY_RUNS,
    buffer: timedelta = REPLAY_BUFFER,
) -> DataFrame:
    """Replicate with a lookback window of `buffer` before the cursor, to capture late-arriving rows."""
    return _replicate(
        spark,
        data_dir,
        target,
        run_times,
        CUSTOMERS,
        TimeCursor("updated_at", replay=buffer),
    )


def full_resync_repair(
    spark: SparkSession,
    data_dir: str,
    target: Destination | None = None,
    run_times: Sequence[datetime] = QUARTERLY_RUNS,
) -> DataFrame:
    """Replicate incrementally, then run a full resync and return the customers that were `missing` or `stale`."""
    target = target or Destination(spark)
    cursor = TimeCursor("updated_at")
    before_df = _replicate(
        spark, data_dir, target, run_times, VERSIONED_CUSTOMERS, cursor
    )
    target.now = run_times[-1]
    resync(
        target,
        VERSIONED_CUSTOMERS,
        read_replica_as_of(spark, data_dir, target.now),
        cursor,
    )

    stored_version = col("before.version_id")
    source_version = col("after.version_id")
    return (
        target.table(CUSTOMERS.name)
        .alias("after")
        .join(before_df.alias("before"), "customer_id", "left")
        .where(~source_version.eqNullSafe(stored_version))
        .select(
            "customer_id",
            when(stored_version.isNull(), "missing")
            .otherwise("stale")
            .alias("problem"),
            stored_version.alias("stored_version_id"),
            source_version.alias("source_version_id"),
            col("after.updated_at").alias("source_updated_at"),
        )
    )


def replica_lag_quantiles(
    spark: SparkSession, data_dir: str, buffer: timedelta = REPLAY_BUFFER
) -> DataFrame:
    """Compute monthly replication lag statistics in seconds, to size the replay buffer.

    Counts and the maximum are exact; the quantiles are approximate, with a relative rank error of at most 0.0001.
    """
    lag = floor_div(
        unix_micros("visible_at") - unix_micros("updated_at"), 1_000_000
    ).alias("lag")
    month = trunc(utc_date(col("updated_at")), "month").alias("month_start")
    versions = read_table(spark, data_dir, "customer_versions").where(
        isnotnull("updated_at")
    )
    percentiles = (50, 90, 99)
    monthly_stats = (
        versions.select("version_id", month, lag)
        .distinct()
        .groupBy("month_start")
        .agg(
            count("*").alias("versions"),
            count_if(col("lag") > buffer.total_seconds()).alias("beyond_buffer"),
            F.max("lag").alias("max_lag"),
            percentile_approx(
                "lag", [percentile / 100 for percentile in percentiles], 10_000
            ).alias("quantiles"),
        )
    )
    quantiles = {
        f"lag_p{percentile}": monthly_stats["quantiles"][i]
        for i, percentile in enumerate(percentiles)
    }
    return monthly_stats.withColumns(quantiles).drop("quantiles")


def keyset_page(
    spark: SparkSession,
    data_dir: str,
    after_time: datetime = datetime(2024, 6, 30, 23, 59, 59, tzinfo=UTC),
    after_id: int = 20_000,
    page_size: int = 25,
) -> DataFrame:
    """Fetch the page of customers after a (timestamp, ID) keyset cursor, with the cursor for the next page."""
    customers = read_current_customers(spark, data_dir, "email", "updated_at")
    page = incremental.get_keyset_page(
        customers, ["updated_at", "customer_id"], [after_time, after_id], page_size
    )
    next_cursor = page["next_boundary"]
    return page.select(
        "page_position",
        *customers.columns,
        next_cursor["updated_at"].alias("next_updated_at"),
        next_cursor["customer_id"].alias("next_id"),
    )


def offset_page(
    spark: SparkSession, data_dir: str, offset: int = 100, page_size: int = 25
) -> DataFrame:
    """Fetch one page of customers using limit/offset pagination, least recently updated first."""
    customers = read_current_customers(spark, data_dir, "email", "updated_at")
    page = incremental.offset_page(
        customers, [asc_nulls_last("updated_at"), "customer_id"], offset, page_size
    )
    return page.select("page_position", *customers.columns, "next_offset")


def base64_customer_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Upsert Base64-encoded customers, and return the stored table with decoded name and email columns added."""
    target = target or Destination(spark)
    customers = read_current_customers(spark, data_dir, "last_name", "email")
    encode_mapping = {
        "id_base64": "customer_id",
        "name_base64": "last_name",
        "email_base64": "email",
    }
    target.upsert(ENCODED_CUSTOMERS, encode_base64(customers, encode_mapping))
    target.commit()
    decode_mapping = {"name_decoded": "name_base64", "email_decoded": "email_base64"}
    return decode_base64(target.rows(ENCODED_CUSTOMERS), decode_mapping)


def _replicate(
    spark: SparkSession,
    data_dir: str,
    target: Destination | None,
    run_times: Sequence[datetime],
    spec: TableSpec,
    cursor: TimeCursor,
) -> DataFrame:
    """Sync once per pending run time, resuming only from the state committed by the previous run."""
    target = target or Destination(spark)
    for run_time in run_times:
        target.reload()
        last_run = get_saved_timestamp(target, "last_synced_at")
        if last_run is None or run_time > last_run:
            target.now, watermark = run_time, get_saved_watermark(target, spec)
            source_df = read_replica_as_of(
                spark,
                data_dir,
                run_time,
                cursor.unread(watermark) if watermark else None,
            )
            sync_batch(target, spec, source_df, cursor)
    return target.table(spec.name).select(*spec.columns, SYNCED_AT)
