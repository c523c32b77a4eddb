"""Jobs that route the multi-table feed `source_records` to destination tables and track their cursors."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, isnull, struct, when

from tableferry.destination import Destination
from tableferry.errors import MissingSettingError, require_settings
from tableferry.execution import SplitRows, materialize, with_computed
from tableferry.functions.times import parse_date
from tableferry.loading import (
    CURSOR_TABLE,
    commit_cursors,
    route_to_tables,
    load_cursors,
)
from tableferry.operators.cursors import (
    advance_cursors,
    backfill_new_tables,
    filter_cursors_by_prefix,
    state_key,
)
from tableferry.operators.incremental import (
    is_in_date_range,
    get_lookback_range,
    is_after_cursor,
)
from tableferry.operators.merge import get_latest_records
from tableferry.plans.feed_schemas import READINGS, SAMPLES
from tableferry.sources.feed import (
    FEED_ORDER,
    to_quarantine_records,
    lookup_by_table,
    filter_by_tables,
    with_cells,
    with_record,
    with_row_key,
)
from tableferry.sources.tables import read_table
from tableferry.specs import TableSpec

CURSOR_PREFIX = "records/"
# Tables supported by the feed connector. Each has a single key field; undeclared columns are inferred.
FEED_TABLES = (
    SAMPLES,
    READINGS,
    TableSpec("posts", ("id",), {"userId": "LONG"}, keeps_undeclared=True),
    TableSpec(
        "parks",
        ("id",),
        dict.fromkeys(("latitude", "longitude"), "DECIMAL(11,8)"),
        keeps_undeclared=True,
    ),
    TableSpec("alerts", ("id",)),
    TableSpec("articles", ("id",)),
    TableSpec("park_people", ("id",)),
    TableSpec("visits", ("name",)),
    TableSpec("food_recalls", ("event_id",)),
    TableSpec("tobacco_reports", ("report_id",)),
    TableSpec("vet_events", ("unique_aer_id_number",)),
)
FEED_SETTINGS = {
    "tables": [spec.name for spec in FEED_TABLES],
    "initial_sync_time": "2024-01-01T00:00:00Z",
}
# The date field for each report type, formatted as yyyyMMdd.
REPORT_DATE_FIELDS = {
    "drug_ndc": "listing_expiration_date",
    "drug_event": "receivedate",
    "drug_label": "effective_time",
    "drug_enforcement": "report_date",
    "food_recalls": "report_date",
}
REPORT_DATE_FORMAT = "yyyyMMdd"


def sync_feed(
    feed_df: DataFrame,
    settings: Mapping[str, Any],
    table_specs: Sequence[TableSpec],
    target: Destination,
) -> DataFrame:
    """Run a feed connector, upserting each selected table's new records into its own destination table.

    A record's `row_key` is its key field, which must be a non-empty string or an integer. Invalid records are
    quarantined, and per-table upsert and row counts are written to `operation_counts`.

    Args:
        feed_df: The source records.
        settings: Must contain `tables`, the names of the tables to sync.
        table_specs: Each table's single key field and any explicitly typed columns.
        target: The destination, whose state holds the last `record_no` loaded.

    Returns:
        The latest record for each key in this run, with the number of `upserts` for that key.
    """
    require_settings(settings, "tables")
    selected_specs = {
        spec.name: spec
        for spec in table_specs
        if spec.name in settings["tables"] and len(spec.key) == 1
    }
    if undeclared_tables := sorted(set(settings["tables"]) - set(selected_specs)):
        raise MissingSettingError(
            f"no declaration with a one-column key for {', '.join(undeclared_tables)}"
        )

    new_records_df = filter_by_tables(feed_df, *selected_specs).where(
        is_after_cursor("record_no", target.state.get("last_record_no"))
    )
    # Deduplicate redelivered records first, so each is parsed once and no distinct count is needed.
    deduped_df = new_records_df.select("record_no", "table_name", "payload").distinct()
    keyed_df = with_row_key(
        deduped_df, {name: spec.key[0] for name, spec in selected_specs.items()}
    )
    # Give each rejected record its own group, so one pass yields both the latest records and deduplicated rejects.
    keyed_df = keyed_df.withColumn(
        "group",
        struct("row_key", when(isnull("row_key"), col("record_no")).alias("own")),
    )
    latest_df = get_latest_records(
        keyed_df, ["table_name", "group"], FEED_ORDER, count("*").alias("upserts")
    )
    table_splits = SplitRows(with_cells(latest_df.drop("group")), "table_name")
    valid_splits = table_splits.where(isnull("reason"))

    row_key_specs = {
        name: replace(spec, key=("row_key",), keeps_undeclared=True)
        for name, spec in selected_specs.items()
    }
    route_to_tables(target, row_key_specs, valid_splits)
    target.quarantine(
        "quarantined_records",
        to_quarantine_records(table_splits.rows.dropna(subset="reason")),
    )
    counts_df = valid_splits.rows.groupBy("table_name").agg(
        F.sum("upserts").alias("upserts"), count("*").alias("rows")
    )
    target.replace("operation_counts", counts_df)
    target.commit(table_splits.rows.agg(F.max("record_no").alias("last_record_no")))
    return valid_splits.rows.select(
        "table_name", "row_key", "record_no", "payload", "upserts"
    )


def multi_table_feed_sync(
    spark: SparkSession,
    data_dir: str,
    target: Destination | None = None,
    settings: Mapping[str, Any] = FEED_SETTINGS,
) -> DataFrame:
    """Route the feed into the configured tables, each with its own key and schema. See `sync_feed`."""
    feed_df = read_table(spark, data_dir, "source_records")
    return sync_feed(feed_df, settings, FEED_TABLES, target or Destination(spark))


def new_table_backfill_sync(
    spark: SparkSession,
    data_dir: str,
    target: Destination | None = None,
    settings: Mapping[str, Any] = FEED_SETTINGS,
) -> DataFrame:
    """Resume existing tables from their cursors and backfill new ones from the `initial_sync_time` setting.

    Records up to the run time are written to one directory per table. Once a table has a cursor, later runs resume it.
    """
    require_settings(settings, "initial_sync_time")
    target = target or Destination(spark)
    cursors_df = load_cursors(target, read_table(spark, data_dir, "sync_cursors"))
    feed_df = read_table(spark, data_dir, "source_records").where(
        col("changed_at") <= target.now
    )
    initial_time = datetime.fromisoformat(settings["initial_sync_time"])
    new_records_df = backfill_new_tables(
        feed_df, cursors_df, CURSOR_PREFIX, "table_name", "changed_at", initial_time
    )
    target.append(
        "records", new_records_df.dropDuplicates(["record_no"]), routed_by="table_name"
    )

    records_df = target.table("records")
    target.replace(
        "synced_tables", records_df.groupBy("table_name", "sync_mode").count()
    )
    commit_cursors(target, _advance_table_cursors(cursors_df, records_df))
    return records_df.select(
        "record_no", "table_name", "changed_at", "read_from", "sync_mode"
    )


def cursor_advance(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Advance each table's saved (timestamp, id) high-water mark from the feed, never moving it backward.

    A saved id without a timestamp is treated as an unset cursor.
    """
    target = target or Destination(spark)
    cursors_df = load_cursors(target, read_table(spark, data_dir, "sync_cursors"))
    commit_cursors(
        target,
        _advance_table_cursors(
            cursors_df, read_table(spark, data_dir, "source_records")
        ),
    )
    table_cursors_df = filter_cursors_by_prefix(
        target.table(CURSOR_TABLE), CURSOR_PREFIX, "table_name"
    )
    last_id = when(isnotnull("cursor_at"), table_cursors_df["last_id"]).alias("last_id")
    return table_cursors_df.select("table_name", "cursor_at", last_id, "advanced")


def report_date_range_read(
    spark: SparkSession,
    data_dir: str,
    drug_start_date: date = date(2024, 7, 1),
    today: date = date(2025, 1, 1),
    recall_lookback_days: int = 30,
) -> DataFrame:
    """Select drug reports since a start date and food recalls in a lookback window, using each table's date field.

    Each record includes `new_cursor`, the latest date selected for its table.
    """
    feed_df = filter_by_tables(
        read_table(spark, data_dir, "source_records"), *REPORT_DATE_FIELDS
    )
    records_df = with_record(
        feed_df,
        ", ".join(
            f"{field}: string" for field in sorted(set(REPORT_DATE_FIELDS.values()))
        ),
    )
    raw_date = lookup_by_table(
        {table: col(f"record.{field}") for table, field in REPORT_DATE_FIELDS.items()}
    )
    record_date = col("record_date")
    in_range = when(
        col("table_name") == "food_recalls",
        is_in_date_range(record_date, *get_lookback_range(today, recall_lookback_days)),
    )
    selected_df = materialize(
        with_computed(
            records_df, "record_date", parse_date(raw_date, [REPORT_DATE_FORMAT])
        )
        .where(in_range.otherwise(is_in_date_range(record_date, drug_start_date)))
        .select("record_no", "table_name", "record_date")
        .distinct()
    )
    # Safe to broadcast: at most one row per table in REPORT_DATE_FIELDS.
    cursors_df = broadcast(
        selected_df.groupBy("table_name").agg(F.max(record_date).alias("new_cursor"))
    )
    return selected_df.join(cursors_df, "table_name").select(
        *selected_df.columns, "new_cursor"
    )


def _advance_table_cursors(cursors_df: DataFrame, records_df: DataFrame) -> DataFrame:
    return advance_cursors(
        cursors_df,
        records_df,
        state_key(CURSOR_PREFIX, "table_name"),
        "changed_at",
        "record_no",
    )
