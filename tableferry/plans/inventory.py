"""Jobs for `inventory_snapshots`: repeated full exports of an inventory view with a composite key."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit

from tableferry.destination import Destination
from tableferry.functions.keys import has_null_key
from tableferry.loading import get_saved_timestamp
from tableferry.operators import merge, snapshots
from tableferry.operators.cleaning import replace_nan
from tableferry.operators.incremental import is_after_cursor
from tableferry.operators.quality import ValidationResult, audit_table, quarantine
from tableferry.sources.tables import read_table
from tableferry.specs import DELETED, SYNCED_AT, TableSpec

INVENTORY_KEY = ("product_id", "warehouse_id")
READ_ORDER = ("read_no",)
STOCK_LEVEL_COLUMNS = ("quantity", "last_updated")
INVENTORY = TableSpec(
    "inventory",
    key=INVENTORY_KEY,
    columns={
        "product_id": "LONG",
        "warehouse_id": "LONG",
        "quantity": "INT",
        "last_updated": "UTC_DATETIME",
    },
    keeps_undeclared=True,
)
INVENTORY_WITH_COST = TableSpec(
    "inventory", INVENTORY_KEY, {**INVENTORY.columns, "unit_cost": "DECIMAL(15,2)"}
)


def inventory_partial_key_update(
    spark: SparkSession,
    data_dir: str,
    target: Destination | None = None,
    quantity: int = 100,
    restocked_at: datetime = datetime(2025, 3, 14, tzinfo=UTC),
) -> DataFrame:
    """Load the inventory, then restock every out-of-stock product in all of its warehouses.

    `product_id` is a partial key, so it is resolved to full composite keys first. `patched` marks the updated rows.
    """
    target = target or Destination(spark)
    inventory_df = _load_inventory(spark, data_dir, target).withColumn(
        "patched", lit(False)
    )
    out_of_stock_df = (
        read_table(spark, data_dir, "products")
        .where(~col("in_stock"))
        .select("product_id")
    )
    restock_values = {
        "quantity": quantity,
        "last_updated": restocked_at,
        "patched": True,
    }
    target.replace(
        INVENTORY.name,
        merge.update_where(
            inventory_df, out_of_stock_df, INVENTORY_KEY, restock_values, target.now
        ),
    )
    target.commit()
    return target.table(INVENTORY.name).select(*INVENTORY.columns, "read_no", "patched")


def inventory_partial_key_delete(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Load the inventory, then soft-delete the rows of every deleted product in all of its warehouses."""
    target = target or Destination(spark)
    inventory_df = _load_inventory(spark, data_dir, target)
    deleted_products_df = (
        read_table(spark, data_dir, "products").where(DELETED).select("product_id")
    )
    target.replace(
        INVENTORY.name,
        merge.delete_where(
            inventory_df, deleted_products_df, INVENTORY_KEY, target.now
        ),
    )
    target.commit()
    return target.table(INVENTORY.name).select(*INVENTORY.columns, DELETED)


def inventory_full_refresh(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Truncate and reload the inventory from each new export, soft-deleting keys that are no longer in the source."""
    target = target or Destination(spark)
    exports_df = _read_new_exports(spark, data_dir, target)
    refreshed_df = snapshots.full_refresh(
        target.stored(INVENTORY.name), exports_df, INVENTORY_KEY, "taken_at", READ_ORDER
    )
    target.replace(INVENTORY.name, refreshed_df)
    target.quarantine("quarantined_inventory", _validate_keys(exports_df).rejected)
    target.commit(_get_last_export_time(exports_df))
    return target.table(INVENTORY.name).select(*INVENTORY.columns, SYNCED_AT, DELETED)


def inventory_first_seen(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Record when each key was first and last seen, since the source has no creation timestamp.

    The first run backfills the table from earlier exports. Every run, including the first, then merges newer
    exports into the stored table, preserving its first-seen timestamps.
    """
    target = target or Destination(spark)

    def merge_exports(exports_df: DataFrame) -> None:
        observations_df = exports_df.select(
            *INVENTORY_KEY, "taken_at", "quantity", *READ_ORDER
        )
        stored_df = target.stored("inventory_sightings")
        target.replace(
            "inventory_sightings",
            snapshots.track_first_seen(
                stored_df, observations_df, INVENTORY_KEY, "taken_at", READ_ORDER
            ),
        )
        target.commit(_get_last_export_time(exports_df))

    if "inventory_sightings" not in target.table_names:
        backlog_df = _read_new_exports(spark, data_dir, target)
        merge_exports(
            backlog_df.where(
                col("taken_at") < _get_last_export_time(backlog_df).scalar()
            )
        )
    merge_exports(_read_new_exports(spark, data_dir, target))
    return target.table("inventory_sightings").select(
        *INVENTORY_KEY, "first_seen_at", "last_seen_at", "runs_seen", "quantity"
    )


def snapshot_diff_changes(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Diff consecutive exports to build a change feed of upserts, partial updates and deletes."""
    target = target or Destination(spark)
    exports_df = read_table(spark, data_dir, "inventory_snapshots")
    target.replace(
        "inventory_changes",
        snapshots.diff_exports(
            exports_df, INVENTORY_KEY, STOCK_LEVEL_COLUMNS, "taken_at", READ_ORDER
        ),
    )
    target.commit()
    set_names = array_join("set_columns", ",").alias("set_names")
    return target.table("inventory_changes").select(
        "taken_at", *INVENTORY_KEY, "op", set_names, *STOCK_LEVEL_COLUMNS
    )


def inventory_table_audit(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Report each export's row count, key violations, nulls and values that are invalid for their declared type."""
    target = target or Destination(spark)
    exports_df = read_table(spark, data_dir, "inventory_snapshots")
    target.replace(
        "inventory_audit", audit_table(exports_df, INVENTORY_WITH_COST, by=["taken_at"])
    )
    target.commit()
    key_metrics = (
        "row_count",
        "null_key_rows",
        "distinct_keys",
        "duplicate_keys",
        "surplus_rows",
    )
    value_metrics = (
        "null_quantity",
        "null_unit_cost",
        "null_last_updated",
        "bad_unit_cost",
    )
    return target.table("inventory_audit").select(
        "taken_at", *key_metrics, *value_metrics
    )


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN, which many destinations reject, with null in the inventory, and count replacements per row."""
    inventory_df = read_table(spark, data_dir, "inventory_snapshots").drop(
        "taken_at", "last_updated"
    )
    return replace_nan(inventory_df, count_as="replaced")


def _validate_keys(exports_df: DataFrame) -> ValidationResult:
    return quarantine(exports_df, {"incomplete_key": has_null_key(INVENTORY_KEY)})


def _load_inventory(
    spark: SparkSession, data_dir: str, target: Destination
) -> DataFrame:
    """Upsert all exports, keeping the last row read for each key, and return the resulting table."""
    accepted_df, rejected_df = _validate_keys(
        read_table(spark, data_dir, "inventory_snapshots")
    )
    target.upsert(INVENTORY, accepted_df, order=READ_ORDER)
    target.quarantine("quarantined_inventory", rejected_df)
    return target.table(INVENTORY.name)


def _read_new_exports(
    spark: SparkSession, data_dir: str, target: Destination
) -> DataFrame:
    exports_df = read_table(spark, data_dir, "inventory_snapshots")
    return exports_df.where(
        is_after_cursor("taken_at", get_saved_timestamp(target, "last_export"))
    )


def _get_last_export_time(exports_df: DataFrame) -> DataFrame:
    return exports_df.agg(F.max("taken_at").alias("last_export"))
