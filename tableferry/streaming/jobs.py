"""Streaming sync jobs. Each loads the available data into a destination and resumes from its checkpoint when rerun."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, lit

from tableferry.destination import Destination
from tableferry.execution import materialize, stage
from tableferry.functions.json_text import is_json_object
from tableferry.functions.times import iso_instant
from tableferry.loading import validate_csv_rows
from tableferry.operators import changes
from tableferry.operators.key_sets import KeySet
from tableferry.operators.merge import to_history_spec, upsert_if_newer
from tableferry.operators.quality import quarantine
from tableferry.operators.schema import conform_to_schema
from tableferry.sources import responses as api
from tableferry.sources.csv_files import FILE_ORDER, select_fields
from tableferry.sources.feed import NOT_AN_OBJECT
from tableferry.specs import TableSpec
from tableferry.streaming.runner import sync_stream


def stream_changes(
    change_log: DataFrame, base_df: DataFrame, spec: TableSpec, target: Destination
) -> None:
    """Apply a CDC stream to `base_df` as if every change had arrived exactly once and in `seq` order.

    The net change per key is stored in `<table>_net_changes`, so late-arriving changes are still applied in the
    correct order. The table is written after each batch, and changes with missing keys are quarantined. Only the
    keys in the batch are recomputed, unless it contains a newer truncate, which affects every row.
    """
    net_changes_table = f"{spec.name}_net_changes"

    def load_batch(batch_df: DataFrame, dest: Destination) -> None:
        valid_df, rejected_df = changes.validate_change_keys(batch_df, spec)
        dest.quarantine("quarantined_changes", rejected_df)
        net_df = stage(changes.net_changes(valid_df, spec))
        prev_net_df = dest.stored(net_changes_table)
        prev_truncate_seq = dest.state.get("truncate_seq")
        last_truncate = greatest(
            changes.last_seq_for_op(changes.TRUNCATE),
            lit(prev_truncate_seq).cast("bigint"),
        )
        truncate_seq = dest.state["truncate_seq"] = batch_df.agg(last_truncate).first()[
            0
        ]
        if prev_net_df is None:
            dest.replace(net_changes_table, net_df)
            dest.replace(
                spec.name,
                changes.apply_net_changes(
                    base_df, net_df, spec, truncate_seq, dest.now
                ),
            )
            return

        keys = KeySet(net_df, spec.key)
        net_df = stage(
            changes.merge_net_changes(keys.matching(prev_net_df), net_df, spec)
        )
        dest.replace(net_changes_table, net_df.unionByName(keys.others(prev_net_df)))
        if truncate_seq == prev_truncate_seq:
            changed_df = changes.apply_net_changes(
                keys.matching(base_df), net_df, spec, truncate_seq, dest.now
            )
            dest.replace(
                spec.name, changed_df.unionByName(keys.others(dest.table(spec.name)))
            )
        else:
            dest.replace(
                spec.name,
                changes.apply_net_changes(
                    base_df, dest.table(net_changes_table), spec, truncate_seq, dest.now
                ),
            )

    sync_stream(change_log, target, load_batch)


def stream_history(
    versions: DataFrame,
    spec: TableSpec,
    time_col: str,
    order_col: str,
    target: Destination,
) -> None:
    """Keep the row with the highest `order_col` per key and update time. Quarantine rows with a null `time_col`."""
    key = to_history_spec(spec, time_col).key

    def load_batch(batch_df: DataFrame, dest: Destination) -> None:
        valid_df, rejected_df = quarantine(
            batch_df, {f"missing_{time_col}": isnull(time_col)}
        )
        typed_df = conform_to_schema(valid_df, spec, also=[order_col])
        dest.replace(
            spec.name,
            upsert_if_newer(dest.stored(spec.name), typed_df, key, [order_col]),
        )
        dest.quarantine("quarantined_versions", rejected_df)

    sync_stream(versions, target, load_batch)


def stream_cursors(
    df: DataFrame, scope_col: str, cursor_cols: Mapping[str, str], target: Destination
) -> None:
    """Track per-scope high-water marks in streaming state, across batches and restarts.

    `cursor_cols` maps cursor names to source columns. Each batch upserts the cursors it touched into `cursors`.
    """

    def load_batch(changed_df: DataFrame, dest: Destination) -> None:
        dest.upsert(TableSpec("cursors", key=(scope_col,)), changed_df)

    cursors_df = df.groupBy(scope_col).agg(
        *(F.max(column).alias(name) for name, column in cursor_cols.items())
    )
    sync_stream(cursors_df, target, load_batch, mode="update")


def stream_feed(feed: DataFrame, target: Destination) -> None:
    """Write each record of a multi-table feed exactly once, to its table's partition of `records` or to quarantine.

    Redelivered records are deduplicated against all stored `record_no` values, regardless of age. The lookup reads
    only that column, and uses Parquet statistics to skip data outside the batch's `record_no` range.
    """

    def load_batch(batch_df: DataFrame, dest: Destination) -> None:
        new_df = batch_df.dropDuplicates(["record_no"])
        if "records" in dest.table_names:
            existing_df = dest.table("records").unionByName(
                dest.table("quarantined_records").drop("reason")
            )
            min_record_no, max_record_no = batch_df.agg(
                F.min("record_no"), F.max("record_no")
            ).first()
            new_df = new_df.join(
                existing_df.where(
                    col("record_no").between(min_record_no, max_record_no)
                ),
                "record_no",
                "left_anti",
            )
        flagged_df = materialize(
            new_df.withColumn("_is_object", is_json_object(col("payload")))
        )
        valid_df, rejected_df = quarantine(
            flagged_df, {NOT_AN_OBJECT: ~col("_is_object")}
        )
        dest.append("records", valid_df.drop("_is_object"), routed_by="table_name")
        dest.append("quarantined_records", rejected_df.drop("_is_object"))

    sync_stream(feed, target, load_batch)


def summarize_landed_records(target: Destination) -> DataFrame:
    """Summarize the records that `stream_feed` has landed and quarantined for each table."""
    landed_df = target.table("records").select("table_name", "record_no", "changed_at")
    quarantined_df = target.table("quarantined_records").select("table_name", "reason")
    return (
        landed_df.unionByName(quarantined_df, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            count("record_no").alias("landed"),
            count("reason").alias("quarantined"),
            F.max("record_no").alias("last_record_no"),
            F.max("changed_at").alias("last_changed_at"),
        )
    )


def stream_csv_files(files: DataFrame, spec: TableSpec, target: Destination) -> None:
    """Upsert incoming CSV files into a table with a single-column key, reading each file once.

    Each row stores its source file and position, so the newest file takes precedence regardless of arrival order.
    """
    (key,) = spec.key

    def load_batch(batch_df: DataFrame, dest: Destination) -> None:
        valid_df = select_fields(
            validate_csv_rows(dest, batch_df, key, list(spec.columns)), *spec.columns
        )
        typed_df = conform_to_schema(valid_df, spec, also=FILE_ORDER)
        dest.replace(
            spec.name,
            upsert_if_newer(dest.stored(spec.name), typed_df, spec.key, FILE_ORDER),
        )

    sync_stream(files, target, load_batch)


def stream_user_pages(
    responses: DataFrame, endpoint: api.Endpoint, target: Destination
) -> None:
    """Upsert records from landed API responses into the `users` table. An older record never replaces a newer one."""

    def load_batch(batch_df: DataFrame, dest: Destination) -> None:
        records_df = api.explode_page_records(
            api.parse_pages(batch_df, endpoint), "scope_id", "response_id"
        )
        timestamped_df = records_df.withColumn(
            "updated_at", iso_instant(col("updatedAt"))
        )
        rules = {"missing_id": isnull("id"), "bad_updated_at": isnull("updated_at")}
        valid_df, rejected_df = quarantine(timestamped_df, rules)
        order_cols = ["updated_at", *api.FETCH_ORDER]
        dest.replace(
            "users",
            upsert_if_newer(
                dest.stored("users"), valid_df, ["scope_id", "id"], order_cols
            ),
        )
        dest.quarantine("quarantined_users", rejected_df)
        dest.quarantine(
            "quarantined_responses", batch_df.where(~is_json_object(col("body")))
        )

    sync_stream(
        api.filter_successful_responses(responses, endpoint.name), target, load_batch
    )
