"""Reprocess quarantined records from `source_records` after a validation rule change or a data repair."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit, when

from tableferry.destination import Destination
from tableferry.execution import stage
from tableferry.operators.incremental import is_after_cursor
from tableferry.operators.merge import get_latest_records, upsert_if_newer
from tableferry.plans.feed_routing import FEED_TABLES
from tableferry.sources.feed import (
    FEED_ORDER,
    to_quarantine_records,
    filter_by_tables,
    with_row_key,
)
from tableferry.sources.tables import read_table

KEY_FIELDS = {spec.name: "id" for spec in FEED_TABLES if spec.key == ("id",)}
RECORDS = "records"
ACCEPTED = "accepted_records"
QUARANTINE = "quarantined_records"

_STORED_COLUMNS = ("table_name", "row_key", "record_no", "changed_at", "payload")


def load_timestamped_records(feed_df: DataFrame, target: Destination) -> None:
    """Load new records with a key and a change timestamp into `records/<table>`, and quarantine the rest."""
    new_records_df = filter_by_tables(feed_df, *KEY_FIELDS).where(
        is_after_cursor("record_no", target.state.get("last_record_no"))
    )
    reason = coalesce("reason", when(isnull("changed_at"), "missing_changed_at"))
    validated_df = stage(
        with_row_key(new_records_df.distinct(), KEY_FIELDS).withColumn("reason", reason)
    )
    _store(validated_df, "loaded", target)
    target.append(QUARANTINE, _get_remaining_rejects(validated_df, raw=col("payload")))
    target.commit(validated_df.agg(F.max("record_no").alias("last_record_no")))


def replay_quarantine(repairs_df: DataFrame, target: Destination) -> None:
    """Reprocess each quarantined record with its latest repair, no longer requiring a change timestamp.

    Accepted records are stored and removed from quarantine in the same commit, and never overwrite a newer row. The
    rest remain with their raw payload, `tried_payload` and an updated reason. `replay_counts` aggregates all replays.
    """
    latest_repairs_df = get_latest_records(
        repairs_df, ["record_no"], ["repair_no"]
    ).withColumnRenamed("payload", "repaired")
    quarantined_df = (
        target.table(QUARANTINE)
        .withColumnRenamed("payload", "raw")
        .join(latest_repairs_df, "record_no", "left")
    )
    replay_payload = (
        when(isnull("repair_no"), col("raw"))
        .otherwise(col("repaired"))
        .alias("payload")
    )
    validated_df = stage(
        with_row_key(
            quarantined_df.select(
                "record_no", "table_name", "changed_at", "raw", replay_payload
            ),
            KEY_FIELDS,
        )
    )
    _store(validated_df, "replayed", target)
    target.flush()
    target.replace(QUARANTINE, _get_remaining_rejects(validated_df, raw=col("raw")))

    is_replayed = col("outcome") == "replayed"
    counts_df = (
        get_record_outcomes(target)
        .groupBy("table_name")
        .agg(
            count_if(is_replayed).alias("replayed"),
            count_if(is_replayed & ~col("stored")).alias("outdated"),
            count_if(col("outcome") == "quarantined").alias("still_quarantined"),
        )
    )
    target.replace("replay_counts", counts_df)
    target.commit()


def get_record_outcomes(target: Destination) -> DataFrame:
    """Return each record's `outcome`, `row_key`, last attempted `payload`, and whether it is currently `stored`."""
    quarantined_df = target.table(QUARANTINE).withColumns(
        {"payload": col("tried_payload"), "outcome": lit("quarantined")}
    )
    current_df = target.table(RECORDS).select("record_no", lit(True).alias("stored"))
    records_df = (
        target.table(ACCEPTED)
        .unionByName(quarantined_df, allowMissingColumns=True)
        .join(current_df, "record_no", "left")
    )
    is_stored = isnotnull("stored").alias("stored")
    return records_df.select(
        "record_no", "table_name", "outcome", "row_key", "payload", is_stored
    )


def quarantine_replay_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Load the feed with strict validation, then replay quarantined records with the repairs in `record_repairs`."""
    target = target or Destination(spark)
    load_timestamped_records(read_table(spark, data_dir, "source_records"), target)
    replay_quarantine(read_table(spark, data_dir, "record_repairs"), target)
    return get_record_outcomes(target)


def _store(validated_df: DataFrame, outcome: str, target: Destination) -> None:
    accepted_df = validated_df.where(isnull("reason")).select(*_STORED_COLUMNS)
    merged_df = upsert_if_newer(
        target.stored(RECORDS), accepted_df, ["table_name", "row_key"], FEED_ORDER
    )
    target.replace(RECORDS, merged_df, routed_by="table_name")
    target.append(ACCEPTED, accepted_df.withColumn("outcome", lit(outcome)))


def _get_remaining_rejects(validated_df: DataFrame, raw: Column) -> DataFrame:
    rejected_df = validated_df.dropna(subset="reason").withColumns(
        {"tried_payload": col("payload"), "payload": raw}
    )
    return to_quarantine_records(rejected_df, "changed_at", "tried_payload")
