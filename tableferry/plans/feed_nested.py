"""Jobs that load the nested drug, food and veterinary reports of `source_records` into flat tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, count, isnull, lit, size, when

from tableferry.destination import Destination
from tableferry.errors import TableWriteError
from tableferry.execution import SplitRows, materialize
from tableferry.functions.cells import (
    JsonKind,
    json_cells,
    stringify_nested,
    text_if_kind,
)
from tableferry.functions.flatten import flat_cells
from tableferry.functions.keys import coalesce_key
from tableferry.functions.times import parse_date
from tableferry.loading import validate_records, infer_and_upsert, route_to_tables
from tableferry.operators.inference import explode_fields
from tableferry.operators.merge import get_latest_records, add_sync_metadata
from tableferry.operators.reshape import normalize_children
from tableferry.plans.feed_routing import REPORT_DATE_FORMAT, REPORT_DATE_FIELDS
from tableferry.sources.feed import (
    FEED_ORDER,
    lookup_by_table,
    filter_by_tables,
    with_record,
)
from tableferry.sources.tables import read_table
from tableferry.specs import SYNCED_AT, TableSpec, text_columns

# Candidate primary key fields for each drug registry, in priority order.
DRUG_KEYS = {
    "drug_ndc": ("product_id", "product_ndc"),
    "drug_event": ("safetyreportid", "receiptdate"),
    "drug_label": ("id", "set_id"),
    "drug_enforcement": ("recall_number", "product_description"),
}
DRUG_TABLES = {name: TableSpec(name, key=("primary_key",)) for name in DRUG_KEYS}
CHILD_KEY = ("_parent_id", "_index")

_RECALL_FIELDS = (
    "recalling_firm",
    "classification",
    "report_date",
    "states",
    "lot_numbers",
    "details",
)
FOOD_RECALLS = TableSpec(
    "food_recalls",
    ("event_id",),
    text_columns("event_id", *_RECALL_FIELDS, "_batch_id", "_data_source"),
)
VET_EVENTS = TableSpec("vet_events", key=("unique_aer_id_number",))


def drug_flatten_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Flatten the four drug registries into one wide table each, and return their values in long format.

    If a registry fails to write, the others are still committed with their cursors.
    """
    target = target or Destination(spark)
    drugs_df = _get_latest_drug_records(spark, data_dir, target)
    rows_by_table = SplitRows(_flatten_payload(drugs_df), "table_name")
    route_to_tables(target, DRUG_TABLES, rows_by_table)
    try:
        target.flush()
    except TableWriteError as error:
        target.commit(
            _compute_date_cursors(
                rows_by_table.rows.where(~col("table_name").isin(*error.failures))
            )
        )
        raise
    target.commit(_compute_date_cursors(rows_by_table.rows))
    exploded_df = explode_fields(rows_by_table.rows, ["table_name", "primary_key"])
    return exploded_df.drop("kind").withColumnRenamed("text", "cell")


def drug_child_table_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Normalize the drug registries into parent tables and a child table for each list of objects.

    Parent tables have nested objects flattened and a `<list>_count` column for each child list. Child tables are
    rebuilt on every run, so replacing a record leaves no orphaned rows. Returns the child values in long format.
    """
    target = target or Destination(spark)
    drugs_df = materialize(_get_latest_drug_records(spark, data_dir, target))
    parents = SplitRows(
        _flatten_payload(drugs_df, count_child_lists=True), "table_name"
    )
    child_df = normalize_children(
        drugs_df.select(
            "table_name", drugs_df["primary_key"].alias("_parent_id"), "payload"
        )
    )
    children = SplitRows(
        child_df.withColumn("table_name", concat_ws("_", "table_name", "list_name")),
        "table_name",
    )
    child_specs = {name: TableSpec(name, CHILD_KEY) for name in children.values()}
    target.forget(*target.state.get("child_tables", ()))
    route_to_tables(target, DRUG_TABLES, parents)
    route_to_tables(target, child_specs, children)
    target.commit(_compute_date_cursors(drugs_df), child_tables=list(child_specs))
    exploded_df = explode_fields(
        children.rows, ["table_name", *CHILD_KEY, "sibling_count"]
    )
    renamed_df = exploded_df.withColumnsRenamed(
        {"table_name": "child_table", "text": "cell"}
    )
    return renamed_df.select(
        "child_table", *CHILD_KEY, "column_name", "cell", "sibling_count"
    )


def food_recall_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Upsert food recalls with nested values serialized as strings, adding sync time, batch and source metadata."""
    target = target or Destination(spark)
    recalls_df = (
        _get_latest_feed_records(spark, data_dir, target, FOOD_RECALLS)
        .withColumn("cells", stringify_nested(json_cells(col("payload"))))
        .withColumns({field: _cell_text(field) for field in _RECALL_FIELDS})
    )
    batch_id = concat(lit("batch_"), "sync_no")
    target.upsert(
        FOOD_RECALLS,
        add_sync_metadata(
            recalls_df, target.now, _batch_id=batch_id, _data_source=FOOD_RECALLS.name
        ),
    )
    target_df = target.table(FOOD_RECALLS.name)
    target.commit(
        target_df.agg(count("*").alias("record_count")), last_synced_at=target.now
    )
    return target_df.select(
        "event_id", *_RECALL_FIELDS, SYNCED_AT, "_batch_id", "_data_source"
    )


def vet_event_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Flatten veterinary adverse events into one wide table with an inferred schema.

    Returns the main columns of each event and its total number of populated columns.
    """
    target = target or Destination(spark)
    reports_df = _get_latest_feed_records(spark, data_dir, target, VET_EVENTS)
    events_df = materialize(
        _flatten_payload(reports_df).select(*VET_EVENTS.key, "cells")
    )
    infer_and_upsert(target, VET_EVENTS, events_df)
    target.commit(events_df.agg(count("*").alias("processed_count")))
    return events_df.select(
        *VET_EVENTS.key,
        *map(_cell_text, ("receivedate", "animal_species")),
        text_if_kind(col("cells.animal_weight_min"), JsonKind.NUMBER)
        .cast("double")
        .alias("animal_weight_min"),
        *map(
            _cell_text,
            (
                "drug_0_name",
                "drug_1_name",
                "drug_0_active_ingredients_0_name",
                "reaction_0_term",
                "outcome",
            ),
        ),
        size("cells").alias("filled_columns"),
    )


def _get_latest_feed_records(
    spark: SparkSession, data_dir: str, target: Destination, spec: TableSpec
) -> DataFrame:
    """Return the latest record for each key of a table. Records with a null key are quarantined."""
    (key,) = spec.key
    records_df = with_record(
        filter_by_tables(read_table(spark, data_dir, "source_records"), spec.name),
        f"{key}: string",
    )
    valid_df = validate_records(
        target, records_df.select("*", f"record.{key}"), {"missing_key": isnull(key)}
    )
    return get_latest_records(
        valid_df.select(key, "record_no", "sync_no", "payload"), spec.key, FEED_ORDER
    )


def _get_latest_drug_records(
    spark: SparkSession, data_dir: str, target: Destination
) -> DataFrame:
    """Return the latest record per registry and `primary_key`. Records without a natural key get a surrogate key."""
    fields = sorted(
        {
            field
            for name, keys in DRUG_KEYS.items()
            for field in (*keys, REPORT_DATE_FIELDS[name])
        }
    )
    feed_df = filter_by_tables(
        read_table(spark, data_dir, "source_records"), *DRUG_KEYS
    )
    valid_df = validate_records(
        target,
        with_record(feed_df, ", ".join(f"{field}: string" for field in fields)),
        {},
    )
    record = col("record")
    natural_key = lookup_by_table(
        {
            name: coalesce_key(*(record[key] for key in keys))
            for name, keys in DRUG_KEYS.items()
        }
    )
    keyed_df = valid_df.select(
        "table_name",
        coalesce_key(natural_key, concat_ws("_", "table_name", "record_no")).alias(
            "primary_key"
        ),
        lookup_by_table(
            {name: record[REPORT_DATE_FIELDS[name]] for name in DRUG_KEYS}
        ).alias("record_date"),
        "record_no",
        "payload",
    )
    return get_latest_records(keyed_df, ["table_name", "primary_key"], FEED_ORDER)


def _flatten_payload(df: DataFrame, count_child_lists: bool = False) -> DataFrame:
    cells = flat_cells(col("payload"), count_child_lists=count_child_lists)
    return df.withColumn("cells", cells).drop("payload")


def _compute_date_cursors(drugs_df: DataFrame) -> DataFrame:
    dates_df = drugs_df.select(
        "table_name", parse_date(col("record_date"), [REPORT_DATE_FORMAT]).alias("day")
    )
    return dates_df.agg(
        *(
            F.max(when(dates_df["table_name"] == name, dates_df["day"])).alias(
                f"{name}_cursor"
            )
            for name in DRUG_KEYS
        )
    )


def _cell_text(member: str) -> Column:
    return col(f"cells.{member}.text").alias(member)
