"""Jobs that handle declared schemas, schema inference and schema evolution for `source_records`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    map_filter,
    when,
    xxhash64,
)

from tableferry.destination import Destination
from tableferry.execution import SplitRows, create_local_df, materialize
from tableferry.functions.cells import (
    JsonKind,
    cast_to_declared_type,
    narrowest_type_name,
)
from tableferry.functions.json_text import is_json_object, variant_to_bigint
from tableferry.functions.numbers import parse_json_number
from tableferry.loading import (
    infer_and_upsert,
    route_to_tables,
    get_saved_layout,
    upsert_inferred,
)
from tableferry.operators.incremental import is_after_cursor
from tableferry.operators.inference import (
    infer_columns,
    collect_field_kinds,
    explode_fields,
    get_schema_history,
)
from tableferry.operators.lookups import join_lookup
from tableferry.operators.merge import get_latest_records
from tableferry.operators.quality import quarantine
from tableferry.sources.feed import (
    FEED_ORDER,
    NOT_AN_OBJECT,
    to_quarantine_records,
    filter_by_tables,
    with_cells,
    with_record,
)
from tableferry.sources.tables import read_table
from tableferry.specs import TableSpec

SAMPLES = TableSpec(
    "samples",
    key=("id",),
    columns={
        "id": "LONG",
        "flag": "BOOLEAN",
        "small": "SHORT",
        "big": "LONG",
        "amount": "DECIMAL(15,2)",
        "ratio": "FLOAT",
        "score": "DOUBLE",
        "day": "NAIVE_DATE",
        "local_time": "NAIVE_DATETIME",
        "utc_time": "UTC_DATETIME",
        "blob": "BINARY",
        "markup": "XML",
        "label": "STRING",
        "extra": "JSON",
        "remark": "STRING",
    },
)
READINGS = TableSpec("readings", key=("id",))
_READING_VALUES_SCHEMA = "id bigint, column_name string, column_type string, number_value double, text_value string"


def declared_types_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Load `samples` into a table that declares every supported type.

    Values that cannot be cast to their column's type become null and are counted in the row's `failed_values`.
    Undeclared fields get inferred columns unless they are always null. The binary column is returned as hex.
    """
    target = target or Destination(spark)
    records_df = with_record(
        filter_by_tables(read_table(spark, data_dir, "source_records"), SAMPLES.name),
        "id: variant",
    )
    keyed_df = records_df.select(
        variant_to_bigint(col("record.id")).alias("id"), "record_no", "payload"
    ).dropna(subset="id")
    latest_df = materialize(
        with_cells(get_latest_records(keyed_df, SAMPLES.key, FEED_ORDER)).select(
            "id", "cells"
        )
    )
    infer_and_upsert(target, SAMPLES, latest_df)
    target.commit()

    table_df = target.table(SAMPLES.name).withColumn("blob", F.hex("blob"))
    origin_column = get_saved_layout(target, SAMPLES.name).names.get("origin")
    origin_text = (
        (table_df[origin_column] if origin_column else lit(None))
        .cast("string")
        .alias("origin")
    )
    return table_df.select(
        *SAMPLES.columns, origin_text, "failed_values"
    ).withColumnRenamed("blob", "blob_hex")


def inferred_types_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Load every feed table using schema inference alone, deriving each column's type from all of its values.

    Records are written to `inferred_<table>`, keyed by `record_no`, with objects and arrays as JSON strings.
    Returns the inferred columns.
    """
    target = target or Destination(spark)
    feed_df = read_table(spark, data_dir, "source_records").select(
        "record_no", "table_name", "payload"
    )
    table_splits = SplitRows(
        _parse_json_objects(feed_df.distinct()).drop("payload"), "table_name"
    )
    columns_df = materialize(infer_columns(table_splits.rows, ["table_name"]))
    route_to_tables(
        target,
        {
            name: TableSpec(f"inferred_{name}", FEED_ORDER)
            for name in table_splits.values()
        },
        table_splits,
        columns_df,
    )
    rejected_df = quarantine(
        feed_df, {NOT_AN_OBJECT: ~is_json_object(col("payload"))}
    ).rejected
    target.quarantine("quarantined_records", to_quarantine_records(rejected_df))
    target.commit()
    return columns_df.select(
        "table_name", "column_name", "column_type", "filled_records"
    )


def schema_change_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Load `readings` one sync run at a time, evolving the schema as the source adds columns and changes types.

    Each run widens the stored schema as needed, logs its inferred columns in `reading_columns`, and commits
    its `sync_no`. Returns the stored values in long format with their column type, as numbers where they
    parse and as strings otherwise.
    """
    target = target or Destination(spark)
    cells = col("cells")
    readings_df = (
        with_cells(
            filter_by_tables(
                read_table(spark, data_dir, "source_records"), READINGS.name
            )
        )
        .withColumn("id", cast_to_declared_type(cells["id"], "LONG"))
        .dropna(subset="id")
        .select(
            "id",
            "sync_no",
            "record_no",
            map_filter(cells, lambda name, _: name != "id").alias("cells"),
        )
    )
    run_splits = SplitRows(
        readings_df.where(is_after_cursor("sync_no", target.state.get("sync_no"))),
        "sync_no",
    )
    columns_df = materialize(infer_columns(run_splits.rows, ["sync_no"]))
    field_kinds_by_run = collect_field_kinds(columns_df, "sync_no")
    for sync_no in run_splits.values():
        batch_df = get_latest_records(
            run_splits.part(sync_no), READINGS.key, FEED_ORDER
        ).select("id", "cells")
        upsert_inferred(target, READINGS, batch_df, field_kinds_by_run.get(sync_no, {}))
        target.append("reading_columns", columns_df.where(col("sync_no") == sync_no))
        target.commit(sync_no=sync_no)
    if READINGS.name not in target.table_names:
        return create_local_df(spark, [], _READING_VALUES_SCHEMA)

    values_df = get_saved_layout(target, READINGS.name).gather(
        target.table(READINGS.name), READINGS.key
    )
    final_type = narrowest_type_name(bit_or("kinds")).alias("column_type")
    types_df = target.table("reading_columns").groupBy("column_name").agg(final_type)
    number_value = parse_json_number(col("text"))
    return join_lookup(values_df, types_df, "column_name").select(
        "id",
        "column_name",
        "column_type",
        number_value.alias("number_value"),
        when(number_value.isNull(), col("text")).alias("text_value"),
    )


def schema_widening_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column that a sync run added or widened, across all feed tables."""
    return get_schema_history(
        _parse_json_objects(read_table(spark, data_dir, "source_records")),
        "table_name",
        "sync_no",
    )


def feed_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every string or integer field, to help validate or choose primary keys.

    Uses a HyperLogLog sketch with 2^14 buckets, which has a standard error below one percent.
    """
    feed_df = read_table(spark, data_dir, "source_records").select(
        "record_no", "table_name", "payload"
    )
    is_key_candidate = (col("kind") == JsonKind.STRING.value) | col("text").rlike(
        r"\A-?\d+\z"
    )
    # Hash first so empty strings are counted; the sketch would otherwise ignore them.
    approx_distinct = hll_sketch_estimate(hll_sketch_agg(xxhash64("text"), 14))
    return (
        explode_fields(with_cells(feed_df.distinct()), ["table_name"])
        .where(is_key_candidate)
        .groupBy("table_name", "column_name")
        .agg(
            count("*").alias("filled_records"), approx_distinct.alias("approx_distinct")
        )
    )


def _parse_json_objects(feed_df: DataFrame) -> DataFrame:
    return with_cells(feed_df).dropna(subset="cells")
