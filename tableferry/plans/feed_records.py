"""Jobs that each load one flat table from `source_records`, with table-specific keys and validation rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    isnull,
    json_object_keys,
    when,
)

from tableferry.destination import Destination
from tableferry.functions.json_text import variant_to_bigint
from tableferry.functions.keys import row_hash
from tableferry.functions.times import (
    ISO_WITH_OFFSET,
    format_timestamp,
    iso_instant,
    parse_date,
    parse_timestamp,
)
from tableferry.loading import validate_records
from tableferry.operators.cleaning import derive_calendar, derive_counts, fill_defaults
from tableferry.operators.quality import validate_strict_schema
from tableferry.operators.reshape import nest_as_json
from tableferry.sources.feed import (
    FEED_ORDER,
    to_quarantine_records,
    filter_by_tables,
    with_cells,
    with_record,
)
from tableferry.sources.tables import read_table
from tableferry.specs import ROW_ID, TableSpec, text_columns

_NOTE_FIELDS = ("message", "author", "level")
NOTES = TableSpec(
    "notes", columns={**text_columns(*_NOTE_FIELDS), "_deliveries": "LONG"}
)
PEOPLE = TableSpec(
    "people",
    key=("hash_id",),
    columns={
        **text_columns("hash_id", "first_name", "last_name", "email"),
        "updated_at": "UTC_DATETIME",
    },
)
POSTS = TableSpec(
    "posts", ("id",), {"id": "LONG", "user_id": "LONG", **text_columns("title", "body")}
)
POST_FIELDS = ("userId", "id", "title", "body")
VISITS = TableSpec(
    "visits",
    ("name",),
    {"name": "STRING", "event_time": "UTC_DATETIME", "event_text": "STRING"},
)
VISIT_TIME_FORMATS = ("yyyy/MM/dd HH:mm:ss", "yyyy-MM-dd HH:mm:ss")

_TOBACCO_LIST_FIELDS = (
    "reported_health_problems",
    "reported_product_problems",
    "tobacco_products",
)
_TOBACCO_COUNTS = (
    "number_health_problems",
    "number_product_problems",
    "number_tobacco_products",
)
_TOBACCO_FLAG_SOURCES = {
    "has_health_problems": "number_health_problems",
    "has_product_problems": "number_product_problems",
}
_TOBACCO_DATE_PARTS = ("submitted_year", "submitted_month", "day_of_week")
TOBACCO_DATE_FORMATS = ("yyyyMMdd", "MM/dd/yyyy")
TOBACCO_REPORTS = TableSpec(
    "tobacco_reports",
    key=("report_id",),
    columns={
        "report_id": "LONG",
        "nonuser_affected": "STRING",
        **dict.fromkeys(_TOBACCO_LIST_FIELDS, "JSON"),
        **dict.fromkeys((*_TOBACCO_COUNTS, "total_problems"), "LONG"),
        **dict.fromkeys(_TOBACCO_FLAG_SOURCES, "BOOLEAN"),
        "submitted_on": "NAIVE_DATE",
        **dict.fromkeys(_TOBACCO_DATE_PARTS, "INT"),
    },
)


def keyless_note_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Load `notes`, which has no primary key. Identical records are deduplicated into one row with a `_row_id`."""
    target = target or Destination(spark)
    records_df = _read_parsed_records(
        spark, data_dir, NOTES, ", ".join(f"{field}: string" for field in _NOTE_FIELDS)
    )
    notes_df = records_df.dropna(subset="record").select("record.*", "record_no")
    target.upsert(
        NOTES,
        notes_df.groupBy(*_NOTE_FIELDS).agg(
            count_distinct("record_no").alias("_deliveries")
        ),
    )
    target.commit()
    return target.table(NOTES.name).select(
        ROW_ID, *_NOTE_FIELDS, col("_deliveries").alias("deliveries")
    )


def hashed_key_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Load `people`, which has no usable natural key, using a SHA-1 hash of the raw values as a surrogate key."""
    target = target or Destination(spark)
    records_df = with_cells(
        filter_by_tables(read_table(spark, data_dir, "source_records"), PEOPLE.name)
    )
    cells = col("cells")
    people_df = records_df.dropna(subset="cells").select(
        row_hash(cells, PEOPLE.value_columns).alias("hash_id"),
        *(col(f"cells.{field}.text").alias(field) for field in PEOPLE.value_columns),
    )
    target.upsert(
        PEOPLE,
        people_df.distinct().withColumn("updated_at", iso_instant(col("updated_at"))),
    )
    target.commit()
    return target.rows(PEOPLE)


def strict_post_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Load `posts` with exactly the expected fields. Quarantine the rest, listing their missing and extra fields."""
    target = target or Destination(spark)
    records_df = _read_parsed_records(
        spark,
        data_dir,
        POSTS,
        "id: variant, userId: variant, title: string, body: string",
    )
    posts_df = records_df.select("*", "record.title", "record.body").withColumns(
        {
            "id": variant_to_bigint(col("record.id")),
            "user_id": variant_to_bigint(col("record.userId")),
        }
    )
    actual_fields = when(isnotnull("record"), json_object_keys("payload"))
    valid_df, rejected_df = validate_strict_schema(
        posts_df, actual_fields, POST_FIELDS, {"unusable_id": isnull("id")}
    )
    target.upsert(POSTS, valid_df, order=FEED_ORDER)
    target.quarantine(
        "quarantined_records",
        to_quarantine_records(rejected_df, "missing_fields", "extra_fields"),
    )
    target.commit()
    return target.rows(POSTS)


def mixed_timestamp_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Load `visits`, parsing its two timestamp formats as UTC. Records in any other format are quarantined."""
    target = target or Destination(spark)
    visits_df = (
        _read_parsed_records(spark, data_dir, VISITS, "name: string, timestamp: string")
        .select("*", "record.name")
        .withColumn(
            "event_time", parse_timestamp(col("record.timestamp"), VISIT_TIME_FORMATS)
        )
        .withColumn("event_text", format_timestamp(col("event_time"), ISO_WITH_OFFSET))
    )
    rules = {"missing_name": isnull("name"), "unrecognised_time": isnull("event_time")}
    target.upsert(VISITS, validate_records(target, visits_df, rules), order=FEED_ORDER)
    target.commit()
    return target.rows(VISITS)


def tobacco_report_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Load `tobacco_reports`, filling defaults for missing fields and deriving totals, flags and date parts."""
    target = target or Destination(spark)
    schema_fields = (
        "report_id: variant, date_submitted: string, nonuser_affected: string",
        *(f"{name}: array<string>" for name in _TOBACCO_LIST_FIELDS),
        *(f"{name}: bigint" for name in _TOBACCO_COUNTS),
    )
    reports_df = (
        _read_parsed_records(spark, data_dir, TOBACCO_REPORTS, ", ".join(schema_fields))
        .select("*", "record.*")
        .withColumn("report_id", variant_to_bigint(col("report_id")))
        .withColumn(
            "submitted_on", parse_date(col("date_submitted"), TOBACCO_DATE_FORMATS)
        )
        .transform(nest_as_json, {name: name for name in _TOBACCO_LIST_FIELDS})
        .transform(fill_defaults, {"number_*": 0, "nonuser_affected": ""})
        .transform(derive_counts, "total_problems", _TOBACCO_FLAG_SOURCES)
        .transform(derive_calendar, "submitted_on", _TOBACCO_DATE_PARTS)
    )
    valid_df = validate_records(
        target, reports_df, {"missing_key": isnull("report_id")}
    )
    target.upsert(TOBACCO_REPORTS, valid_df, order=FEED_ORDER)
    target.commit(last_sync_date=target.now.date().isoformat())
    return target.rows(TOBACCO_REPORTS).drop(
        "reported_product_problems", "tobacco_products"
    )


def _read_parsed_records(
    spark: SparkSession, data_dir: str, spec: TableSpec, record_schema: str
) -> DataFrame:
    return with_record(
        filter_by_tables(read_table(spark, data_dir, "source_records"), spec.name),
        record_schema,
    )
