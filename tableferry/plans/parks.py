"""Load the park directory: four related tables from `source_records`, each with its own field mapping."""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from tableferry.destination import Destination
from tableferry.execution import materialize
from tableferry.functions.numbers import plain_number
from tableferry.functions.text import pluck
from tableferry.operators.reshape import project_columns
from tableferry.sources.feed import FEED_ORDER, filter_by_tables, with_record
from tableferry.sources.tables import read_table
from tableferry.specs import TableSpec


class FieldMapping(NamedTuple):
    """A column's source field, default for nulls, conversion function and declared type."""

    member: str
    default: str | None = None
    convert: Callable[[Column], Column] = lambda value: value
    column_type: str = "STRING"


def _plucked_field(array_field: str, field: str) -> FieldMapping:
    return FieldMapping(array_field, convert=partial(pluck, field=field))


_RECORD_SCHEMA = """
    id: string, fullName: string, title: string, description: string, listingDescription: string,
    category: string, url: string, parkCode: string, latitude: string, longitude: string,
    states: array<string>, activities: array<struct<name: string>>,
    relatedParks: array<struct<parkCode: string, fullName: string>>"""
_ID_FIELD = FieldMapping("id", "Unknown ID")

# Column mappings for each table. The first column is the key.
PARK_TABLES = {
    "parks": {
        "park_id": _ID_FIELD,
        "name": FieldMapping("fullName", "No Name"),
        "description": FieldMapping("description", "No Description"),
        "states": FieldMapping("states", "", partial(array_join, delimiter=", ")),
        "latitude": FieldMapping(
            "latitude", convert=plain_number, column_type="DOUBLE"
        ),
        "longitude": FieldMapping(
            "longitude", convert=plain_number, column_type="DOUBLE"
        ),
        "activities": _plucked_field("activities", "name"),
    },
    "alerts": {
        "alert_id": _ID_FIELD,
        "park_code": FieldMapping("parkCode", ""),
        "title": FieldMapping("title", "No Title"),
        "description": FieldMapping("description", "No Description"),
        "category": FieldMapping("category", "No Category"),
        "url": FieldMapping("url", ""),
    },
    "articles": {
        "article_id": _ID_FIELD,
        "title": FieldMapping("title", "No Title"),
        "description": FieldMapping("listingDescription", ""),
        "url": FieldMapping("url", ""),
        "park_codes": _plucked_field("relatedParks", "parkCode"),
        "park_names": _plucked_field("relatedParks", "fullName"),
    },
    "park_people": {
        "person_id": _ID_FIELD,
        "name": FieldMapping("title", "No Name"),
        "description": FieldMapping("listingDescription", "No Description"),
        "url": FieldMapping("url", ""),
        "park_codes": _plucked_field("relatedParks", "parkCode"),
    },
}
# The directory's output columns. Each table's source columns map to them by position.
_DIRECTORY_COLUMNS = (
    "record_id",
    "title",
    "description",
    "related",
    "latitude",
    "longitude",
)
_DIRECTORY_SOURCE_COLUMNS = {
    "parks": ("park_id", "name", "description", "activities", "latitude", "longitude"),
    "alerts": ("alert_id", "title", "description", "park_code"),
    "articles": ("article_id", "title", "description", "park_codes"),
    "park_people": ("person_id", "name", "description", "park_codes"),
}


def park_directory_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Upsert parks, alerts, articles and people into separate tables and return their union as one directory."""
    target = target or Destination(spark)
    feed_df = filter_by_tables(
        read_table(spark, data_dir, "source_records"), *PARK_TABLES
    )
    records_df = materialize(
        with_record(feed_df, _RECORD_SCHEMA)
        .select("table_name", "record_no", "record")
        .dropna()
    )
    for name, fields in PARK_TABLES.items():
        key, *_ = fields
        spec = TableSpec(
            name,
            (key,),
            {column: field.column_type for column, field in fields.items()},
        )
        column_exprs = {
            column: field.convert(col(f"record.{field.member}"))
            for column, field in fields.items()
        }
        defaults = {
            column: field.default
            for column, field in fields.items()
            if field.default is not None
        }
        target.upsert(
            spec,
            project_columns(filter_by_tables(records_df, name), column_exprs, defaults),
            order=FEED_ORDER,
        )
    target.commit()

    directory_dfs = (
        target.table(name)
        .select(lit(name), *source_columns)
        .toDF("table_name", *_DIRECTORY_COLUMNS[: len(source_columns)])
        for name, source_columns in _DIRECTORY_SOURCE_COLUMNS.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), directory_dfs
    )
