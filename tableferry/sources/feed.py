"""Helpers for a multi-table feed of JSON records, each with a `record_no`, a `table_name` and a `payload`.

Redelivered records are exact duplicates, including `record_no`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, isnull, try_element_at, when

from tableferry.execution import with_computed
from tableferry.functions.cells import json_cells
from tableferry.functions.json_text import (
    variant_to_key_string,
    read_json,
    truncate_to_parser_depth,
)
from tableferry.specs import quoted

FEED_ORDER = ("record_no",)
NOT_AN_OBJECT = "not_a_json_object"


def filter_by_tables(feed_df: DataFrame, *tables: str) -> DataFrame:
    """Filter the feed to records for the given tables."""
    return feed_df.where(col("table_name").isin(*tables))


def with_record(df: DataFrame, fields_ddl: str) -> DataFrame:
    """Parse the payload into a `record` struct using `fields_ddl`. It is null unless the payload is a JSON object."""
    return with_computed(
        df,
        "record",
        read_json(truncate_to_parser_depth(col("payload")), f"struct<{fields_ddl}>"),
    )


def with_cells(df: DataFrame) -> DataFrame:
    """Add `cells`, containing all payload fields. It is null unless the payload is a JSON object."""
    return with_computed(df, "cells", json_cells(col("payload")))


def with_row_key(df: DataFrame, key_fields: Mapping[str, str]) -> DataFrame:
    """Add `row_key`, each table's key field as a string, and a rejection `reason` for records without a valid key."""
    fields_ddl = ", ".join(
        f"{quoted(field)}: variant" for field in sorted(set(key_fields.values()))
    )
    key_variant = lookup_by_table(
        {table_name: col("record")[field] for table_name, field in key_fields.items()}
    )
    raw_key = try_element_at(
        from_json("payload", "map<string,string>"), lookup_by_table(key_fields)
    )
    reason = when(isnull("record"), NOT_AN_OBJECT).when(
        isnull("row_key"), "unusable_key"
    )
    keyed_df = with_computed(
        with_record(df, fields_ddl),
        "row_key",
        variant_to_key_string(key_variant, raw_key),
    )
    return keyed_df.withColumn("reason", reason).drop("record")


def lookup_by_table(values_by_table: Mapping[str, Column | str]) -> Column:
    """Look up a value by the record's `table_name`, returning null for unmapped tables."""
    table_name = col("table_name")
    return coalesce(
        *(when(table_name == name, value) for name, value in values_by_table.items())
    )


def to_quarantine_records(rejected_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the quarantine columns needed to identify, fix and reprocess rejected records."""
    return rejected_df.select(
        "record_no", "table_name", "payload", "reason", *extra_columns
    )
