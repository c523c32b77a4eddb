"""Derive table definitions from database catalogs, given as DataFrames with one row per column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    isnotnull,
    lit,
    lower,
    sort_array,
    str_to_map,
    struct,
    try_element_at,
    when,
)

from tableferry.execution import materialize
from tableferry.functions.text import snake_case
from tableferry.operators.lookups import join_lookup
from tableferry.specs import MAX_DECIMAL_DIGITS, TableSpec

# Source types that map to each destination type, by dialect. Unlisted types map to STRING.
SOURCE_TYPES = {
    "sqlserver": {
        "BOOLEAN": ("bit",),
        "SHORT": ("tinyint", "smallint"),
        "INT": ("int", "integer"),
        "LONG": ("bigint",),
        "FLOAT": ("float", "real", "decimal", "numeric", "money", "smallmoney"),
        "NAIVE_DATE": ("date",),
        "NAIVE_DATETIME": ("datetime", "datetime2", "smalldatetime"),
        "UTC_DATETIME": ("datetimeoffset",),
        "BINARY": ("binary", "varbinary", "image"),
    },
    "snowflake": {
        "BOOLEAN": ("BOOLEAN",),
        "INT": ("NUMBER", "INTEGER"),
        "FLOAT": ("FLOAT",),
        "DECIMAL": ("DECIMAL",),
        "NAIVE_DATE": ("DATE",),
    },
}
# Exact numeric (fixed-point) source types, by dialect.
EXACT_NUMERIC_TYPES = {
    "sqlserver": ("decimal", "numeric", "money", "smallmoney"),
    "snowflake": ("NUMBER", "DECIMAL"),
}
CASE_INSENSITIVE_DIALECTS = ("sqlserver",)


def map_source_types(catalog_df: DataFrame) -> DataFrame:
    """Add each column's destination type.

    `column_type` is based only on the source type name. `lossless_type` is the same, except that exact
    numeric types map to DECIMAL when the catalog provides a valid precision and scale.
    """
    dialect = col("dialect")
    data_type = col("data_type")
    type_name = when(
        dialect.isin(*CASE_INSENSITIVE_DIALECTS), lower(data_type)
    ).otherwise(data_type)
    type_key = concat(dialect, lit("."), type_name)
    map_entries = ",".join(
        f"{dialect_name}.{source_type}:{destination_type}"
        for dialect_name, type_mapping in SOURCE_TYPES.items()
        for destination_type, source_types in type_mapping.items()
        for source_type in source_types
    )
    column_type = coalesce(
        try_element_at(str_to_map(lit(map_entries)), type_key), lit("STRING")
    )

    exact_keys = [
        f"{dialect_name}.{name}"
        for dialect_name, names in EXACT_NUMERIC_TYPES.items()
        for name in names
    ]
    precision = col("numeric_precision")
    scale = coalesce("numeric_scale", lit(0))
    is_decimal = (
        type_key.isin(exact_keys)
        & precision.between(1, MAX_DECIMAL_DIGITS)
        & scale.between(0, precision)
    )
    lossless_type = when(is_decimal, format_string("DECIMAL(%d,%d)", precision, scale))
    return catalog_df.withColumn("column_type", column_type).withColumn(
        "lossless_type", coalesce(lossless_type, "column_type")
    )


def discover_tables(catalog_df: DataFrame, table_cols: Sequence[str]) -> DataFrame:
    """Return one table definition per `table_cols` group. Database column limits bound the size of each group.

    Returns:
        `columns`, an array of (`name`, `type`, `lossless_type`) structs in ordinal order, and `key`, the primary
        key column names in key order.
    """
    column_def = struct(
        col("column_name").alias("name"),
        col("column_type").alias("type"),
        "lossless_type",
    )

    def collect_sorted(ordinal_col: str) -> Column:
        sort_entry = when(
            isnotnull(ordinal_col),
            struct(ordinal_col, "column_id", column_def.alias("column")),
        )
        return sort_array(collect_list(sort_entry))["column"]

    return (
        map_source_types(catalog_df)
        .groupBy(*table_cols)
        .agg(
            collect_sorted("ordinal_no").alias("columns"),
            collect_sorted("key_ordinal")["name"].alias("key"),
        )
    )


def to_table_spec(name: str, table_def: Row) -> TableSpec:
    """Convert a `discover_tables` row to a TableSpec. Decimals of unknown precision become STRING to stay exact."""
    types = {column["name"]: column["lossless_type"] for column in table_def["columns"]}
    columns = {
        column: "STRING" if type_name == "DECIMAL" else type_name
        for column, type_name in types.items()
    }
    return TableSpec(name, tuple(table_def["key"]), columns)


def normalize_catalog_names(
    catalog_df: DataFrame, table_cols: Sequence[str]
) -> DataFrame:
    """Add `lower_name`, `snake_name` and `collides`, which flags a duplicate `snake_name` within a table."""
    name_exprs = {
        "lower_name": lower("column_name"),
        "snake_name": snake_case(col("column_name")),
    }
    names_df = materialize(catalog_df.withColumns(name_exprs))
    join_keys = [*table_cols, "snake_name"]
    dupes_df = materialize(names_df.groupBy(*join_keys).count().where(col("count") > 1))
    return (
        join_lookup(names_df, dupes_df, join_keys, "left")
        .withColumn("collides", isnotnull("count"))
        .drop("count")
    )
