"""Jobs that build destination table declarations from `catalog_columns`, the column catalogs of many databases."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_join,
    col,
    concat_ws,
    lower,
    size,
    transform,
    when,
)

from tableferry.destination import Destination
from tableferry.errors import MissingSettingError, require_settings
from tableferry.execution import stage
from tableferry.functions.keys import has_null_key
from tableferry.operators.catalog import (
    discover_tables,
    map_source_types,
    normalize_catalog_names,
    to_table_spec,
)
from tableferry.operators.lookups import join_lookup
from tableferry.operators.merge import add_sync_metadata, upsert_if_newer
from tableferry.operators.quality import quarantine
from tableferry.operators.schema import conform_to_schema, normalize_column_names
from tableferry.sources.tables import read_table
from tableferry.specs import TableSpec

SCHEMA_KEY = ("database_name", "schema_name")
TABLE_KEY = (*SCHEMA_KEY, "table_name")


def history_table_discovery(
    spark: SparkSession,
    data_dir: str,
    target: Destination | None = None,
    cursor_column: str = "updated_at",
) -> DataFrame:
    """Declare every SQL Server user table, adding the cursor column to its primary key to preserve history."""
    target = target or Destination(spark)
    catalog = read_table(spark, data_dir, "catalog_columns").where(
        (col("dialect") == "sqlserver")
        & (col("table_type") == "BASE TABLE")
        & ~col("table_name").rlike(r"(?i)\Asys")
    )
    key = col("key")
    is_incremental = array_contains("columns.name", cursor_column)
    key_needs_cursor = is_incremental & ~array_contains(key, cursor_column)
    declarations = discover_tables(catalog, TABLE_KEY).withColumns(
        {
            "destination": concat_ws("_", "schema_name", "table_name"),
            "key": when(key_needs_cursor, array_append(key, cursor_column)).otherwise(
                key
            ),
            "incremental": is_incremental,
        }
    )
    return _save_declarations(target, declarations).select(
        *TABLE_KEY,
        "destination",
        array_join("columns.name", ",").alias("column_list"),
        when(size(key) > 0, array_join(key, ",")).alias("primary_key"),
        "incremental",
    )


def allow_listed_schema_discovery(
    spark: SparkSession,
    data_dir: str,
    target: Destination | None = None,
    tables: Sequence[str] = ("orders", "products"),
) -> DataFrame:
    """Declare the allow-listed Snowflake tables and views with column types, primary keys and lowercase names."""
    require_settings({"tables": tables}, "tables")
    target = target or Destination(spark)
    catalog = (
        read_table(spark, data_dir, "catalog_columns")
        .withColumns(
            {"destination": lower("table_name"), "column_name": lower("column_name")}
        )
        .where(
            (col("dialect") == "snowflake")
            & col("destination").isin([name.lower() for name in tables])
        )
    )
    column_definitions = transform(
        "columns", lambda column: concat_ws(":", column["name"], column["type"])
    )
    return _save_declarations(
        target, discover_tables(catalog, [*SCHEMA_KEY, "destination"])
    ).select(
        *SCHEMA_KEY,
        "destination",
        array_join(column_definitions, ",").alias("column_list"),
        array_join("key", ",").alias("primary_key"),
        size("columns").cast("bigint").alias("column_count"),
    )


def sync_discovered_tables(
    catalog: DataFrame,
    read_source: Callable[[str], DataFrame],
    settings: Mapping[str, Any],
    target: Destination,
    cursor_column: str = "created_at",
    start: date = date(1990, 1, 1),
) -> list[TableSpec]:
    """Discover the configured tables in a schema's catalog, and load each using only its stored declaration.

    Rows dated after `start` are loaded, and those with a null key column go to `quarantined_<table>`. Later runs
    re-read the saved cursor date, since more rows may have arrived for that date.

    Args:
        catalog: The schema's column metadata, in the same format as `catalog_columns`.
        read_source: Reads a source table by its name in the catalog.
        settings: Requires `tables`, the table names to load. The optional `order` maps each destination table to
            the ordering columns used to select the latest record per key.
        target: The destination.
        cursor_column: The lowercase name of the date column used as the incremental cursor.
        start: The exclusive lower bound for the initial load.

    Returns:
        The specs of the discovered tables.
    """
    require_settings(settings, "tables")
    requested = {name.lower() for name in settings["tables"]}
    columns_df = catalog.withColumns(
        {"destination": lower("table_name"), "column_name": lower("column_name")}
    )
    tables = stage(
        discover_tables(
            columns_df.where(col("destination").isin(*requested)),
            ["table_name", "destination"],
        )
    )
    if missing := requested - {
        name for (name,) in tables.select("destination").collect()
    }:
        raise MissingSettingError(
            f"the catalog has no table {', '.join(sorted(missing))}"
        )

    specs = {
        row["table_name"]: to_table_spec(row["destination"], row)
        for row in _save_declarations(target, tables).collect()
    }
    for source_name, spec in specs.items():
        state_key = f"{spec.name}_cursor"
        cursor = col(cursor_column)
        cursor_filter = (
            cursor >= target.state[state_key]
            if state_key in target.state
            else cursor > start
        )
        df = stage(
            conform_to_schema(
                normalize_column_names(read_source(source_name)), spec
            ).where(cursor_filter)
        )
        if spec.key:
            df, rejected_df = quarantine(df, {"incomplete_key": has_null_key(spec.key)})
            target.quarantine(f"quarantined_{spec.name}", rejected_df)
        if order_by := settings.get("order", {}).get(spec.name):
            merged_df = upsert_if_newer(
                target.stored(spec.name),
                add_sync_metadata(df, target.now),
                spec.key,
                order_by,
            )
            target.replace(spec.name, merged_df)
        else:
            target.upsert(spec, df)
        target.commit(df.agg(F.max(cursor).alias(state_key)))
    return list(specs.values())


def source_type_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each catalog column to its destination type and to a lossless type that preserves decimal precision."""
    catalog = read_table(spark, data_dir, "catalog_columns")
    return map_source_types(catalog).select("column_id", "column_type", "lossless_type")


def column_name_normalize(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Normalize column names to lowercase and snake case, and flag name collisions.

    Writes the renames to `column_renames`. Tables with a collision are excluded and listed in `refused_tables`.
    """
    target = target or Destination(spark)
    catalog = read_table(spark, data_dir, "catalog_columns").select(
        *TABLE_KEY, "column_id", "column_name"
    )
    normalized_df = normalize_catalog_names(catalog, TABLE_KEY)
    target.replace(
        "refused_tables", normalized_df.where("collides").select(*TABLE_KEY).distinct()
    )
    valid_renames = join_lookup(
        normalized_df, target.table("refused_tables"), TABLE_KEY, "anti"
    )
    target.replace(
        "column_renames", valid_renames.select(*TABLE_KEY, "column_name", "snake_name")
    )
    target.commit()
    return normalized_df.select("column_id", "lower_name", "snake_name", "collides")


def _save_declarations(target: Destination, declarations: DataFrame) -> DataFrame:
    target.replace("table_declarations", declarations)
    target.commit()
    return target.table("table_declarations")
