"""Flatten and normalize nested records into relational tables."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, inline, lit, posexplode, size, struct

from tableferry.functions import json_tokens as tokens
from tableferry.functions.cells import parse_object_cells
from tableferry.functions.json_text import to_json_text


def project_columns(
    rows: DataFrame,
    mapping: Mapping[str, Column | str],
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Add named columns from nested field paths or expressions. Defaults replace nulls but not empty strings."""
    columns = {
        name: col(source) if isinstance(source, str) else source
        for name, source in mapping.items()
    }
    for name, default in (defaults or {}).items():
        columns[name] = coalesce(columns[name], lit(default))
    return rows.withColumns(columns)


def explode_structs(
    rows: DataFrame, array_col: str, index_col: str = "record_index"
) -> DataFrame:
    """Explode an array of structs into one row per element, with its fields, 0-based index and the other columns.

    Rows with a null or empty array are dropped.
    """
    other_cols = [name for name in rows.columns if name != array_col]
    exploded_df = rows.select(
        *other_cols, posexplode(array_col).alias(index_col, "_element")
    )
    return exploded_df.select(*other_cols, index_col, "_element.*")


def split_children(
    rows: DataFrame, parent_cols: Sequence[str], lists: Sequence[str]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Split rows into a parent table without the arrays and one child table per array, including `parent_cols`."""
    return rows.drop(*lists), {
        name: explode_structs(rows.select(*parent_cols, name), name) for name in lists
    }


def nest_as_json(rows: DataFrame, lists: Mapping[str, str]) -> DataFrame:
    """Serialize arrays to JSON strings. `lists` maps output names to source columns. A null array becomes `[]`."""
    return rows.withColumns(
        {
            name: coalesce(to_json_text(rows[source]), lit("[]"))
            for name, source in lists.items()
        }
    )


def split_columns(
    rows: DataFrame, key: Sequence[str], groups: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Split rows into one table per group of columns, all sharing the key."""
    return {name: rows.select(*key, *columns) for name, columns in groups.items()}


def normalize_children(rows: DataFrame, json_col: str = "payload") -> DataFrame:
    """Explode each top-level array of objects in a valid JSON object into one row per element.

    Returns:
        The other columns of `rows`; `list_name`; the 0-based `_index`; `sibling_count` (the array length); and
        the element's `cells`.
    """

    def parse_child_array(name: Column, value: Column) -> Column:
        return struct(
            name.alias("list_name"), tokens.parse_object_array(value).alias("_elements")
        )

    other_cols = [name for name in rows.columns if name != json_col]
    arrays_df = rows.select(
        *other_cols,
        inline(tokens.members(tokens.label_brackets(col(json_col)), parse_child_array))
    )
    elements_df = arrays_df.withColumn("sibling_count", size("_elements")).select(
        *other_cols,
        "list_name",
        "sibling_count",
        posexplode("_elements").alias("_index", "_element")
    )
    return elements_df.withColumn("cells", parse_object_cells(col("_element"))).drop(
        "_element"
    )
