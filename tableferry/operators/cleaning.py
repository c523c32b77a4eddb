"""Column-level cleaning and enrichment applied to rows before loading."""

from collections.abc import Mapping, Sequence
from fnmatch import fnmatchcase
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    isnan,
    lit,
    month,
    try_add,
    weekday,
    when,
    year,
)
from pyspark.sql.types import DataType

from tableferry.functions.json_text import is_unpadded_json_object
from tableferry.functions.numbers import plain_number
from tableferry.functions.text import from_base64, to_base64
from tableferry.functions.times import iso_instant


def replace_nan(rows: DataFrame, count_as: str | None = None) -> DataFrame:
    """Replace NaN with null in all floating-point columns, adding a per-row NaN count as `count_as` if given."""
    float_cols = [name for name, dtype in rows.dtypes if dtype in ("float", "double")]
    columns = {name: when(~isnan(name), col(name)) for name in float_cols}
    if count_as:
        columns[count_as] = sum(
            (isnan(name).cast("int") for name in float_cols), lit(0)
        )
    return rows.withColumns(columns)


def fill_defaults(rows: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Fill nulls with the default of the first glob pattern, such as `number_*`, that matches the column name."""
    filled_cols = {}
    for name in rows.columns:
        matching_defaults = [
            value for pattern, value in defaults.items() if fnmatchcase(name, pattern)
        ]
        if matching_defaults:
            filled_cols[name] = coalesce(name, lit(matching_defaults[0]))
    return rows.withColumns(filled_cols)


def lenient_cast(rows: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast string columns to numeric types. Invalid values become null and are preserved in `<name>_raw`."""
    columns = {}
    for name, number_type in types.items():
        raw_value = rows[name]
        columns[name] = number = plain_number(raw_value, number_type)
        columns[f"{name}_raw"] = when(number.isNull(), raw_value)
    return rows.withColumns(columns)


def add_record_timestamps(rows: DataFrame) -> DataFrame:
    """Parse the ISO 8601 strings `updatedAt` and `createdAt` into the timestamps `updated_at` and `created_at`."""
    source_cols = {"updated_at": "updatedAt", "created_at": "createdAt"}
    return rows.withColumns(
        {name: iso_instant(rows[source]) for name, source in source_cols.items()}
    )


def encode_base64(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add Base64-encoded columns. `columns` maps each output column to its source column."""
    return rows.withColumns(
        {name: to_base64(rows[source]) for name, source in columns.items()}
    )


def decode_base64(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Decode Base64 columns to UTF-8 strings. `columns` maps each output column to its source column."""
    return rows.withColumns(
        {
            name: from_base64(rows[source]).cast("string")
            for name, source in columns.items()
        }
    )


def derive_counts(rows: DataFrame, total: str, flags: Mapping[str, str]) -> DataFrame:
    """Add the sum of the count columns and a `count > 0` flag for each. `flags` maps flag names to count columns."""
    counts = {flag: rows[count_col] for flag, count_col in flags.items()}
    positive_flags = {flag: count > 0 for flag, count in counts.items()}
    return rows.withColumns({total: reduce(try_add, counts.values()), **positive_flags})


def derive_calendar(rows: DataFrame, day: str, names: Sequence[str]) -> DataFrame:
    """Add a date's year, month and weekday (Monday is 0) under the three given names."""
    return rows.withColumns(
        dict(zip(names, (year(day), month(day), weekday(day)), strict=True))
    )


def parse_json_cells(rows: DataFrame, column: str, schema: str) -> DataFrame:
    """Parse string values that are JSON objects with no leading or trailing characters.

    Adds the `is_json` flag and, where it is true, the `parsed` struct. The source column is preserved.
    """
    text = rows[column]
    flagged_df = rows.withColumn("is_json", is_unpadded_json_object(text))
    return flagged_df.withColumn(
        "parsed", when(col("is_json"), from_json(text, schema))
    )
