"""Schema validation, enforcement and evolution."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    col,
    isnotnull,
    isnull,
    lit,
    lower,
    map_filter,
    size,
    transform,
)
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    VariantType,
)

from tableferry.errors import IncompleteKeyError, SchemaError
from tableferry.functions.cells import MAX_EXACT_DOUBLE, cast_to_declared_type
from tableferry.functions.json_text import to_json_text
from tableferry.functions.text import snake_case
from tableferry.specs import MAX_DECIMAL_DIGITS, TableSpec, quoted

_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_FLOATING_TYPES = {FloatType(), DoubleType()}
_NESTED_TYPES = (StructType, ArrayType, MapType, VariantType)


def get_column_types(df: DataFrame) -> dict[str, DataType]:
    """Return each column's data type in schema order, ignoring nested nullability."""
    return {field.name: field.dataType for field in df.schema.toNullable()}


def validate_schema(df: DataFrame, spec: TableSpec) -> None:
    """Raise if a key or declared column is missing, or cannot be losslessly widened to its declared type."""
    actual_types = get_column_types(df)
    if missing_keys := [name for name in spec.key if name not in actual_types]:
        raise IncompleteKeyError(
            f"rows for {spec.name!r} lack the key columns {missing_keys}"
        )
    mismatches = [
        f"{field.name} is {actual_types[field.name].simpleString() if field.name in actual_types else 'absent'}, "
        f"declared {spec.columns[field.name]}"
        for field in spec.schema
        if field.name not in actual_types
        or get_wider_type(actual_types[field.name], field.dataType) != field.dataType
    ]
    if mismatches:
        raise SchemaError(f"rows do not fit {spec.name!r}: {'; '.join(mismatches)}")


def conform_to_schema(
    df: DataFrame, spec: TableSpec, also: Sequence[str] = ()
) -> DataFrame:
    """Select and cast columns to match a table spec.

    Missing columns are filled with nulls, and nested values in columns declared as strings are serialized to JSON.
    Undeclared columns are appended if the spec is open or they are listed in `also`.
    """
    target_types = {field.name: field.dataType for field in spec.schema}
    for name, data_type in get_column_types(df).items():
        if spec.is_open or name in also:
            target_types.setdefault(name, data_type)
    return _cast_columns(df, target_types)


def conform_cells(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Move the spec's non-key fields out of the `cells` map into typed columns.

    Values that cannot be cast become null and are counted in the `failed_values` column.
    """
    cells = col("cells")
    value_cols = spec.value_columns
    typed_df = df.withColumns(
        {
            name: cast_to_declared_type(cells[name], spec.columns[name])
            for name in value_cols
        }
    )
    undeclared_cells = map_filter(cells, lambda name, _: ~name.isin(value_cols))
    cast_failures = array(
        *(isnotnull(cells[name]) & isnull(quoted(name)) for name in value_cols)
    )
    return typed_df.withColumns(
        {
            "failed_values": size(array_remove(cast_failures, False)),
            "cells": undeclared_cells,
        }
    )


def get_wider_type(left: DataType, right: DataType) -> DataType:
    """Return the narrowest type that can hold values of both types, falling back to string."""
    types = {left, right} - {NullType()}
    if len(types) <= 1:
        return types.pop() if types else left
    if types <= _INTEGER_DIGITS.keys():
        return max(types, key=_INTEGER_DIGITS.get)
    if types <= _INTEGER_DIGITS.keys() | _FLOATING_TYPES:
        return DoubleType()
    if types == {DateType(), TimestampNTZType()}:
        return TimestampNTZType()
    decimals = [
        DecimalType(_INTEGER_DIGITS[dtype], 0) if dtype in _INTEGER_DIGITS else dtype
        for dtype in types
    ]
    if all(isinstance(dtype, DecimalType) for dtype in decimals):
        scale = max(dtype.scale for dtype in decimals)
        precision = scale + max(dtype.precision - dtype.scale for dtype in decimals)
        if precision <= MAX_DECIMAL_DIGITS:
            return DecimalType(precision, scale)
    return StringType()


def evolve_schema(target: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast a target table and a batch to a common schema, adding and widening columns but never narrowing them.

    When a bigint column is merged with a floating-point column, the result depends on the data: double if every
    value converts without precision loss, and string otherwise.
    """
    target_types = get_column_types(target)
    batch_types = get_column_types(batch)
    merged_types = target_types | {
        name: get_wider_type(target_types.get(name, dtype), dtype)
        for name, dtype in batch_types.items()
    }
    for df, types in ((target, target_types), (batch, batch_types)):
        long_to_double_cols = [
            name
            for name in types
            if (types[name], merged_types[name]) == (LongType(), DoubleType())
        ]
        merged_types |= dict.fromkeys(
            _find_double_unsafe_columns(df, long_to_double_cols), StringType()
        )
    return _cast_columns(target, merged_types), _cast_columns(batch, merged_types)


def normalize_column_names(df: DataFrame, snake: bool = False) -> DataFrame:
    """Rename all columns to lower case or snake case. Raise `SchemaError` if the new names collide."""
    normalize = snake_case if snake else lower
    names = (
        df.sparkSession.range(1)
        .select(transform(lit(df.columns), normalize))
        .first()[0]
    )
    if collisions := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise SchemaError(f"several columns would be named {', '.join(collisions)}")
    return df.toDF(*names)


def _find_double_unsafe_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the bigint columns containing values that may lose precision when cast to double."""
    if not columns:
        return []
    checks = (
        bool_or(~df[quoted(name)].between(-MAX_EXACT_DOUBLE, MAX_EXACT_DOUBLE))
        for name in columns
    )
    return [
        name
        for name, out_of_range in zip(columns, df.agg(*checks).first())
        if out_of_range
    ]


def _cast_columns(df: DataFrame, target_types: Mapping[str, DataType]) -> DataFrame:
    actual_types = get_column_types(df)
    if list(actual_types.items()) == list(target_types.items()):
        return df

    def cast_column(name: str, target_type: DataType) -> Column | str:
        if actual_types.get(name) == target_type:
            return quoted(name)
        value = df[quoted(name)] if name in actual_types else lit(None)
        as_json = (
            isinstance(actual_types.get(name), _NESTED_TYPES)
            and target_type == StringType()
        )
        return (to_json_text(value) if as_json else value.cast(target_type)).alias(name)

    return df.select(
        *(cast_column(name, target_type) for name, target_type in target_types.items())
    )
