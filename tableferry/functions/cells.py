"""Column expressions for records whose schema is not known in advance.

Such a record is represented as *cells*: a map from each top-level field name to a struct of the value's
`kind` and `text`. The text is the string itself for strings and compact JSON for other values; a null
field has a null cell. Kinds are bit flags, so a single `bit_or` aggregates the kinds of a whole column.
"""

from enum import IntFlag

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    size,
    sort_array,
    split,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from tableferry.functions import json_tokens as tokens
from tableferry.functions.binding import evaluate_once
from tableferry.functions.json_text import read_json, truncate_to_parser_depth
from tableferry.functions.numbers import plain_number
from tableferry.functions.text import from_base64
from tableferry.functions.times import iso_instant, parse_iso_local_time, parse_date
from tableferry.specs import spark_type

# A double represents every integer up to this magnitude exactly.
MAX_EXACT_DOUBLE = 2**53


class JsonKind(IntFlag):
    """The type of a JSON value. String contents are never inspected."""

    BOOLEAN = 1
    INT = 2
    LONG = 4
    LONG_BEYOND_DOUBLE = 8
    DOUBLE = 16
    STRING = 32
    JSON = 64

    WHOLE = INT | LONG | LONG_BEYOND_DOUBLE
    NUMBER = WHOLE | DOUBLE
    ANY = BOOLEAN | NUMBER | STRING | JSON


# The kinds that each inferred type can represent losslessly, narrowest type first.
_KINDS_BY_COLUMN_TYPE = {
    "BOOLEAN": JsonKind.BOOLEAN,
    "INT": JsonKind.INT,
    "LONG": JsonKind.WHOLE,
    "DOUBLE": JsonKind.INT | JsonKind.LONG | JsonKind.DOUBLE,
    "JSON": JsonKind.JSON,
    "STRING": JsonKind.ANY,
}


def narrowest_type(kinds: int) -> str:
    """Return the narrowest column type that can represent all the given kinds losslessly."""
    return next(
        name
        for name, supported in _KINDS_BY_COLUMN_TYPE.items()
        if kinds | supported == supported
    )


def narrowest_type_name(kinds: Column) -> Column:
    """Apply `narrowest_type` to a column of kind flags."""
    type_names = ",".join(narrowest_type(flags) for flags in range(JsonKind.ANY + 1))
    return get(split(lit(type_names), ","), kinds)


def make_cell(kind: Column | JsonKind, text: Column) -> Column:
    """Build a cell struct of the given kind."""
    flags = lit(kind.value) if isinstance(kind, JsonKind) else kind
    return struct(flags.alias("kind"), text.alias("text"))


def json_cells(document: Column) -> Column:
    """Parse a JSON object of any depth into cells, keeping numbers verbatim. Return null for any other input."""
    is_object = isnotnull(read_json(truncate_to_parser_depth(document), "struct<>"))
    return when(is_object, parse_object_cells(tokens.label_brackets(document)))


def parse_object_cells(value: Column) -> Column:
    """Return the cells of an object extracted from a valid document by `json_tokens`."""
    return build_cell_map(tokens.members(value, named_cell))


def named_cell(name: Column, value: Column) -> Column:
    """Build a `(name, cell)` struct from a value extracted by `json_tokens`."""
    cell = (
        when(
            value.startswith('"'),
            make_cell(JsonKind.STRING, tokens.decode_json_string(value)),
        )
        .when(
            tokens.is_nested(value), make_cell(JsonKind.JSON, tokens.minify_json(value))
        )
        .when(value != "null", make_cell(_infer_scalar_kind(value), value))
    )
    return struct(name.alias("name"), cell.alias("cell"))


def build_cell_map(entries: Column) -> Column:
    """Build a cell map from an array of `named_cell` entries, keeping the last entry for each duplicate name."""

    def deduplicate(items: Column) -> Column:
        def get_last_indices(sorted_items: Column) -> Column:
            last_items = F.filter(
                sorted_items,
                lambda x, i: ~x["name"].eqNullSafe(get(sorted_items, i + 1)["name"]),
            )
            return sort_array(last_items["place"])

        indexed = transform(
            items, lambda x, i: struct(x["name"].alias("name"), i.alias("place"))
        )
        deduplicated = transform(
            evaluate_once(sort_array(indexed), get_last_indices), lambda i: items[i]
        )
        return when(
            size(array_distinct(items["name"])) < size(items), deduplicated
        ).otherwise(items)

    return map_from_entries(evaluate_once(entries, deduplicate))


def _infer_scalar_kind(text: Column) -> Column:
    """Infer the kind of a boolean or numeric literal."""
    long_value = text.try_cast("bigint")
    return (
        when(text.isin("true", "false"), JsonKind.BOOLEAN.value)
        .when(
            text.contains(".") | text.contains("e") | text.contains("E"),
            JsonKind.DOUBLE.value,
        )
        .when(long_value.between(-(2**31), 2**31 - 1), JsonKind.INT.value)
        .when(
            long_value.between(-MAX_EXACT_DOUBLE, MAX_EXACT_DOUBLE), JsonKind.LONG.value
        )
        .when(isnotnull(long_value), JsonKind.LONG_BEYOND_DOUBLE.value)
        .when(isnull(long_value), JsonKind.DOUBLE.value)
    )


def text_if_kind(cell: Column, kinds: JsonKind) -> Column:
    """Return a cell's text if its kind is one of `kinds`, otherwise null."""
    return when(cell["kind"].bitwiseAND(kinds.value) != 0, cell["text"])


def cast_to_declared_type(cell: Column, declared_type: str) -> Column:
    """Cast a cell to a declared type, returning null if it is malformed or out of range.

    Booleans and numbers must be native JSON values. Decimals, dates, timestamps and Base64 bytes are encoded as
    strings. String types accept any value.
    """
    match data_type := spark_type(declared_type):
        case BooleanType():
            return text_if_kind(cell, JsonKind.BOOLEAN).cast(data_type)
        case IntegralType():
            return text_if_kind(cell, JsonKind.WHOLE).try_cast(data_type)
        case FloatType() | DoubleType():
            number = text_if_kind(cell, JsonKind.NUMBER).try_cast(data_type)
            return when(F.abs(number) < float("inf"), number)
        case DecimalType():
            return plain_number(cell["text"], data_type)
        case DateType():
            return parse_date(cell["text"])
        case TimestampNTZType():
            return parse_iso_local_time(cell["text"])
        case TimestampType():
            return iso_instant(cell["text"])
        case BinaryType():
            return from_base64(text_if_kind(cell, JsonKind.STRING))
    return cell["text"]


def stringify_nested(cells: Column, separator: str = "; ") -> Column:
    """Convert nested cells to strings: join array items, keep objects as JSON, and use "" if either is empty."""

    def stringify_item(item: Column) -> Column:
        return when(item.startswith('"'), tokens.decode_json_string(item)).when(
            item != "null", tokens.minify_json(item)
        )

    def stringify_cell(_: Column, cell: Column) -> Column:
        json = cell["text"]
        items = transform(tokens.parts(tokens.label_brackets(json)), stringify_item)
        text = (
            when(json.startswith("["), array_join(items, separator, ""))
            .when(json == "{}", "")
            .otherwise(json)
        )
        return when(
            cell["kind"] == JsonKind.JSON.value, make_cell(JsonKind.STRING, text)
        ).otherwise(cell)

    return transform_values(cells, stringify_cell)
