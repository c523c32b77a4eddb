"""Primary key validation, and surrogate key generation for records without a usable key."""

import json
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    encode,
    isnull,
    lit,
    map_contains_key,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    zip_with,
)

from tableferry.functions.cells import JsonKind, text_if_kind
from tableferry.functions.json_text import to_exact_json
from tableferry.functions.text import non_empty
from tableferry.specs import quoted

# JSON's two-character escapes. The backslash comes first to avoid double escaping.
_SHORT_ESCAPES = {
    "\\": r"\\",
    '"': r"\"",
    "\b": r"\b",
    "\f": r"\f",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
}


def has_null_key(key_columns: Iterable[str]) -> Column:
    """Check whether any key column is null."""
    return reduce(or_, map(isnull, key_columns))


def coalesce_key(*candidates: Column) -> Column:
    """Return the first candidate that is neither null nor empty."""
    return coalesce(*map(non_empty, candidates))


def row_id(columns: Iterable[str]) -> Column:
    """Hash a row's values into a surrogate key. Nulls are omitted, so adding a column preserves existing IDs."""
    return sha2(to_exact_json(struct(*map(quoted, sorted(columns)))), 256)


def row_hash(cells: Column, field_names: Iterable[str]) -> Column:
    """Return the SHA-1 of a record's canonical JSON, which other systems can reproduce.

    The canonical JSON contains the `field_names` present in the record, sorted by name, with a space after each
    colon and comma and with ASCII-only strings. For strings, integers, booleans and nulls this matches
    Python's `json.dumps(record, sort_keys=True)`. A null field hashes differently from a missing one.
    """

    def format_entry(name: Column, key_prefix: Column) -> Column:
        cell = try_element_at(cells, name)
        value = coalesce(
            _ascii_json_string(text_if_kind(cell, JsonKind.STRING)),
            cell["text"],
            lit("null"),
        )
        return when(map_contains_key(cells, name), concat(key_prefix, value))

    sorted_names = sorted(field_names)
    entries = zip_with(
        lit(sorted_names),
        lit([f"{json.dumps(name)}: " for name in sorted_names]),
        format_entry,
    )
    return sha1(concat(lit("{"), array_join(entries, ", "), lit("}")))


def _ascii_json_string(text: Column) -> Column:
    def escape_run(run: Column) -> Column:
        utf16_hex = translate(F.hex(encode(run, "UTF-16BE")), "ABCDEF", "abcdef")
        return when(run.rlike(r"\A[ -~]"), run).otherwise(
            regexp_replace(utf16_hex, "....", r"\\u$0")
        )

    escaped = text
    for character, escape in _SHORT_ESCAPES.items():
        escaped = replace(escaped, lit(character), lit(escape))
    runs = regexp_extract_all(escaped, lit("[ -~]+|[^ -~]+"), 0)
    ascii_text = when(
        text.rlike(r'[^ -~]|["\\]'), array_join(transform(runs, escape_run), "")
    ).otherwise(text)
    return concat(lit('"'), ascii_text, lit('"'))
