"""Regex-based tokenization of valid JSON. Values are substrings of the input, so numbers keep their formatting.

A regex can match nested values only up to a fixed depth. The rare document that exceeds it is preprocessed by
`label_brackets`, which labels each bracket with its depth. Labels are delimited by control characters, which cannot
appear in valid JSON. A value of any depth then ends at the next bracket with the same label. All functions are
non-recursive and run entirely in the JVM.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    concat,
    concat_ws,
    forall,
    from_json,
    greatest,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    to_json,
    transform,
    when,
)

from tableferry.functions.binding import evaluate_once
from tableferry.functions.scans import scan_tokens

# Documents nested deeper than this take a slower path that produces the same results.
_MAX_PATTERN_DEPTH = 12

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_OPENER, _CLOSER = r"[\[{]", r"[\]}]"
_BETWEEN_BRACKETS = rf'{_STRING}|[^"\[\]{{}}]++'
_SHALLOW, _SHALLOW_WITH_OPENERS = (
    reduce(
        lambda inner, _: f"{opener}(?:{_BETWEEN_BRACKETS}|{inner})*+{_CLOSER}",
        range(_MAX_PATTERN_DEPTH),
        "(?!)",
    )
    for opener in (_OPENER, f"({_OPENER})")
)
_BRACKET_LABEL = r"\x01\d++\x02"
_VALUE = rf"{_STRING}|[-+.\w]++|{_OPENER}({_BRACKET_LABEL}).*?\2{_CLOSER}|{_SHALLOW}"
_NEXT_PART_PATTERN = (
    rf"(?s)\G(?:\s*+[,:]|\A\s*+{_OPENER}(?:{_BRACKET_LABEL})?+)\s*+({_VALUE})"
)
# Splits JSON text into tokens: a run of \uXXXX escapes, any other escape, or text without escapes.
_ESCAPE_TOKEN_PATTERN = r"(?:\\u\p{XDigit}{4})++|\\.|[^\\]++"


def is_shallow(text: Column) -> Column:
    """Check whether the text is one object or array with balanced brackets, at most `_MAX_PATTERN_DEPTH` deep."""
    return text.rlike(rf"\A\s*+{_SHALLOW}\s*+\z")


def scan_bracket_tokens(text: Column, emit: Callable[..., Column]) -> Column:
    """Return `emit(token, depth_before, depth_after, index)` for each bracket and each span between brackets."""

    def update_depth(current_depth: Column, token: Column) -> Column:
        return current_depth + when(token.isin("[", "{"), 1).when(
            token.isin("]", "}"), -1
        ).otherwise(0)

    return scan_tokens(
        text, rf'(?s)(?:{_BETWEEN_BRACKETS})++|".*+|.', update_depth, emit
    )


def label_brackets(document: Column) -> Column:
    """Add depth labels to a deeply nested document. `parts` and `members` expect this format and preserve it."""

    def add_label(
        token: Column, depth_before: Column, depth_after: Column, _: Column
    ) -> Column:
        label = concat(
            lit("\x01"), greatest(depth_before, depth_after).cast("string"), lit("\x02")
        )
        return concat_ws(
            "",
            when(depth_after < depth_before, label),
            token,
            when(depth_after > depth_before, label),
        )

    opener_count = octet_length(document) - octet_length(
        replace(replace(document, lit("{")), lit("["))
    )
    is_within_depth_limit = (opener_count <= _MAX_PATTERN_DEPTH) | is_shallow(document)
    return when(is_within_depth_limit, document).otherwise(
        array_join(scan_bracket_tokens(document, add_label), "")
    )


def depth(document: Column) -> Column:
    """Return the maximum nesting depth of a document preprocessed by `label_brackets`."""
    group_refs = "".join(f"${level + 1}" for level in range(_MAX_PATTERN_DEPTH))
    one_opener_per_level = regexp_replace(
        document, rf"\A\s*+{_SHALLOW_WITH_OPENERS}\s*+", group_refs
    )
    label_depths = regexp_extract_all(document, lit(r"\x01(\d++)")).cast("array<int>")
    return when(document.contains("\x01"), array_max(label_depths)).otherwise(
        length(one_opener_per_level)
    )


def parts(value: Column) -> Column:
    """Return the elements of an array, or the alternating keys and values of an object."""
    return regexp_extract_all(value, lit(_NEXT_PART_PATTERN), 1)


def members(value: Column, make_entry: Callable[[Column, Column], Column]) -> Column:
    """Return an array of `make_entry(key, value)` for each member of an object, in document order."""

    def build_entries(tokens: Column) -> Column:
        keys = F.filter(tokens, lambda _, i: i % 2 == 0)
        return transform(
            keys, lambda key, i: make_entry(decode_json_string(key), tokens[2 * i + 1])
        )

    return evaluate_once(parts(value), build_entries)


def parse_object_array(value: Column) -> Column:
    """Return the elements of a non-empty array of objects, or null for any other value."""

    def keep_if_all_objects(elements: Column) -> Column:
        return when(forall(elements, lambda element: element.startswith("{")), elements)

    return when(
        value.rlike(rf"\A\[(?:{_BRACKET_LABEL})?+\s*+\{{"),
        evaluate_once(parts(value), keep_if_all_objects),
    )


def is_nested(value: Column) -> Column:
    """Check whether a value is an object or an array."""
    return value.startswith("{") | value.startswith("[")


def decode_json_string(literal: Column) -> Column:
    """Unquote and unescape a JSON string literal. Unpaired surrogates, which UTF-8 cannot encode, become `?`."""
    unescaped = from_json(concat(lit("["), literal, lit("]")), "array<string>")[0]
    return when(literal.contains("\\"), unescaped).otherwise(
        literal.substr(lit(2), length(literal) - 2)
    )


def minify_json(value: Column) -> Column:
    """Remove whitespace and depth labels, keeping only the escapes that JSON requires, in their short form."""

    def normalize_escape(token: Column) -> Column:
        reserialized = to_json(
            from_json(concat(lit('["'), token, lit('"]')), "array<string>")
        )
        needs_normalizing = token.startswith("\\u") | (token == "\\/")
        return when(
            needs_normalizing, regexp_extract(reserialized, r'(?s)\["(.*)"\]', 1)
        ).otherwise(token)

    compact = regexp_replace(value, rf"({_STRING})|\s++|{_BRACKET_LABEL}", "$1")
    tokens = transform(
        regexp_extract_all(compact, lit(_ESCAPE_TOKEN_PATTERN), 0), normalize_escape
    )
    return when(
        value.contains("\\u") | value.contains("\\/"), array_join(tokens, "")
    ).otherwise(compact)
