"""Text cleaning and value extraction. Whitespace always means Unicode whitespace."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    base64,
    btrim,
    coalesce,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    transform,
    unbase64,
    when,
)

# In Java regexes, \v matches LF, VT, FF, CR, U+0085, U+2028 and U+2029.
_LINE_BREAK_PATTERN = r"[\v\x1C-\x1E]++"
# The characters with Unicode's White_Space property.
_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_BASE64_PATTERN = r"(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"


def full_match_or_null(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise null."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def non_empty(text: Column) -> Column:
    """Return the text, or null if it is empty."""
    return nullif(text, lit(""))


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace. Spark's `trim` removes only spaces."""
    return btrim(text, lit(_WHITESPACE))


def split_nonempty_lines(text: Column) -> Column:
    """Split text on any line break and return the stripped, non-empty lines."""
    return array_remove(transform(split(text, _LINE_BREAK_PATTERN), strip), "")


def html_lines(html: Column) -> Column:
    """Strip HTML tags and return the non-empty lines. Script content and entities are left unchanged."""
    # Consume the remaining text after an unclosed `<` to avoid rescanning it from each later `<`.
    return split_nonempty_lines(regexp_replace(html, r"<[^>]++>|(<[^>]*+\z)", "$1"))


def extract_first_match(text: Column, patterns: Sequence[str]) -> Column:
    """Return the capture group of the first pattern that matches anywhere in the text, ignoring case."""
    return coalesce(
        *(non_empty(regexp_extract(text, f"(?iU){pattern}", 1)) for pattern in patterns)
    )


def extract_labelled_value(
    lines: Column, label_pattern: str, parse_line: Callable[[Column], Column]
) -> Column:
    """Return the first non-null `parse_line` result among lines starting with `label_pattern`, ignoring case."""
    matching_lines = F.filter(
        lines, lambda line: line.rlike(rf"(?iU)\A{label_pattern}")
    )
    return get(array_compact(transform(matching_lines, parse_line)), 0)


def snake_case(name: Column) -> Column:
    """Convert a name such as `unitPrice` or `Unit Price` to `unit_price`."""
    words = regexp_replace(name, r"(?<=[a-z0-9])(?=[A-Z])", "_")
    return lower(regexp_replace(words, r"[^\p{L}\p{Nd}]+", "_"))


def url_id(url: Column) -> Column:
    """Extract the numeric ID that forms a URL's last path segment, ignoring trailing slashes."""
    return non_empty(regexp_extract(url, r"(?:\A|/)([0-9]{1,18})/*+\z", 1)).cast(
        "bigint"
    )


def pluck(elements: Column, field: str, separator: str = ", ") -> Column:
    """Concatenate one field of each struct in an array. A null field or null array is treated as an empty string."""
    return coalesce(array_join(elements[field], separator, ""), lit(""))


def to_base64(value: Column) -> Column:
    """Encode a value's UTF-8 string as padded Base64, without the line breaks Spark inserts into long output."""
    return replace(base64(value.cast("string").cast("binary")), lit("\r\n"))


def from_base64(text: Column) -> Column:
    """Decode padded Base64 to bytes, returning null for invalid input."""
    return unbase64(full_match_or_null(text, _BASE64_PATTERN))
