"""Number parsing and exact integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    translate,
)
from pyspark.sql.types import DataType, DoubleType, IntegralType

from tableferry.functions.text import full_match_or_null

_INTEGER_PATTERN = r"[+-]?\d+"
_PLAIN_DECIMAL_PATTERN = r"[+-]?(\d++(\.\d*+)?|\.\d++)"
_JSON_NUMBER_PATTERN = r"-?(0|[1-9]\d*+)(\.\d++)?([eE][+-]?\d++)?"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without converting to floating point."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def plain_number(text: Column, number_type: DataType = DoubleType()) -> Column:
    """Parse digits with an optional sign and, for non-integral types, an optional decimal point.

    Returns null for non-numeric text, exponents, surrounding whitespace and values outside the type's range.
    """
    pattern = (
        _INTEGER_PATTERN
        if isinstance(number_type, IntegralType)
        else _PLAIN_DECIMAL_PATTERN
    )
    return full_match_or_null(text, pattern).try_cast(number_type)


def parse_json_number(text: Column) -> Column:
    """Parse the text as a double if it is exactly one JSON number."""
    return full_match_or_null(text, _JSON_NUMBER_PATTERN).try_cast("double")


def parse_amount(text: Column) -> Column:
    """Parse the first sequence of digits, dots and commas as an amount, regardless of separator convention.

    The last dot or comma is the decimal separator, so `1.234,56` equals `1,234.56`, and `1,234` parses as 1.234.
    """
    amount_text = translate(regexp_extract(text, r"[0-9.,]+", 0), ",", ".")
    return plain_number(regexp_replace(amount_text, r"\.(?=\d*+\.)", ""))
