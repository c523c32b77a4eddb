"""Strict JSON parsing.

Spark's JSON functions stop at the end of the first value and ignore trailing content, so a response body with
an error page appended would pass as valid. To detect this, the text is parsed as the first element of a
two-element array and accepted only if the second element is the expected end marker.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    lit,
    octet_length,
    schema_of_variant,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from tableferry.functions.binding import evaluate_once
from tableferry.functions.json_tokens import scan_bracket_tokens, is_shallow
from tableferry.functions.text import full_match_or_null, non_empty
from tableferry.functions.times import ISO_LOCAL_MICROSECONDS, ISO_MICROSECONDS

_END_MARKER = "end-7c1f9e52"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Spark's parser rejects documents nested about 1,000 or more levels deep.
_MAX_PARSER_DEPTH = 900


def _wrap_with_end_marker(text: Column) -> Column:
    return concat(lit("["), text, lit(f',"{_END_MARKER}"]'))


def is_valid_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type. Returns false for null."""
    values = from_json(
        _wrap_with_end_marker(text), "array<string>", _STRICT_JSON_OPTIONS
    )
    return get(values, 1).eqNullSafe(_END_MARKER)


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object of any nesting depth. Returns false for null."""
    return text.rlike(r"\A\s*+\{") & is_valid_json(truncate_to_parser_depth(text))


def truncate_to_parser_depth(text: Column) -> Column:
    """Replace values nested too deeply for Spark's parser with null. The result is valid only if the input is.

    Tokens are grouped into depth bands that each fit within the parser's limit. The top band is returned and the
    deeper bands are only validated, so valid input stays valid.
    """

    def assign_band(
        token: Column, depth_before: Column, depth_after: Column, index: Column
    ) -> Column:
        def make_fragment(band: Column, content: Column) -> Column:
            return struct(
                band.alias("band"), index.alias("place"), content.alias("text")
            )

        token_band = greatest(
            floor((greatest(depth_before, depth_after) - 1) / _MAX_PARSER_DEPTH), lit(0)
        )
        opens_band = (
            (token_band > 0)
            & (depth_after > depth_before)
            & (depth_before % _MAX_PARSER_DEPTH == 0)
        )
        boundary_fragments = array(
            make_fragment(token_band - 1, lit(" null ")),
            make_fragment(token_band, concat(lit(","), token)),
        )
        return when(opens_band, boundary_fragments).otherwise(
            array(make_fragment(token_band, token))
        )

    def get_top_band_if_valid(fragments: Column) -> Column:
        top_band = array_join(
            F.filter(fragments, lambda fragment: fragment["band"] == 0)["text"], ""
        )
        deeper_bands = array_join(
            F.filter(fragments, lambda fragment: fragment["band"] > 0)["text"], ""
        )
        return when(is_valid_json(concat(lit("[0"), deeper_bands, lit("]"))), top_band)

    truncated = evaluate_once(
        sort_array(flatten(scan_bracket_tokens(text, assign_band))),
        get_top_band_if_valid,
    )
    return when(
        (octet_length(text) > 2 * _MAX_PARSER_DEPTH) & ~is_shallow(text), truncated
    ).otherwise(text)


def is_unpadded_json_object(text: Column) -> Column:
    """Check whether the text is a JSON object with no leading or trailing whitespace."""
    return text.startswith("{") & text.endswith("}") & is_valid_json(text)


def read_json(text: Column, data_type: str) -> Column:
    """Parse a JSON document into a struct, map or array, returning null if it is invalid or of a different type.

    Field names are case-sensitive. A field that cannot be cast becomes null without affecting the others.
    """

    def extract_if_fully_parsed(document: Column) -> Column:
        is_fully_parsed = try_variant_get(document, "$[1]", "string") == _END_MARKER
        return when(is_fully_parsed, try_variant_get(document, "$[0]", data_type))

    return evaluate_once(
        try_parse_json(_wrap_with_end_marker(text)), extract_if_fully_parsed
    )


def variant_to_bigint(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON number with no fraction or exponent. Strings like `"7"` return null."""
    return when(schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def variant_to_key_string(value: Column, raw_json: Column) -> Column:
    """Cast a variant to string if it is a valid key: a non-empty string or an integer.

    A variant holds at most 38 digits, so longer integers are taken from `raw_json`, the value's JSON text.
    """
    variant_type = schema_of_variant(value)
    return (
        when(
            variant_type.rlike(r"\A(BIGINT|DECIMAL\((19|[23]\d),0\))"),
            value.cast("string"),
        )
        .when(variant_type == "DOUBLE", full_match_or_null(raw_json, r"-?\d+"))
        .otherwise(non_empty(variant_to_string(value)))
    )


def variant_to_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string. Strings are the only variants that can be cast to binary."""
    return value.try_cast("binary").cast("string")


def to_json_text(value: Column) -> Column:
    """Serialize a nested value to JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false", "timeZone": "UTC"})


def to_exact_json(struct_col: Column) -> Column:
    """Serialize a struct to JSON, omitting null fields and using microsecond instead of millisecond timestamps."""
    timestamp_options = {
        "timeZone": "UTC",
        "timestampFormat": ISO_MICROSECONDS,
        "timestampNTZFormat": ISO_LOCAL_MICROSECONDS,
    }
    return to_json(struct_col, {"ignoreNullFields": "true", **timestamp_options})
