"""Tests for column expressions using hand-picked values."""

import base64
import json
import sys
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import concat, lit, parse_json, transform_values
from pyspark.sql.types import IntegerType

from tableferry.functions import cells, json_text, keys, numbers, text, times
from tableferry.functions.cells import JsonKind
from tableferry.functions.flatten import flat_cells
from tests.support import evaluate_column_function, utc_datetime


@pytest.fixture
def check(spark):
    def check_cases(column_fn, cases):
        assert (
            dict(zip(cases, evaluate_column_function(spark, column_fn, list(cases))))
            == cases
        )

    return check_cases


@pytest.fixture
def far_from_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.usefixtures("far_from_utc")
class TestTimes:
    def test_iso_instant_requires_timezone_and_valid_date(self, check):
        invalid = (
            "2024-03-05T07:08:09",
            "2024-03-05",
            "2023-02-29T00:00:00Z",
            " 2024-03-05T07:08:09Z",
            "",
            None,
        )
        valid = {
            "2024-03-05T07:08:09Z": utc_datetime(2024, 3, 5, 7, 8, 9),
            "2024-03-05T07:08:09.1234567+05:30": utc_datetime(
                2024, 3, 5, 1, 38, 9, 123456
            ),
            "2024-03-05T07:08-01": utc_datetime(2024, 3, 5, 8, 8),
            "20240305T070809,5Z": utc_datetime(2024, 3, 5, 7, 8, 9, 500000),
        }
        check(times.iso_instant, valid | dict.fromkeys(invalid))

    def test_parse_timestamp_requires_exact_format_and_assumes_utc(self, check):
        parse = partial(
            times.parse_timestamp,
            formats=["yyyy/MM/dd HH:mm:ss", "yyyy-MM-dd HH:mm:ss"],
        )
        valid = {
            "2024/09/24 14:30:45": utc_datetime(2024, 9, 24, 14, 30, 45),
            "2024-03-10 02:30:00": utc_datetime(2024, 3, 10, 2, 30),
        }
        check(
            parse,
            valid
            | dict.fromkeys(
                ["2024/9/24 14:30:45", "2024-09-24 14:30:45\n", "2024-09-24 24:00:00"]
            ),
        )

    def test_format_timestamp_uses_utc(self, check):
        def reformat(value):
            return times.format_timestamp(
                times.iso_instant(value), times.ISO_MILLISECONDS
            )

        check(
            reformat,
            {"2024-03-10T03:30:00.25+01:00": "2024-03-10T02:30:00.250Z", "never": None},
        )

    def test_utc_date_ignores_session_timezone(self, check):
        cases = {
            "2024-03-01T00:00:00Z": date(2024, 3, 1),
            "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
        }
        check(lambda value: times.utc_date(times.iso_instant(value)), cases)

    def test_rfc822_instant_ignores_weekday_mismatch(self, check):
        cases = {
            "Sun, 9 Jan 2024 18:53:00 -0800": utc_datetime(2024, 1, 10, 2, 53),
            "9 Jan 2024 18:53:00 -0800": None,
        }
        check(times.rfc822_instant, cases)

    def test_parse_written_date(self, check):
        fifth_of_march = dict.fromkeys(
            ["2024/03/05", "3/5/24", "March 5, 2024", "MAR 05 2024"], date(2024, 3, 5)
        )
        invalid = dict.fromkeys(
            ["1/2/202", "Sept 3 2024", "2024-02-30", "13/13/2024", None]
        )
        check(
            times.parse_written_date,
            fifth_of_march | invalid | {"25-3-99": date(2099, 3, 25)},
        )


def test_parse_amount_treats_last_separator_as_decimal_point(check):
    cases = {
        "1.234,56": 1234.56,
        "EUR 1,234.56": 1234.56,
        "1,234": 1.234,
        "-7.": 7.0,
        "abc": None,
        ". 5": None,
    }
    check(numbers.parse_amount, cases)


def test_plain_number_is_stricter_than_cast(check):
    check(
        numbers.plain_number,
        {"-1.5": -1.5, ".5": 0.5}
        | dict.fromkeys(["NaN", "Infinity", "1e3", "1d", " 1", ""]),
    )
    check(
        partial(numbers.plain_number, number_type=IntegerType()),
        {"+7": 7, "7.0": None, "2147483648": None},
    )


def test_strip_trims_all_unicode_whitespace(check):
    whitespace = "".join(
        char
        for char in map(chr, range(sys.maxunicode))
        if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
    )
    check(
        text.strip,
        {f"{whitespace}a \u200b{whitespace}": "a \u200b", whitespace: "", None: None},
    )


def test_html_lines_preserves_scripts_entities_and_unclosed_brackets(check):
    html = "<p\nclass=x> a&amp;b </p>\u2028<script>go()</script>\r\n\n<> 1 < 2 < 3"
    check(
        text.html_lines,
        {html: ["a&amp;b", "go()", "<> 1 < 2 < 3"], "<" * 200_000: ["<" * 200_000]},
    )


def test_snake_case(check):
    check(
        text.snake_case,
        {
            "updatedAt": "updated_at",
            "Unit  Price ($)": "unit_price_",
            "HTTPCode2Go": "httpcode2_go",
        },
    )


def test_url_ids(check):
    check(
        text.url_id,
        {
            "https://x.example/a/12//": 12,
            "7": 7,
            "/a/v12/": None,
            "/a/" + "9" * 19: None,
            None: None,
        },
    )


def test_base64_round_trips_without_line_breaks(check):
    values = ["12345", "John Doe", "", "Zoë \U0001f33f " * 40]
    check(
        text.to_base64,
        {value: base64.b64encode(value.encode()).decode() for value in values},
    )
    check(
        lambda value: text.from_base64(text.to_base64(value)),
        {value: value.encode() for value in values},
    )


# Synthetic malformed inputs that Spark's built-in JSON functions would partially accept.
INVALID_JSON = [
    '{"a": 1} x',
    '{"a": 1}]',
    '{"a": 1}, 2',
    '{"a": 1',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": "\t"}',
    "",
    None,
]


def test_json_must_be_exactly_one_value(check):
    check(
        json_text.is_valid_json,
        dict.fromkeys(INVALID_JSON, False)
        | dict.fromkeys([" {} ", "null", "[1]"], True),
    )
    check(
        json_text.is_json_object,
        dict.fromkeys([*INVALID_JSON, "null", '"{"'], False) | {"\n{}": True},
    )


def test_read_json_is_case_sensitive_and_nulls_only_invalid_fields(check):
    parse = partial(json_text.read_json, data_type="struct<a: bigint, b: string>")
    cases = {
        '{"a": "x", "b": "y"}': {"a": None, "b": "y"},
        '{"A": 1}': {"a": None, "b": None},
        "[]": None,
    }
    check(parse, cases | dict.fromkeys(INVALID_JSON))


def test_only_nonempty_strings_and_integers_are_valid_keys(check):
    cases = {'"a"': "a", "-5": "-5", str(2**70): str(2**70)} | dict.fromkeys(
        ['""', "5.0", "true", "null", "[1]"]
    )
    check(
        lambda value: json_text.variant_to_key_string(parse_json(value), value),
        cases | {"9" * 60: "9" * 60, "1e60": None},
    )


def cell_of(value):
    return cells.json_cells(concat(lit('{"v": '), value, lit("}")))["v"]


def test_json_cells_detects_kinds_and_preserves_nested_key_order(check):
    cases = {
        '"7"': (JsonKind.STRING, "7"),
        "7": (JsonKind.INT, "7"),
        "7.0": (JsonKind.DOUBLE, "7.0"),
        "-1e400": (JsonKind.DOUBLE, "-1e400"),
        r'[10000000.5, "1.0\" 2.0", -3, 1.50]': (
            JsonKind.JSON,
            r'[10000000.5,"1.0\" 2.0",-3,1.50]',
        ),
        "true": (JsonKind.BOOLEAN, "true"),
        str(2**31): (JsonKind.LONG, str(2**31)),
        str(2**53 + 1): (JsonKind.LONG_BEYOND_DOUBLE, str(2**53 + 1)),
        str(2**63): (JsonKind.DOUBLE, str(2**63)),
        r'{"z": "\ud83c\udf3f \\uD83C", "a": [ ]}': (
            JsonKind.JSON,
            '{"z":"\U0001f33f \\\\uD83C","a":[]}',
        ),
    }
    check(
        cell_of,
        {
            value: {"kind": kind, "text": cell_text}
            for value, (kind, cell_text) in cases.items()
        }
        | {"null": None},
    )


@pytest.mark.parametrize(
    ("kinds", "expected"),
    [
        (JsonKind.INT | JsonKind.LONG_BEYOND_DOUBLE, "LONG"),
        (JsonKind.LONG | JsonKind.DOUBLE, "DOUBLE"),
        (JsonKind.LONG_BEYOND_DOUBLE | JsonKind.DOUBLE, "STRING"),
        (JsonKind.BOOLEAN | JsonKind.INT, "STRING"),
        (JsonKind.JSON, "JSON"),
    ],
)
def test_narrowest_type(kinds, expected):
    assert cells.narrowest_type(kinds) == expected


@pytest.mark.parametrize(
    ("declared", "cases"),
    [
        ("BOOLEAN", {"true": True, '"true"': None, "1": None}),
        ("SHORT", {"15": 15, "40000": None, '"15"': None}),
        ("FLOAT", {"0.5": 0.5, "1e39": None}),
        (
            "DECIMAL(15,2)",
            {'"105.345"': Decimal("105.35"), '"-0.005"': Decimal("-0.01"), '""': None},
        ),
        (
            "NAIVE_DATETIME",
            {
                '"2007-12-03T10:15:30"': datetime(2007, 12, 3, 10, 15, 30),
                '"2007-12-03"': None,
            },
        ),
        ("BINARY", {'"AAECAw=="': b"\x00\x01\x02\x03", '""': b"", '"AAECAw"': None}),
    ],
)
def test_cast_to_declared_type(check, declared, cases):
    check(lambda value: cells.cast_to_declared_type(cell_of(value), declared), cases)


def test_flattens_nested_json(spark):
    nested_json = '{"a": {"b": 1}, "c": [{"d": 2}, {"d": 3}], "e": [1, 2], "f": [], "g": {}, "a_b": 4, "h": 1e999}'
    deep_json = '{"x":' * 300 + "1" + "}" * 300

    def flatten_to_strings(document, **options):
        return transform_values(
            flat_cells(document, **options), lambda _, cell: cell["text"]
        )

    flat, flat_deep, flat_null = evaluate_column_function(
        spark, flatten_to_strings, [nested_json, deep_json, None]
    )
    assert dict(flat) == {
        "a_b": "4",
        "c_0_d": "2",
        "c_1_d": "3",
        "e": "[1,2]",
        "h": "1e999",
    }
    assert dict(flat_deep) == {"_".join("x" * 300): "1"}
    assert flat_null is None
    (parent,) = evaluate_column_function(
        spark, partial(flatten_to_strings, count_child_lists=True), [nested_json]
    )
    assert dict(parent) == {"a_b": "4", "c_count": "2", "e": "[1,2]", "h": "1e999"}


def test_flat_cells_preserves_number_literals_and_matches_json_cells(spark):
    values = ["10000000.5", "0.12345678901234567890123", '[1E+2,"é\\n",2.50]', "true"]
    values += [*map(str, (-(2**31), 2**31, 2**60, 2**63)), r'"\ud83c"']
    flat = evaluate_column_function(
        spark,
        lambda value: flat_cells(concat(lit('{"v": '), value, lit("}")))["v"],
        values,
    )
    assert [cell["text"] for cell in flat] == [*values[:-1], "?"]
    assert flat == evaluate_column_function(spark, cell_of, values)


def test_iso_instant_rejects_mixed_basic_and_extended_formats(check):
    mixed = dict.fromkeys(
        ["2024-0305T10:1530Z", "20240305T10:15:30Z", "2024-03-05T101530Z"]
    )
    check(
        times.iso_instant,
        mixed
        | dict.fromkeys(
            ["20240305T1015Z", "2024-03-05T10:15Z"], utc_datetime(2024, 3, 5, 10, 15)
        ),
    )


def test_row_hash_distinguishes_null_from_missing_and_ignores_formatting(spark):
    def hash_record(value):
        return keys.row_hash(
            cells.json_cells(value), ["first_name", "last_name", "email", "updated_at"]
        )

    # Synthetic record, not a real person.
    person = {"last_name": "Dalton", "first_name": "Jane", "updated_at": None}
    records = [
        json.dumps(person),
        json.dumps(person | {"other": 1}, indent=2),
        json.dumps(person | {"email": None}),
    ]
    base_hash, reformatted_hash, null_email_hash = evaluate_column_function(
        spark, hash_record, records
    )
    assert base_hash == reformatted_hash == "aa1f248cbe6e71e1f36db2f09c5b68a2fbe3febb"
    assert null_email_hash != base_hash


def test_coalesce_key_skips_null_and_empty(check):
    check(
        lambda value: keys.coalesce_key(value, lit("last")),
        {"": "last", None: "last", " ": " "},
    )
