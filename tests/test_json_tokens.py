"""Test JSON of any depth and formatting against Python's parser. Documents are synthetic, some deliberately malformed."""

import json
import random

import pytest
from pyspark.sql.functions import col, transform_values

from tableferry.functions.cells import json_cells, stringify_nested
from tableferry.functions.flatten import flat_cells
from tableferry.functions.json_text import is_json_object
from tableferry.functions.scans import scan_tokens
from tableferry.plans import feed_nested
from tests.support import (
    evaluate_column_function,
    get_physical_plan,
    collect_sorted_tuples,
    write_rows,
)

STRINGS = [
    "",
    "a",
    "a_0",
    "b",
    "null",
    "[]",
    '{"a": [1, ',
    "]}",
    "\\",
    '\\"',
    "é/😀\n",
    "\x011\x02",
    "1.50",
    "number:1",
]


def texts(parse_cells):
    return lambda document: transform_values(
        parse_cells(document), lambda _, cell: cell["text"]
    )


def make_nested_json(depth, inner_json):
    return '{"a":' * depth + inner_json + "}" * depth


def generate_random_value(rng, depth):
    if depth <= 0:
        return rng.choice([*STRINGS, None, True, 0, -7, 2**70, 1.5, 1e-9, [], {}])
    items = [
        generate_random_value(rng, child_depth)
        for child_depth in (
            depth - 1,
            *rng.choices(range(min(depth, 3)), k=rng.randrange(3)),
        )
    ]
    rng.shuffle(items)
    json_object = dict(zip(rng.sample(STRINGS, len(items)), items, strict=True))
    return rng.choice(
        [json_object, json_object, items, [{"a": item} for item in items]]
    )


def written(value):
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=",:", ensure_ascii=False)
    )


def flatten_leaves(path, value):
    if isinstance(value, list) and all(isinstance(item, dict) for item in value):
        value = dict(enumerate(value))
    if isinstance(value, dict):
        return [
            leaf
            for key, child in value.items()
            for leaf in flatten_leaves([*path, str(key)], child)
        ]
    return [] if value is None else [("_".join(path), written(value))]


def test_scan_tokens_accumulates_state_for_any_token_count(spark):
    def compute_running_totals(text):
        return scan_tokens(
            text,
            r"\d",
            lambda acc, digit: acc + digit.cast("int"),
            lambda _, __, new_state, ___: new_state,
        )

    lengths = [0, 1, 15, 16, 17, 32, 9000]
    expected = [list(range(2, 2 * length + 1, 2)) for length in lengths]
    assert evaluate_column_function(
        spark, compute_running_totals, [*("2" * length for length in lengths), None]
    ) == [*expected, None]


def test_random_documents_match_python_parser_regardless_of_formatting(spark):
    rng, depths = random.Random(0), (0, 2, 4, 18)
    records = [
        {
            key: generate_random_value(rng, rng.choice(depths))
            for key in rng.sample(STRINGS, 3)
        }
        for _ in range(400)
    ]
    serialized = [
        json.dumps(
            record, indent=rng.choice([None, "\t"]), ensure_ascii=rng.random() < 0.5
        )
        for record in records
    ]
    documents = [
        f" {text.replace('/', '\\/')}\r\n" if rng.random() < 0.5 else text
        for text in serialized
    ]
    expected_cells = [
        {key: written(value) for key, value in record.items()} for record in records
    ]
    assert (
        list(map(dict, evaluate_column_function(spark, texts(json_cells), documents)))
        == expected_cells
    )
    assert list(
        map(dict, evaluate_column_function(spark, texts(flat_cells), documents))
    ) == [dict(flatten_leaves([], record)) for record in records]


def test_deeply_nested_json_is_validated_at_every_level(spark):
    valid = [
        make_nested_json(depth, "[1, {}]")
        for depth in (898, 899, 900, 901, 1100, 1800, 20_000)
    ]
    invalid = [
        make_nested_json(1100, inner_json)
        for inner_json in ("", "1,", "[1}", "tru", '"open', "1 2", "{1:2}")
    ]
    invalid += [
        make_nested_json(1100, "1")[:-1],
        make_nested_json(1100, "1") + "}",
        make_nested_json(1100, "1") + ",{}",
        make_nested_json(900, "1{}"),
        "]" * 2000,
    ]
    assert evaluate_column_function(spark, is_json_object, valid + invalid) == [
        True
    ] * len(valid) + [False] * len(invalid)
    cells = evaluate_column_function(spark, texts(json_cells), valid + invalid)
    assert cells == [[("a", text[5:-1].replace(" ", ""))] for text in valid] + [
        None
    ] * len(invalid)


def test_large_arrays_are_flattened_without_python_udfs(spark):
    document = json.dumps(
        {"n": list(range(50_000)), "o": [{"v": n} for n in range(50_000)]}
    )
    (flattened,) = evaluate_column_function(spark, texts(flat_cells), [document])
    assert flattened == flatten_leaves([], json.loads(document))
    assert "Python" not in get_physical_plan(
        spark.range(1).select(flat_cells(col("id").cast("string")))
    )


def test_stringified_array_elements_preserve_source_formatting(spark):
    document = '{"a": [1.50, null, "x\\ty", {"b": 1E2}, %s]}' % make_nested_json(
        1100, "0"
    )
    (cells,) = evaluate_column_function(
        spark, texts(lambda text: stringify_nested(json_cells(text))), [document]
    )
    assert cells == [("a", '1.50; ; x\ty; {"b":1E2}; ' + make_nested_json(1100, "0"))]


@pytest.fixture(scope="module")
def awkward_feed(tmp_path_factory):
    marker_like_string = '"number-7c1f9e52:x"'
    payloads = [
        (
            "drug_label",
            '{"id": "deep", "a": %s, "kids": [{"a": %s}]}'
            % (make_nested_json(1100, "1.10"), make_nested_json(1100, "2")),
        ),
        (
            "drug_ndc",
            '{"product_id": "p", "l": [%s], "kids": [{"n": %s}, {"n": 1.0}]}'
            % (marker_like_string, marker_like_string),
        ),
        (
            "food_recalls",
            '{"event_id": "e", "details": {"reason": %s, "a": %s}}'
            % (marker_like_string, make_nested_json(1100, "3")),
        ),
    ]
    rows = [
        (record_no, 1, table, None, payload)
        for record_no, (table, payload) in enumerate(payloads)
    ]
    return write_rows(tmp_path_factory.mktemp("feed"), "source_records", rows)


def test_flattening_preserves_deep_nesting_and_marker_like_strings(
    spark, target, awkward_feed
):
    cells = dict(
        collect_sorted_tuples(
            feed_nested.drug_flatten_sync(spark, awkward_feed, target).select(
                "column_name", "cell"
            )
        )
    )
    assert (cells["_".join("a" * 1101)], cells["l"]) == (
        "1.10",
        '["number-7c1f9e52:x"]',
    )
    assert target.table("quarantined_records").isEmpty()


def test_child_tables_and_json_columns_preserve_deep_nesting_and_marker_like_strings(
    spark, awkward_feed
):
    child_rows = collect_sorted_tuples(
        feed_nested.drug_child_table_sync(spark, awkward_feed).select(
            "_parent_id", "_index", "cell"
        )
    )
    assert child_rows == [
        ("deep", 0, make_nested_json(1100, "2")),
        ("p", 0, "number-7c1f9e52:x"),
        ("p", 1, "1.0"),
    ]
    details = feed_nested.food_recall_sync(spark, awkward_feed).first()["details"]
    assert details == '{"reason":"number-7c1f9e52:x","a":%s}' % make_nested_json(
        1100, "3"
    )
