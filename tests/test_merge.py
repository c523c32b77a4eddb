"""Tests for single-operation merges and the schema rules they rely on."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count
from pyspark.sql.types import DataType

from tableferry import TableSpec
from tableferry.errors import IncompleteKeyError, SchemaError
from tableferry.execution import create_local_df
from tableferry.operators import merge, schema
from tests.support import collect_sorted_tuples, utc_datetime

MERGE_KEY = ("id", "department")
NOW = utc_datetime(2025, 1, 1)


@pytest.fixture
def staff(spark):
    rows = [(1, 1, 10), (1, 2, 20), (2, 3, 30), (3, 1, 40), (3, 3, 50)]
    return merge.add_sync_metadata(
        create_local_df(spark, rows, "id int, department int, hours int"),
        utc_datetime(2024, 1, 1),
    )


def test_get_latest_records_returns_entire_row_including_nulls(spark):
    versions = [("k", 1, 9, "old"), ("k", 2, 0, "x"), ("k", 2, 1, None)]
    df = create_local_df(spark, versions, "k string, a int, b int, v string")
    assert collect_sorted_tuples(
        merge.get_latest_records(df, ["k"], ["a", "b"], count("*").alias("rows"))
    ) == [("k", 2, 1, None, 3)]


def test_soft_deletes_by_full_and_partial_key_retain_rows(spark, staff):
    after_delete_df = merge.soft_delete(
        staff,
        create_local_df(spark, [(3, 1), (3, 1), (9, 9)], "id int, department int"),
        MERGE_KEY,
        NOW,
    )
    result_df = merge.delete_where(after_delete_df, col("id") == 1, MERGE_KEY, NOW)
    assert result_df.count() == 5
    assert collect_sorted_tuples(
        result_df.where("_deleted").select(*MERGE_KEY, "hours")
    ) == [(1, 1, 10), (1, 2, 20), (3, 1, 40)]


def test_update_by_partial_key_does_not_insert_or_undelete_rows(spark, staff):
    ids_df = create_local_df(spark, [(1,), (1,), (9,)], "id int")
    result_df = merge.update_where(
        merge.soft_truncate(staff, NOW), ids_df, MERGE_KEY, {"hours": None}, NOW
    )
    assert [row[2:4] for row in collect_sorted_tuples(result_df)] == [
        (None, True),
        (None, True),
        (30, True),
        (40, True),
        (50, True),
    ]


def test_missing_key_column_raises(staff):
    with pytest.raises(IncompleteKeyError, match="department"):
        merge.soft_delete(staff, staff.select("id"), MERGE_KEY, NOW)
    with pytest.raises(IncompleteKeyError, match="department"):
        merge.update_by_keys(staff, staff.select("id"), MERGE_KEY, {"hours": 0}, NOW)


def test_null_key_value_raises(spark, staff):
    keys_df = spark.range(3).selectExpr(
        "int(id) AS id", "nullif(int(id), 1) AS department"
    )
    with pytest.raises(PySparkException, match="incomplete key"):
        merge.soft_delete(staff, keys_df, MERGE_KEY, NOW).collect()
    with pytest.raises(PySparkException, match="incomplete key"):
        merge.update_by_keys(staff, keys_df, MERGE_KEY, {"hours": 0}, NOW).collect()


def test_keyless_upsert_widens_but_never_narrows_types(spark):
    target_df, observed_types = None, []
    for value, data_type in [
        (42, "int"),
        (42.42, "double"),
        ("forty-two", "string"),
        (42.42, "double"),
    ]:
        target_df = merge.keyless_upsert(
            target_df,
            create_local_df(spark, [(value,), (value,)], f"amount {data_type}"),
        )
        observed_types.append(dict(target_df.dtypes)["amount"])
    assert observed_types == ["int", "double", "string", "string"]
    assert collect_sorted_tuples(target_df.select("amount")) == [
        ("42.0",),
        ("42.42",),
        ("forty-two",),
    ]


def test_row_ids_are_stable_when_column_is_added(spark):
    before_df = merge.keyless_upsert(None, create_local_df(spark, [("x",)], "a string"))
    after_df = merge.keyless_upsert(
        before_df,
        create_local_df(
            spark, [("x", None), ("x", ""), (None, "x")], "a string, b string"
        ),
    )
    assert after_df.count() == 3
    assert collect_sorted_tuples(
        after_df.where("b IS NULL").select("_row_id")
    ) == collect_sorted_tuples(before_df.select("_row_id"))


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        ("smallint", "bigint", "bigint"),
        ("int", "float", "double"),
        ("decimal(15,2)", "bigint", "decimal(21,2)"),
        ("decimal(38,30)", "int", "string"),
        ("date", "timestamp_ntz", "timestamp_ntz"),
        ("boolean", "int", "string"),
        ("void", "date", "date"),
    ],
)
@pytest.mark.usefixtures("spark")
def test_get_wider_type(first, second, expected):
    first_type = DataType.fromDDL(first)
    second_type = DataType.fromDDL(second)
    assert (
        schema.get_wider_type(first_type, second_type)
        == schema.get_wider_type(second_type, first_type)
        == DataType.fromDDL(expected)
    )


@pytest.mark.parametrize(
    ("stored", "expected"), [(2**53, float(2**53)), (2**53 + 1, str(2**53 + 1))]
)
def test_bigint_widens_to_double_only_if_lossless(spark, stored, expected):
    evolved_df, _ = schema.evolve_schema(
        create_local_df(spark, [(stored,)], "n bigint"),
        create_local_df(spark, [(0.5,)], "n double"),
    )
    assert collect_sorted_tuples(evolved_df) == [(expected,)]


def test_conform_to_schema_casts_adds_and_passes_through_columns(spark):
    columns = {
        "id": "LONG",
        "cost": "DECIMAL(15,2)",
        "day": "NAIVE_DATE",
        "tags": "JSON",
        "absent": "STRING",
    }
    input_schema = "other int, id int, cost string, day string, tags array<int>"
    df = create_local_df(spark, [(0, 1, "105.34", "2007-12-03", [1])], input_schema)
    expected_row = (1, Decimal("105.34"), date(2007, 12, 3), "[1]", None)
    assert collect_sorted_tuples(
        schema.conform_to_schema(df, TableSpec("t", ("id",), columns))
    ) == [expected_row]
    assert collect_sorted_tuples(
        schema.conform_to_schema(
            df, TableSpec("t", ("id",), columns, keeps_undeclared=True)
        )
    ) == [(*expected_row, 0)]


def test_validate_schema_reports_all_mismatches(staff):
    schema.validate_schema(
        staff, TableSpec("t", ("id",), {"id": "LONG", "hours": "DOUBLE"})
    )
    with pytest.raises(
        SchemaError, match="hours is int, declared SHORT; name is absent"
    ):
        schema.validate_schema(
            staff,
            TableSpec("t", ("id",), {"id": "INT", "hours": "SHORT", "name": "STRING"}),
        )


@pytest.mark.parametrize(
    "columns", [{"id": "TEXT"}, {"id": "DECIMAL(39,0)"}, {"other": "INT"}]
)
def test_invalid_table_spec_raises(columns):
    with pytest.raises(SchemaError):
        TableSpec("t", ("id",), columns)


def test_column_names_are_normalized_unless_they_collide(spark):
    df = create_local_df(spark, [], "updatedAt int, `Updated At` int")
    assert schema.normalize_column_names(df).columns == ["updatedat", "updated at"]
    with pytest.raises(SchemaError, match="updated_at"):
        schema.normalize_column_names(df, snake=True)
