"""Tests for applying, merging and compacting change logs, using sequential replay as the reference model."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tableferry import TableSpec
from tableferry.execution import create_local_df
from tableferry.operators import changes, snapshots
from tests.support import collect_sorted_tuples, utc_datetime

SPEC = TableSpec("items", ("id",), {"id": "INT", "name": "STRING", "price": "DOUBLE"})
BEFORE = utc_datetime(2024, 1, 1)
NOW = utc_datetime(2025, 1, 1)

values = (st.sampled_from([None, "", "a", "b"]), st.sampled_from([None, 1.0, 2.5]))
tables = st.dictionaries(st.integers(0, 5), st.tuples(*values, st.booleans()))
change_logs = st.lists(
    st.tuples(
        st.sampled_from(
            ["upsert", "update", "delete"] * 3 + ["truncate", "checkpoint"]
        ),
        st.integers(0, 7),
        *values,
        st.none() | st.lists(st.sampled_from(["name", "price", "other", None])),
    ),
    min_size=8,
    max_size=30,
)
hypothesis_settings = settings(max_examples=12, deadline=None, derandomize=True)


def create_table_df(spark, table):
    rows = [(key, *row, BEFORE) for key, row in table.items()]
    return create_local_df(
        spark,
        rows,
        "id int, name string, price double, _deleted boolean, _synced_at timestamp",
    )


def create_change_log_df(spark, log):
    rows = [(seq, *change) for seq, change in enumerate(log)]
    return create_local_df(
        spark,
        rows,
        "seq long, op string, id int, name string, price double, set_columns array<string>",
    )


def contents(df):
    return {
        key: tuple(row) for key, *row in collect_sorted_tuples(df.drop("_synced_at"))
    }


def replay(table, log):
    table = dict(table)
    for op, key, name, price, set_columns in log:
        if op == "upsert":
            table[key] = (name, price, False)
        elif op == "update" and key in table and set_columns:
            old_row = table[key]
            table[key] = (
                name if "name" in set_columns else old_row[0],
                price if "price" in set_columns else old_row[1],
                old_row[2],
            )
        elif op in ("delete", "truncate"):
            table |= {
                row_key: (*row[:2], True)
                for row_key, row in table.items()
                if op == "truncate" or row_key == key
            }
    return table


def test_applies_upsert_update_delete_and_truncate(spark):
    log = [
        ("upsert", 1, "Laptop", 999.99, None),
        ("upsert", 2, "Mouse", 29.99, None),
        ("update", 2, "ignored", 19.99, ["price"]),
        ("truncate", None, None, None, None),
        ("upsert", 4, "Keyboard", 129.99, None),
        ("upsert", 5, "Desk", 599.99, None),
        ("upsert", 1, "Laptop Pro", 1249.99, None),
        ("delete", 5, None, None, None),
        ("update", 6, "no such row", None, ["name"]),
    ]
    assert contents(
        changes.apply_changes(
            create_table_df(spark, {}), create_change_log_df(spark, log), SPEC, NOW
        )
    ) == {
        1: ("Laptop Pro", 1249.99, False),
        2: ("Mouse", 19.99, True),
        4: ("Keyboard", 129.99, False),
        5: ("Desk", 599.99, True),
    }


def test_updates_synced_at_only_for_changed_rows(spark):
    table_df = create_table_df(
        spark,
        {
            1: ("a", 1.0, False),
            2: ("b", 1.0, False),
            3: ("c", 1.0, True),
            4: ("d", 1.0, False),
        },
    )
    log = [
        ("update", 1, None, None, ["name"]),
        *(("delete", key, None, None, None) for key in (2, 3)),
    ]
    result_df = changes.apply_changes(
        table_df, create_change_log_df(spark, log), SPEC, NOW
    )
    assert collect_sorted_tuples(result_df.select("id", "_synced_at")) == [
        (1, NOW),
        (2, NOW),
        (3, BEFORE),
        (4, BEFORE),
    ]


def test_missing_key_raises_on_apply_and_is_rejected_by_validation(spark):
    log_df = create_change_log_df(
        spark,
        [("delete", None, None, None, None), ("truncate", None, None, None, None)],
    )
    with pytest.raises(PySparkException, match="incomplete key"):
        changes.apply_changes(create_table_df(spark, {}), log_df, SPEC, NOW).collect()
    assert collect_sorted_tuples(
        changes.validate_change_keys(log_df, SPEC).rejected.select("op", "reason")
    ) == [("delete", "missing_key")]


@hypothesis_settings
@given(table=tables, log=change_logs)
def test_apply_changes_matches_sequential_replay(spark, table, log):
    assert contents(
        changes.apply_changes(
            create_table_df(spark, table), create_change_log_df(spark, log), SPEC, NOW
        )
    ) == replay(table, log)


@hypothesis_settings
@given(table=tables, log=change_logs)
def test_compacted_log_is_equivalent_to_full_log(spark, table, log):
    log_df = create_change_log_df(spark, log)
    compacted_df = changes.build_compacted_log(
        log_df, changes.compact_changes(log_df, SPEC), SPEC
    ).checkpoint()
    assert contents(
        changes.apply_changes(create_table_df(spark, table), compacted_df, SPEC, NOW)
    ) == replay(table, log)


@hypothesis_settings
@given(log=change_logs, late=st.sets(st.integers(0, 30)))
def test_merged_net_changes_of_overlapping_batches_match_full_log(spark, log, late):
    log_df = create_change_log_df(spark, log)
    is_late = col("seq").isin(sorted(late))
    first_df, second_df = (
        changes.net_changes(log_df.where(predicate), SPEC)
        for predicate in (~is_late, is_late | (col("seq") < 4))
    )
    assert collect_sorted_tuples(
        changes.merge_net_changes(first_df, second_df, SPEC)
    ) == collect_sorted_tuples(changes.net_changes(log_df, SPEC))


def test_snapshot_diff_reconstructs_each_export(spark):
    exports = {
        1: {1: ("a", 1.0), 2: ("b", None), 3: ("c", 3.0)},
        2: {1: ("a", None), 2: ("b", None)},
        3: {1: ("z", 2.0), 3: ("c", 4.0)},
    }
    rows = [
        (utc_datetime(2024, month, 1), key, *row, 0)
        for month, export in exports.items()
        for key, row in export.items()
    ]
    exports_df = create_local_df(
        spark,
        rows,
        "taken_at timestamp, id int, name string, price double, read_no int",
    )
    log_df = snapshots.diff_exports(
        exports_df, ["id"], ["name", "price"], "taken_at", ["read_no"]
    ).checkpoint()
    assert log_df.count() == 8
    for month, export in exports.items():
        rebuilt_df = changes.apply_changes(
            create_table_df(spark, {}), log_df.where(log_df.seq <= month), SPEC, NOW
        )
        assert (
            contents(rebuilt_df.where(~rebuilt_df["_deleted"]).drop("_deleted"))
            == export
        )
