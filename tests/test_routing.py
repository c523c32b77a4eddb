"""Tests for routing records to many tables and expanding them into wide schemas."""

import json
import random

import pytest

from tableferry import Destination, TableSpec
from tableferry.errors import TableWriteError
from tableferry.execution import SplitRows, create_local_df
from tableferry.functions.cells import JsonKind
from tableferry.loading import route_to_tables
from tableferry.operators.inference import Layout
from tableferry.sources.feed import with_cells
from tests.support import (
    count_jobs,
    collect_dicts,
    get_physical_plan,
    collect_sorted_tuples,
)


def records(spark, rows):
    payloads = [(name, key, json.dumps(record)) for name, key, record in rows]
    return with_cells(
        create_local_df(spark, payloads, "table_name string, id int, payload string")
    ).drop("payload")


def route_rows(target, rows, also=()):
    specs = {
        name: TableSpec(name, ("id",)) for name in (*(row[0] for row in rows), *also)
    }
    route_to_tables(target, specs, SplitRows(records(target.spark, rows), "table_name"))
    target.commit()
    target.reload()


def values(target, table_name):
    return collect_dicts(
        target.table(table_name).drop("_deleted", "_synced_at").orderBy("id")
    )


def test_job_count_is_independent_of_table_count(spark):
    job_counts = {}
    for table_count in (10, 1000):
        target, rows = Destination(spark), [
            (f"t{i}", 1, {"n": i}) for i in range(table_count)
        ]
        job_counts[table_count] = count_jobs(spark, lambda: route_rows(target, rows))
        assert len(target.table_names) == table_count and values(target, "t7") == [
            {"id": 1, "n": 7}
        ]
    assert 0 < job_counts[10] == job_counts[1000]


def test_upsert_job_count_is_independent_of_table_count(spark):
    job_counts = {}
    for table_count in (3, 30):
        target = Destination(spark)
        route_rows(
            target,
            [(f"t{i}", key, {"n": 0}) for i in range(table_count) for key in (1, 2)],
        )
        job_counts[table_count] = count_jobs(
            spark,
            lambda: route_rows(
                target, [(f"t{n}", 2, {"n": n}) for n in range(table_count)]
            ),
        )
        assert values(target, "t2") == [{"id": 1, "n": 0}, {"id": 2, "n": 2}]
    assert job_counts[3] == job_counts[30]


def test_shared_writes_regroup_tables_as_schemas_evolve(target):
    edge_case_fields = {
        "table": "x",
        "table_name": "y",
        "folder": "z",
        "_metadata": "m",
    }
    table_names = ["a", "A", "../é b=c", "quiet"]
    route_rows(target, [("alone", 1, {"n": 0, **edge_case_fields})])
    route_rows(
        target,
        [
            (name, key, {"n": key, **edge_case_fields})
            for name in table_names
            for key in (1, 2)
        ],
    )
    initial_folders = {name: target.folders(name) for name in table_names}

    route_rows(
        target,
        [("a", 2, {"n": 20}), ("A", 3, {"n": 30}), ("alone", 1, {"n": 10})],
        also=table_names,
    )
    assert (
        target.folders("quiet") == initial_folders["quiet"]
        and target.folders("A")[:1] == initial_folders["A"]
    )
    assert set(target.folders("a")).isdisjoint(initial_folders["a"])
    route_rows(
        target,
        [("a", 1, {"n": "text"}), ("A", 4, {"n": "text"}), ("../é b=c", 1, {"n": 0.5})],
    )
    expected = {
        "a": [(1, "text"), (2, "20")],
        "A": [(1, "1"), (2, "2"), (3, "30"), (4, "text")],
        "../é b=c": [(1, 0.5), (2, 2.0)],
        "quiet": [(1, 1), (2, 2)],
        "alone": [(1, 10)],
    }
    assert {
        name: collect_sorted_tuples(target.table(name).select("id", "n"))
        for name in target.table_names
    } == expected
    assert values(target, "A")[0] == {"id": 1, "n": "1", **edge_case_fields}


def test_empty_tables_are_created_and_tables_in_a_shared_write_fail_together(target):
    route_rows(target, [], also=["first", "second"])
    assert values(target, "first") == values(target, "second") == []
    with pytest.raises(TableWriteError) as exc_info:
        route_rows(
            target,
            [
                ("first", None, {"n": 1}),
                ("second", 1, {"n": 1}),
                ("other", 1, {"m": 1}),
            ],
        )
    assert exc_info.value.failures.keys() == {"first", "second"}


def test_wide_layout_extracts_values_by_position(spark):
    rng = random.Random(0)
    field_names = [*(f"m{i}" for i in range(60)), "M0", "cells", "it's", ""]
    layout = Layout().widened(
        dict.fromkeys(field_names, JsonKind.INT), reserved=["id", "table_name"]
    )
    sparse_records = [
        {
            name: rng.randrange(99)
            for name in rng.sample([*field_names, "unknown"], size)
        }
        for size in range(65)
    ]
    wide_df = layout.spread(
        records(
            spark, [("t", key, record) for key, record in enumerate(sparse_records)]
        )
    )
    assert collect_sorted_tuples(wide_df) == [
        ("t", key, *map(record.get, field_names))
        for key, record in enumerate(sparse_records)
    ]
    assert (
        "[m7]" not in get_physical_plan(wide_df)
        and get_physical_plan(wide_df).count("map_zip_with") == 1
    )
