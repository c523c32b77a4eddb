"""Tests for Destination guarantees under interrupted, failed and concurrent runs."""

import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count

from tableferry import Destination, TableSpec
from tableferry.errors import ConcurrentSyncError, MissingSettingError, TableWriteError
from tableferry.execution import create_local_df, get_checkpoint_dir
from tableferry.functions.cells import json_cells
from tableferry.loading import infer_and_upsert, get_saved_layout, sync_batch
from tableferry.operators.incremental import TimeCursor
from tests.support import collect_sorted_tuples, utc_datetime

ITEMS = TableSpec("items", ("id",), {"id": "LONG", "at": "UTC_DATETIME"})


def items(spark, *rows):
    return create_local_df(spark, rows, ITEMS.schema)


def test_uncommitted_writes_are_discarded_on_restart(spark, target):
    target.append("numbers", spark.range(2))
    target.commit(upto=2)
    target.append("numbers", spark.range(2, 4))
    target.flush()

    restarted = Destination(spark, target.path)
    assert (restarted.state, restarted.table("numbers").count()) == ({"upto": 2}, 2)
    restarted.append("numbers", spark.range(2, 4))
    restarted.commit(upto=4)
    assert collect_sorted_tuples(Destination(spark, target.path).table("numbers")) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_concurrent_commit_is_rejected(spark, target):
    concurrent_target = Destination(spark, target.path)
    target.commit(by="first")
    with pytest.raises(ConcurrentSyncError):
        concurrent_target.commit(by="second")
    concurrent_target.reload()
    assert concurrent_target.state == {"by": "first"}


def test_failed_write_saves_no_state_and_preserves_other_tables(spark, target):
    target.replace("good", spark.range(3))
    target.upsert(ITEMS, items(spark, (None, None)))
    with pytest.raises(TableWriteError) as exc_info:
        target.commit(done=True)
    assert "incomplete key" in str(exc_info.value.failures["items"])
    assert Destination(spark, target.path).state == {}
    target.commit()
    assert Destination(spark, target.path).table_names == ["good"]


def test_commit_saves_aggregates_as_state_and_ignores_nulls(spark, target):
    for rows in ([(1, utc_datetime(2024, 3, 5, 7, 8, 9, 12))], []):
        target.commit(
            items(spark, *rows).agg(
                F.max("at").alias("cursor"), count("*").alias("rows")
            )
        )
    assert target.state == {"cursor": "2024-03-05T07:08:09.000012Z", "rows": 0}


def test_table_names_and_partition_values_cannot_escape_destination_path(spark, target):
    names = ["notes", "Notes", "", "../up", "_hidden", "é" * 300]
    target.append(
        "routed",
        create_local_df(spark, [(name,) for name in names], "name string"),
        routed_by="name",
    )
    target.append("routed", create_local_df(spark, [], "name string"), routed_by="name")
    for name in names:
        target.replace(name, create_local_df(spark, [(name,)], "name string"))
    target.commit()
    assert collect_sorted_tuples(target.table("routed")) == [
        (name,) for name in sorted(names)
    ]
    assert all(collect_sorted_tuples(target.table(name)) == [(name,)] for name in names)
    assert len(list(Path(target.path, "routed").glob("_route=*"))) == len(names)
    assert list(Path(target.path).parent.iterdir()) == [Path(target.path)]


@pytest.mark.parametrize(
    ("tie_breakers", "expected"), [((), [1, 2, 4]), (("id",), [1, 2, 3, 4])]
)
def test_only_keyset_cursor_reads_rows_with_tied_timestamps(
    spark, target, tie_breakers, expected
):
    cursor = TimeCursor("at", tie_breakers)
    noon = utc_datetime(2024, 1, 1, 12)
    first_batch = [(1, noon), (2, noon), (5, None)]
    sync_batch(target, ITEMS, items(spark, *first_batch), cursor)
    target.reload()
    sync_batch(
        target,
        ITEMS,
        items(spark, *first_batch, (3, noon), (4, utc_datetime(2024, 1, 2))),
        cursor,
    )
    assert [key for key, _ in collect_sorted_tuples(target.rows(ITEMS))] == expected
    assert target.state["items_cursor"]["at"] == "2024-01-02T00:00:00.000000Z"


def test_sync_without_new_rows_is_noop(spark, target):
    source_df = items(spark, (1, utc_datetime(2024, 1, 1)))
    sync_batch(target, ITEMS, source_df, TimeCursor("at"))
    before = target.folders("items"), target.state
    sync_batch(target, ITEMS, source_df, TimeCursor("at"))
    assert (target.folders("items"), target.state) == before


def test_upsert_rewrites_existing_data_only_when_keys_match(spark, target):
    folders = []
    for batch in ([(1, None), (2, None)], [(3, None)], [(2, utc_datetime(2024, 1, 1))]):
        target.upsert(ITEMS, items(spark, *batch))
        target.commit()
        folders.append(set(target.folders("items")))
    assert folders[0] < folders[1] and folders[1].isdisjoint(folders[2])
    assert collect_sorted_tuples(target.rows(ITEMS)) == [
        (1, None),
        (2, utc_datetime(2024, 1, 1)),
        (3, None),
    ]


def test_nested_column_keeps_type_when_read_back_as_nullable(spark, target):
    for _ in range(2):
        target.upsert(
            TableSpec("tagged", ("id",)), spark.range(2).withColumn("tags", array("id"))
        )
    assert collect_sorted_tuples(target.table("tagged").select("tags")) == [
        ([0],),
        ([1],),
    ]


def test_naive_datetime_cursor_preserves_microseconds(spark, target):
    spec = TableSpec("items", ("id",), {"id": "LONG", "at": "NAIVE_DATETIME"})
    source_df = create_local_df(
        spark, [(1, datetime(2024, 1, 1, microsecond=7))], spec.schema
    )
    sync_batch(target, spec, source_df, TimeCursor("at"))
    assert target.state["items_cursor"] == {"at": "2024-01-01T00:00:00.000007"}
    assert source_df.where(
        TimeCursor("at").unread(target.state["items_cursor"])
    ).isEmpty()


def records(spark, *rows):
    df = create_local_df(spark, rows, "id int, payload string")
    return df.select("id", json_cells(df["payload"]).alias("cells"))


def test_inferred_schema_evolves_across_runs(spark, target):
    spec = TableSpec("readings", ("id",))
    inferred_types = []
    for row in [
        (1, '{"n": 42, "never": null}'),
        (2, '{"n": 42.5, "N": true}'),
        (3, '{"n": "x"}'),
        (4, '{"n": 1}'),
    ]:
        infer_and_upsert(target, spec, records(spark, row))
        target.commit()
        target.reload()
        inferred_types.append(get_saved_layout(target, "readings").types["n"])
    assert inferred_types == ["INT", "DOUBLE", "STRING", "STRING"]
    readings_df = target.table("readings").drop("_deleted", "_synced_at")
    assert readings_df.columns == ["id", "n", "N_"]
    assert collect_sorted_tuples(readings_df) == [
        (1, "42.0", None),
        (2, "42.5", True),
        (3, "x", None),
        (4, "1", None),
    ]


def test_schema_inference_types_every_field_of_wide_record(spark, target):
    fields = {f"m{i}": i for i in range(600)}
    infer_and_upsert(
        target, TableSpec("wide", ("id",)), records(spark, (1, json.dumps(fields)))
    )
    assert target.table("wide").first().asDict().items() >= fields.items()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(MissingSettingError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
