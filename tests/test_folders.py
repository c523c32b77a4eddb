"""Tests for distributed file listing and incremental folder sync. All files are synthetic."""

import pytest
from pyarrow import fs
from pyspark import TaskContext

from tableferry.plans.folders import sync_folder_tree, with_stored_row_counts
from tableferry.sources.csv_files import scan_csv_files
from tableferry.sources.files import FileTree, list_files, read_folder
from tests import models
from tests.support import (
    assert_same_rows,
    write_file,
    collect_sorted_tuples,
    utc_datetime,
)


def make_instrumented_tree(root, log_path):
    """Return a FileTree that logs each list, describe and open call made by a Spark task to a file."""

    def log_call(action, key):
        if task_context := TaskContext.get():
            with open(log_path, "a") as log_file:
                log_file.write(f"{action}\t{task_context.taskAttemptId()}\t{key}\n")

    class InstrumentedTree(FileTree):
        def entries(self, folder):
            return log_call("list", folder) or super().entries(folder)

        def describe(self, key):
            return log_call("describe", key) or super().describe(key)

        def open(self, key):
            return log_call("open", key) or super().open(key)

    log_path.touch()
    return InstrumentedTree(fs.LocalFileSystem(), str(root))


def read_logged_calls(log_path, action):
    return [
        line.split("\t")[1:]
        for line in log_path.read_text().splitlines()
        if line.startswith(action)
    ]


@pytest.mark.parametrize("is_disk", [True, False], ids=["disk", "other storage"])
def test_lists_files_with_modification_time_and_size(spark, tmp_path, is_disk):
    names = [
        "empty.csv",
        "a b/é%20#?.csv",
        "_hidden/.x.csv",
        "k=v/[1]*{a}:.csv",
        "x.csv/y.csv",
        "d/" * 150 + "z.csv",
    ]
    for size, name in enumerate(names):
        write_file(tmp_path / "my tree", name, b"x" * size, day=size + 1)
    write_file(tmp_path / "my tree", "a b/other.CSV", b"x")
    (tmp_path / "my tree/vacant").mkdir()
    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    tree = str(tmp_path / "my tree") if is_disk else FileTree(filesystem, "my tree")
    expected = [
        (name, utc_datetime(2024, 1, size + 1), size) for size, name in enumerate(names)
    ]
    assert collect_sorted_tuples(list_files(spark, tree, "*.csv")) == sorted(expected)
    assert collect_sorted_tuples(
        list_files(spark, tree, "*.csv", since=utc_datetime(2024, 1, 2))
    ) == sorted(expected[2:])
    assert (
        collect_sorted_tuples(list_files(spark, tree, "*.csv", below="a b/"))
        == expected[1:2]
    )
    assert list_files(spark, tree, below="absent").isEmpty()


def test_missing_root_raises_and_symlink_cycles_are_not_followed(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "mistyped"))
    write_file(tmp_path, "a/file", b"")
    (tmp_path / "a/up").symlink_to(tmp_path)
    (tmp_path / "a/broken").symlink_to(tmp_path / "nothing")
    assert collect_sorted_tuples(read_folder(spark, str(tmp_path))) == [
        ("a/file", utc_datetime(2024, 1, 1), 0, b"")
    ]


def test_listing_of_wide_and_skewed_tree_is_distributed_across_tasks(spark, tmp_path):
    names = [
        *(f"crowded/{i}" for i in range(6000)),
        *(f"wide/{i}/file" for i in range(300)),
    ]
    for name in names:
        write_file(tmp_path / "tree", name, b"")
    files_df = list_files(
        spark, make_instrumented_tree(tmp_path / "tree", tmp_path / "log")
    )
    assert [key for key, *_ in collect_sorted_tuples(files_df)] == sorted(names)
    describe_calls = read_logged_calls(tmp_path / "log", "describe")
    list_calls = read_logged_calls(tmp_path / "log", "list")
    assert (len(describe_calls), len(list_calls)) == (len(names), 303)
    assert (
        len({task_id for task_id, key in describe_calls if key.startswith("crowded")})
        > 2
    )
    assert len({task_id for task_id, _ in list_calls}) > 2


@pytest.mark.parametrize("block_bytes", [4, 1000])
def test_skips_files_deleted_or_modified_after_listing(spark, tmp_path, block_bytes):
    for name in (
        "listed/gone.csv",
        "listed/grown.csv",
        "listed/same.csv",
        "later/same.csv",
    ):
        write_file(tmp_path, name, b"id\n1\n2\n")
    write_file(tmp_path, "later/grown.csv", b"id\n1\n2\n3\n")
    files_df = list_files(spark, str(tmp_path / "listed"))
    modified_tree = FileTree.at(spark, str(tmp_path / "later"))
    parsed = scan_csv_files(
        files_df, modified_tree, "id", block_bytes=block_bytes
    ).staged()
    skipped = collect_sorted_tuples(parsed.skipped.select("object_key", "reason"))
    assert skipped == [
        ("gone.csv", "unreadable"),
        ("grown.csv", "changed_since_listing"),
    ]
    assert parsed.rows.count() == 2


def test_incremental_sync_opens_only_new_files_and_reports_each(target, tmp_path):
    initial_files = {
        "a/orders.csv": (2, b"order_id,total\n1,old\n2,first\n2,last\n,9\n3\n"),
        "b/c/orders.csv": (2, b"order_id,never_won\n1,x\n"),
        "a/synced_files.csv": (
            1,
            b"synced_file_id,_source_file,table_name\n7,own,own\n",
        ),
        "a/address.csv": (1, b"addres_id,only_a_header"),
        "a/blank.csv": (1, b"\xef\xbb\xbf\r\n"),
        "a/items.csv": (1, b"item_id\n\xff"),
        "a/notes.txt": (1, b"not,loaded"),
        "a/empty.csv": (9, b""),
    }
    updated_files = initial_files | {
        "b/c/orders.csv": (3, b'\xef\xbb\xbfnote,order_id\r\n"two\r\nlines",1\r\n'),
        "a/late/orders.csv": (2, b"order_id\n8\n"),
    }
    reports, opened_keys, snapshots = [], [], []
    for run_no, files in enumerate([initial_files, updated_files, updated_files]):
        for name, (day, data) in files.items():
            write_file(tmp_path / "tree", name, data, day)
        target.reload()
        reports.append(
            sync_folder_tree(
                make_instrumented_tree(tmp_path / "tree", tmp_path / f"log{run_no}"),
                target,
            )
        )
        opened_keys.append(
            sorted(
                key for _, key in read_logged_calls(tmp_path / f"log{run_no}", "open")
            )
        )
        snapshots.append(
            {
                name: collect_sorted_tuples(target.table(name))
                for name in target.table_names
            }
        )

    listings = [
        {
            name: (utc_datetime(2024, 1, day), data)
            for name, (day, data) in files.items()
        }
        for files in (initial_files, updated_files)
    ]
    assert_same_rows(
        with_stored_row_counts(reports[0].union(reports[1]), target),
        models.simulate_folder_syncs(*listings),
    )
    assert opened_keys[1:] == [["a/empty.csv", "b/c/orders.csv"], ["a/empty.csv"]]
    assert snapshots[2] == snapshots[1] and target.state["files_cursor"].startswith(
        "2024-01-03"
    )
    orders_df = target.table("csv_orders").select(
        "order_id", "total", "never_won", "note"
    )
    assert collect_sorted_tuples(orders_df) == [
        ("1", None, None, "two\r\nlines"),
        ("2", "last", None, None),
    ]
    assert "only_a_header" in target.table("csv_address").columns
    assert collect_sorted_tuples(
        target.table("quarantined_rows").select("row_no", "raw_row")
    ) == [(4, ",9"), (5, "3")]


def test_empty_tree_returns_empty_report(target, tmp_path):
    assert with_stored_row_counts(
        sync_folder_tree(str(tmp_path), target, below="drop"), target
    ).isEmpty()
    assert "files_cursor" not in target.state
