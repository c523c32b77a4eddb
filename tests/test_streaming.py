"""Tests for streaming with late data, duplicate delivery and restarts. All records are synthetic."""

import json
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tableferry import Destination, TableSpec
from tableferry.execution import create_local_df
from tableferry.plans.api_users import LINKED_USERS
from tableferry.plans.customers import CUSTOMERS
from tableferry.plans.products import PRODUCTS
from tableferry.sources.tables import INPUT_SCHEMAS
from tableferry.streaming import jobs
from tableferry.streaming.runner import read_inbox
from tests.support import collect_sorted_tuples, utc_datetime, write_rows

JANUARY = utc_datetime(2024, 1, 1)
FEBRUARY = utc_datetime(2024, 2, 1)
WATERMARK_COLUMNS = {"cursor_at": "updated_at", "last_version_id": "version_id"}


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that writes input table rows to the inbox folder and returns a streaming DataFrame over it."""
    batch_ids = count()

    def write_batch(table, *rows):
        write_rows(tmp_path / "inbox" / str(next(batch_ids)), table, rows)
        return read_inbox(spark, str(tmp_path / "inbox"), table)

    return write_batch


@pytest.fixture(params=["before", "after"])
def crash_once(request, monkeypatch):
    """Fail the stream on the next commit, either before or after the commit takes effect."""
    original_commit = Destination.commit

    def failing_commit(destination, **state):
        monkeypatch.undo()
        destination.flush()
        if request.param == "after":
            original_commit(destination, **state)
        raise InterruptedError

    monkeypatch.setattr(Destination, "commit", failing_commit)


def make_change_row(seq, op, key=None, name=None, price=None, supplied=None):
    return seq, 1, op, key, name, None, price, None, supplied, JANUARY


def version(version_id, updated_at, email=None):
    return version_id, 1, None, None, email, updated_at, JANUARY


def test_late_changes_are_applied_in_sequence_order(spark, target, arrive):
    base_df = create_local_df(
        spark,
        [(3, "base", None, None, None, False, JANUARY)],
        INPUT_SCHEMAS["products"],
    )
    batches = [
        [
            make_change_row(5, "update", 1, price=2.0, supplied=["price"]),
            make_change_row(3, "truncate"),
            make_change_row(6, "delete"),
        ],
        [
            make_change_row(4, "upsert", 1, "after", 1.0),
            make_change_row(2, "upsert", 2, "before"),
        ],
        [
            make_change_row(4, "upsert", 1, "after", 1.0),
            make_change_row(1, "delete", 1),
        ],
    ]
    for batch in batches:
        jobs.stream_changes(
            arrive("product_changes", *batch), base_df, PRODUCTS, target
        )
    products_df = target.table("products").select(
        "product_id", "product_name", "price", "_deleted"
    )
    assert collect_sorted_tuples(products_df) == [
        (1, "after", 2.0, False),
        (2, "before", None, True),
        (3, "base", None, True),
    ]
    assert collect_sorted_tuples(target.table("quarantined_changes").select("seq")) == [
        (6,)
    ]


def test_history_keeps_highest_version_per_timestamp(target, arrive):
    for batch in (
        [version(2, JANUARY, "new"), version(3, None)],
        [version(1, JANUARY, "old"), version(4, FEBRUARY)],
    ):
        jobs.stream_history(
            arrive("customer_versions", *batch),
            CUSTOMERS,
            "updated_at",
            "version_id",
            target,
        )
    assert collect_sorted_tuples(
        target.table("customers").select("version_id", "email")
    ) == [(2, "new"), (4, None)]
    assert collect_sorted_tuples(
        target.table("quarantined_versions").select("version_id")
    ) == [(3,)]


@pytest.mark.usefixtures("crash_once")
def test_watermarks_survive_crash_and_never_decrease(target, arrive):
    with pytest.raises(StreamingQueryException):
        jobs.stream_cursors(
            arrive("customer_versions", version(1, FEBRUARY)),
            "customer_id",
            WATERMARK_COLUMNS,
            target,
        )
    jobs.stream_cursors(
        arrive("customer_versions", version(2, JANUARY)),
        "customer_id",
        WATERMARK_COLUMNS,
        target,
    )
    assert collect_sorted_tuples(
        target.table("cursors").select("customer_id", *WATERMARK_COLUMNS)
    ) == [(1, FEBRUARY, 2)]


@pytest.mark.usefixtures("crash_once")
def test_records_are_ingested_exactly_once_despite_crash_and_redelivery(target, arrive):
    records = [
        (1, 1, "notes", JANUARY, "{}"),
        (2, 1, "notes", FEBRUARY, "{"),
        (3, 1, "Notes", None, "{}"),
    ]
    with pytest.raises(StreamingQueryException):
        jobs.stream_feed(arrive("source_records", *records[:2]), target)
    jobs.stream_feed(arrive("source_records", *records, *records), target)
    assert collect_sorted_tuples(jobs.summarize_landed_records(target)) == [
        ("Notes", 1, 0, 3, None),
        ("notes", 1, 1, 1, JANUARY),
    ]


def test_latest_file_takes_precedence_and_each_file_is_read_once(target, arrive):
    spec = TableSpec("orders", ("id",), {"id": "LONG", "status": "STRING"})
    first_batch = [
        ("b.csv", FEBRUARY, b"id,status\n1,paid\n"),
        ("bad.csv", JANUARY, b"\xff"),
    ]
    for files in (first_batch, [("a.csv", JANUARY, b"status,id\nopen,1\nopen,2\n")]):
        jobs.stream_csv_files(arrive("bucket_files", *files), spec, target)
    assert collect_sorted_tuples(target.rows(spec)) == [(1, "paid"), (2, "open")]
    assert collect_sorted_tuples(
        target.table("skipped_files").select("object_key")
    ) == [("bad.csv",)]


def test_stale_user_record_does_not_overwrite_newer_record(target, arrive):
    def make_response_row(response_id, name, updated_at):
        body = json.dumps(
            {"data": [{"id": "1", "name": name, "updatedAt": updated_at}]}
        )
        return response_id, "users_link", "acme", "", JANUARY, 200, body

    truncated_response = (9, "users_link", "acme", "", JANUARY, 200, '{"data": [')
    late_batch = [
        make_response_row(2, "older", "2024-01-01T00:00:00Z"),
        make_response_row(3, "undated", "soon"),
        truncated_response,
    ]
    for batch in ([make_response_row(1, "newer", "2024-02-01T00:00:00Z")], late_batch):
        jobs.stream_user_pages(arrive("api_responses", *batch), LINKED_USERS, target)
    assert collect_sorted_tuples(target.table("users").select("name")) == [("newer",)]
    assert collect_sorted_tuples(target.table("quarantined_users").select("name")) == [
        ("undated",)
    ]
    assert collect_sorted_tuples(
        target.table("quarantined_responses").select("response_id")
    ) == [(9,)]
