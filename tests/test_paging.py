"""Tests for paginated scans of unknown length and their speculative request overhead. All APIs are mocked."""

import json

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id

from tableferry import Destination, TableSpec
from tableferry.execution import create_local_df
from tableferry.plans.api_offsets import load_listing, sync_from_offset
from tableferry.plans.api_users import OFFSET_USERS, sync_paged_users
from tableferry.sources import http
from tableferry.sources import responses as api
from tableferry.sources.paged_source import create_paged_source
from tests.support import count_jobs, collect_dicts, collect_sorted_tuples, utc_datetime

ITEMS = TableSpec("items", ("id",), {"id": "LONG", "name": "STRING"})
REQUEST_SCHEMA = "endpoint string, scope_id string, page_token string"


def make_inflated_total_api(get_page_size, request_log_path=None):
    """Build a mock transport that reports a million rows but returns `get_page_size(scope, offset)` rows per page.

    If `request_log_path` is set, each request's page token is appended to that file.
    """

    def transport(request):
        if request_log_path:
            with open(request_log_path, "a") as file:
                file.write(f"{request.page_token}\n")
        token_value = int(request.page_token or 0)
        offset = (
            max(token_value - 1, 0) * 10
            if request.endpoint == "users_page"
            else token_value
        )
        data = [
            {"id": str(offset + i)}
            for i in range(get_page_size(request.scope_id, offset))
        ]
        page_metadata = {
            "offset": offset,
            "limit": 10,
            "total": 10**6,
            "page": offset // 10 + 1,
            "total_pages": 10**5,
        }
        partition_id = TaskContext.get() and TaskContext.get().partitionId()
        return http.Response(
            200, json.dumps({"data": data, "task": partition_id, **page_metadata})
        )

    return transport


def make_page_reader(rows, failing_at=None):
    def read_page(offset, limit):
        if offset == failing_at:
            raise ConnectionError("no route")
        return http.Response(
            200, json.dumps({"data": rows[offset : offset + limit], "total": 3})
        )

    return read_page


@pytest.mark.parametrize("concurrency", [4, 40])
@pytest.mark.parametrize(
    ("endpoint", "scan"),
    [("users_offset", http.offset_scan), ("users_page", http.page_scan)],
)
def test_requests_past_first_empty_page_are_bounded_even_if_data_follows(
    spark, endpoint, scan, concurrency
):
    def get_page_size(scope, offset):
        scenario, num_pages = scope.split()
        return (
            0
            if offset == 10 * int(num_pages)
            or scenario == "end"
            and offset > 10 * int(num_pages)
            else 10
        )

    scopes = [
        f"{scenario} {num_pages}"
        for scenario in ("end", "hole")
        for num_pages in (1, 2, 32, 33, 100)
    ]
    initial_requests_df = create_local_df(
        spark, [(endpoint, scope, "") for scope in scopes], REQUEST_SCHEMA
    )
    responses_df = scan(
        initial_requests_df,
        make_inflated_total_api(get_page_size),
        concurrency=concurrency,
    )
    for scope, num_requests in collect_sorted_tuples(
        responses_df.groupBy("scope_id").count()
    ):
        num_pages = int(scope.split()[1])
        assert (
            0
            <= num_requests - num_pages - 1
            <= http.SPECULATIVE_REQUEST_BUDGET + num_pages
        )
        assert scope.startswith("hole") or num_requests - num_pages <= concurrency


def test_variable_page_sizes_load_all_rows_with_bounded_extra_requests(spark, target):
    def get_page_size(_, offset):
        return max(min(3 + offset * offset % 8, 700 - offset), 0)

    responses_df = http.offset_scan(
        create_local_df(spark, [("users_offset", "a", "")], REQUEST_SCHEMA),
        make_inflated_total_api(get_page_size),
    )
    offset, num_pages = 0, 0
    while page_size := get_page_size("a", offset):
        offset, num_pages = offset + page_size, num_pages + 1
    assert sync_paged_users(responses_df, OFFSET_USERS, target).count() == 700
    assert responses_df.count() <= 2 * num_pages + http.SPECULATIVE_REQUEST_BUDGET + 1


def test_each_additional_request_batch_runs_at_most_three_spark_jobs(
    spark, monkeypatch
):
    def count_scan_jobs(num_pages):
        initial_requests_df = create_local_df(
            spark, [("users_offset", "a", "")], REQUEST_SCHEMA
        )
        transport = make_inflated_total_api(
            lambda _, offset: 10 * (offset < 10 * num_pages)
        )
        return count_jobs(
            spark,
            lambda: http.offset_scan(initial_requests_df, transport, concurrency=2),
        )

    monkeypatch.setattr(http, "MAX_PLANNED_PAGES", 10)
    assert count_scan_jobs(35) - count_scan_jobs(15) <= 2 * 3


def test_large_and_small_batch_paths_issue_same_requests(spark, monkeypatch):
    def collect_requests():
        initial_requests_df = create_local_df(
            spark,
            [("users_offset", num_rows, "") for num_rows in ("0", "25", "404")],
            REQUEST_SCHEMA,
        )
        transport = make_inflated_total_api(
            lambda num_rows, offset: max(min(10, int(num_rows) - offset), 0)
        )
        return collect_sorted_tuples(
            http.offset_scan(initial_requests_df, transport, concurrency=4).select(
                "scope_id", "page_token"
            )
        )

    small_batch_requests = collect_requests()
    monkeypatch.setattr(http, "MAX_PAGES_IN_TALLY", 0)
    assert collect_requests() == small_batch_requests
    assert {("404", str(offset)) for offset in (*range(10, 404, 10), 404)} <= set(
        small_batch_requests
    )


def test_long_page_chain_stays_distributed_across_partitions(spark):
    pages_df = spark.range(4000).selectExpr(
        "'items' AS endpoint",
        "'a' AS scope_id",
        "string(id) AS page_token",
        "transform(sequence(1, 25), place -> sha2(string(25 * id + place), 256)) AS records",
        "25 AS record_count",
        "if(id < 3999, string(id + 1), NULL) AS next_token",
        "'complete' AS end_reason",
    )
    visited_pages_df = api.follow_pages(
        pages_df, create_local_df(spark, [("items", "a", "0")], REQUEST_SCHEMA)
    )
    assert collect_sorted_tuples(visited_pages_df.select("position", "page_token")) == [
        (n, str(n)) for n in range(4000)
    ]
    assert visited_pages_df.select(spark_partition_id()).distinct().count() > 1


def test_page_scan_follows_backward_jump_until_cycle_is_detected(spark):
    def transport(request):
        page = {"": 4, "5": 1, "2": 2, "3": 4}.get(request.page_token, 0)
        return http.Response(
            200, json.dumps({"data": [{}], "page": page, "total_pages": 5})
        )

    responses_df = http.page_scan(
        create_local_df(spark, [("users_page", "a", "")], REQUEST_SCHEMA), transport
    )
    request_counts = dict(
        collect_sorted_tuples(responses_df.groupBy("page_token").count())
    )
    assert (
        request_counts.keys() == {"", "2", "3", "5"}
        and max(request_counts.values()) <= 2
    )


@pytest.mark.parametrize(
    ("endpoint", "pages"),
    [("users_offset", 1), ("users_offset", 300), ("users_page", 70)],
)
def test_data_source_returns_each_page_once_across_partitions(
    spark, tmp_path, endpoint, pages
):
    paging = http.offset_paging if endpoint == "users_offset" else http.numbered_paging
    transport = make_inflated_total_api(
        lambda _, offset: 10 * (offset < 10 * pages), tmp_path / "requests"
    )
    spark.dataSource.register(
        create_paged_source(f"boastful{pages}", transport, paging)
    )
    responses = collect_dicts(
        spark.read.format(f"boastful{pages}").load(
            endpoint=endpoint, updated_since="2024-01-01T00:00Z"
        )
    )
    bodies = [
        json.loads(row["body"])
        for row in sorted(responses, key=lambda row: row["response_id"])
    ]
    assert [user["id"] for body in bodies for user in body["data"]] == list(
        map(str, range(10 * pages))
    )
    assert {row["updated_since"] for row in responses} == {utc_datetime(2024, 1, 1)}
    assert len((tmp_path / "requests").read_text().splitlines()) <= pages + 24
    assert pages == 1 or len({body["task"] for body in bodies if body["data"]}) > 4


def test_offset_sync_resumes_from_saved_offset_after_page_failure_or_crash(
    spark, target, monkeypatch
):
    rows = [
        *({"id": item_id, "name": "old"} for item_id in range(11)),
        {"name": "keyless"},
        {"id": 3, "name": "new"},
    ]
    sync_from_offset(make_page_reader(rows, failing_at=5), ITEMS, target, page_rows=5)
    assert (target.state["items_offset"], target.table("items").count()) == (5, 5)

    monkeypatch.setattr(target, "commit", lambda **_: target.flush())
    sync_from_offset(make_page_reader(rows), ITEMS, target, page_rows=5)
    restarted_target = Destination(spark, target.path)
    for _ in range(2):
        sync_from_offset(make_page_reader(rows), ITEMS, restarted_target, page_rows=5)
    expected = [
        (3, "new", 10) if item_id == 3 else (item_id, "old", item_id // 5 * 5)
        for item_id in range(11)
    ]
    assert (
        collect_sorted_tuples(
            restarted_target.table("items").select("id", "name", "page_offset")
        )
        == expected
    )
    runs = collect_sorted_tuples(
        restarted_target.table("sync_runs").select(
            "first_offset", "loaded_pages", "end_reason"
        )
    )
    assert runs == [(0, 1, "unanswered"), (5, 2, "empty_page"), (13, 0, "empty_page")]
    assert (
        restarted_target.state["items_offset"],
        restarted_target.table("quarantined_items").count(),
    ) == (13, 1)


def test_full_load_saves_offset_of_first_failed_page(target):
    rows = [{"id": item_id} for item_id in range(203)]
    load_listing(make_page_reader(rows, failing_at=55), ITEMS, target, page_rows=5)
    assert target.state["items_offset"] == 55
    sync_from_offset(make_page_reader(rows), ITEMS, target, page_rows=5)
    assert (target.state["items_offset"], target.table("items").count()) == (203, 203)
