"""Tests for reading from APIs, folders, PDF files and databases. All test data is synthetic."""

import json
import uuid

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from tableferry import TableSpec
from tableferry.execution import create_local_df
from tableferry.plans.api_runs import sync_changed_users
from tableferry.plans.api_users import (
    LINKED_USERS,
    NUMBERED_USERS,
    OFFSET_USERS,
    sync_paged_users,
)
from tableferry.plans.csv_loads import sync_csv_dump, sync_csv_tables
from tableferry.plans.documents import sync_pdf_folder
from tableferry.plans.invoices import sync_invoices
from tableferry.sources import http, xml_documents
from tableferry.sources.files import read_folder
from tests.support import write_file, collect_sorted_tuples, utc_datetime


def create_initial_requests(spark, endpoint, *scopes):
    rows = [(endpoint.name, scope, "") for scope in scopes]
    return create_local_df(
        spark, rows, "endpoint string, scope_id string, page_token string"
    )


def make_user_api(short_page_at=None):
    """Mock an API with offset, page and link pagination, ten users per page. The scope ID sets the user count."""

    def transport(request):
        if request.scope_id == "unreachable":
            raise ConnectionError("no route")
        total = int(request.scope_id)
        token_value = int(request.page_token or 0)
        offset = (
            max(token_value - 1, 0) * 10
            if request.endpoint == "users_page"
            else token_value
        )
        end = min(offset + (7 if offset == short_page_at else 10), total)
        body = {
            "data": [{"id": str(user_id)} for user_id in range(offset, end)],
            **{
                "offset": offset,
                "limit": 10,
                "total": total,
                "page": offset // 10 + 1,
                "total_pages": -(-total // 10),
            },
            "next_page_url": str(end) if end < total else None,
        }
        return http.Response(200, json.dumps(body))

    return transport


def link_scan(starts, transport):
    return http.chain_scan(starts, transport, lambda body: body["next_page_url"])


@pytest.mark.parametrize(
    ("endpoint", "scan"),
    [
        (OFFSET_USERS, http.offset_scan),
        (NUMBERED_USERS, http.page_scan),
        (LINKED_USERS, link_scan),
    ],
)
def test_scan_requests_each_page_once_and_continues_after_failures(
    spark, target, endpoint, scan
):
    responses_df = scan(
        create_initial_requests(spark, endpoint, "0", "10", "95", "unreachable"),
        make_user_api(),
    )
    assert collect_sorted_tuples(responses_df.groupBy("scope_id").count()) == [
        ("0", 1),
        ("10", 1),
        ("95", 10),
        ("unreachable", 1),
    ]
    assert collect_sorted_tuples(
        sync_paged_users(responses_df, endpoint, target).groupBy("scope_id").count()
    ) == [("10", 10), ("95", 95)]
    assert collect_sorted_tuples(
        target.table("failed_chains").select("scope_id", "end_reason")
    ) == [("unreachable", "unanswered")]


def test_offset_scan_recovers_from_short_page(spark, target):
    responses_df = http.offset_scan(
        create_initial_requests(spark, OFFSET_USERS, "45"),
        make_user_api(short_page_at=20),
    )
    assert sync_paged_users(responses_df, OFFSET_USERS, target).count() == 45


def test_page_scan_reads_beyond_max_planned_pages(spark, monkeypatch):
    monkeypatch.setattr(http, "MAX_PLANNED_PAGES", 3)
    responses_df = http.page_scan(
        create_initial_requests(spark, NUMBERED_USERS, "65"), make_user_api()
    )
    assert [
        token for (token,) in collect_sorted_tuples(responses_df.select("page_token"))
    ] == ["", *"234567"]


def test_later_page_batches_for_one_scope_are_fetched_by_multiple_tasks(
    spark, monkeypatch
):
    mock_api = make_user_api()

    def transport(request):
        body = json.loads(mock_api(request).body) | {
            "task": TaskContext.get().partitionId()
        }
        return http.Response(200, json.dumps(body))

    monkeypatch.setattr(http, "MAX_PLANNED_PAGES", 10)
    responses_df = http.page_scan(
        create_initial_requests(spark, NUMBERED_USERS, "200"), transport
    )
    pages = [
        json.loads(body)
        for (body,) in collect_sorted_tuples(responses_df.select("body"))
    ]
    assert sorted(page["page"] for page in pages) == list(range(1, 21))
    assert len({page["task"] for page in pages if page["page"] > 11}) > 1


def test_incremental_sync_sends_per_account_cursor_with_every_request(spark, target):
    def transport(request):
        user = {
            "id": request.page_token,
            "name": str(request.updated_since),
            "updatedAt": request.scope_id,
        }
        return http.Response(
            200,
            json.dumps(
                {"data": [user], "page": int(request.page_token or 1), "total_pages": 2}
            ),
        )

    accounts_df = create_initial_requests(
        spark, NUMBERED_USERS, "2024-01-01T00:00:00Z", "never"
    ).drop("page_token")
    for run_no in (1, 2):
        sync_changed_users(accounts_df, transport, target, run_no)
    assert (
        collect_sorted_tuples(target.table("users").select("name"))
        == [(str(utc_datetime(2024, 1, 1)),)] * 2 + [("None",)] * 2
    )


def test_offset_scan_stops_at_max_rows(spark):
    responses_df = http.offset_scan(
        create_initial_requests(spark, OFFSET_USERS, "95"), make_user_api(), max_rows=30
    )
    assert collect_sorted_tuples(responses_df.select("page_token")) == [
        ("",),
        ("10",),
        ("20",),
    ]


def test_fetch_deduplicates_requests(spark):
    responses_df = http.fetch(
        create_initial_requests(spark, LINKED_USERS, "25", "25", "3"),
        make_user_api(),
        concurrency=2,
    )
    assert collect_sorted_tuples(responses_df.select("scope_id", "http_status")) == [
        ("25", 200),
        ("3", 200),
    ]


def test_csv_sync_loads_valid_data_and_reports_invalid_files_and_rows(
    spark, target, tmp_path
):
    folder = tmp_path / "drop box"
    write_file(folder, "b/orders.csv", b"id,total\n1,old\n2,kept\n,9\n3\n")
    write_file(
        folder,
        "a 1/orders.csv",
        b'\xef\xbb\xbfnote,id\r\n"say ""hi"",\r\nbye",1',
        day=2,
    )
    write_file(folder, "c/orders.csv", b"id\n\xff")
    write_file(folder, "d/orders.csv", b"total\n5")
    write_file(folder, "e/orders.csv", b"id,id\n5,6")
    write_file(folder, "e é/orders.csv", b"")
    write_file(
        folder, "f/campaigns.csv", b'id,target_demographics\n1,"{""age"": 1}"\n2,{age}'
    )
    sync_csv_tables(
        read_folder(spark, str(folder)), {"orders": "id", "campaigns": "id"}, target
    )

    expected_orders = [("1", None, 'say "hi",\r\nbye'), ("2", "kept", None)]
    assert (
        collect_sorted_tuples(target.table("orders").select("id", "total", "note"))
        == expected_orders
    )
    assert collect_sorted_tuples(
        target.table("campaigns").select("target_demographics_json")
    ) == [(None,), ('{"age": 1}',)]
    quarantined_df = target.table("quarantined_rows").select("raw_row", "reason")
    assert collect_sorted_tuples(quarantined_df) == [
        (",9", "empty_key"),
        ("3", "wrong_cell_count"),
    ]
    assert collect_sorted_tuples(
        target.table("skipped_files").select("object_key", "reason")
    ) == [
        ("c/orders.csv", "invalid_utf8"),
        ("d/orders.csv", "missing_key_column"),
        ("e é/orders.csv", "empty_file"),
        ("e/orders.csv", "repeated_column"),
    ]


def test_csv_dump_orders_versions_using_declared_types(target, tmp_path):
    write_file(
        tmp_path / "dump", "1.csv", b'id,version,unused,name\n1,10,x,"a ""b"", c\\"\n'
    )
    write_file(
        tmp_path / "dump", "2.csv", b"id,version,unused,name\n1,9,x,old\n2,1,x,\n"
    )
    spec = TableSpec(
        "names", ("id",), {"id": "LONG", "version": "INT", "name": "STRING"}
    )
    loaded_df = sync_csv_dump(str(tmp_path / "dump"), spec, ["version"], target)
    assert collect_sorted_tuples(loaded_df) == [(1, 10, 'a "b", c\\'), (2, 1, None)]


@pytest.mark.parametrize("multi_line", [False, True])
def test_csv_dump_distinguishes_empty_string_from_null_and_quarantines_invalid_rows(
    target, tmp_path, multi_line
):
    write_file(
        tmp_path / "dump",
        "1.csv",
        b'id,name,unused\n1,"",x\n2,,x\n3,short\n4,long,x,x\nfive,e,x\n,f,x\n',
    )
    spec = TableSpec("names", ("id",), {"id": "LONG", "name": "STRING"})
    assert collect_sorted_tuples(
        sync_csv_dump(str(tmp_path / "dump"), spec, ["id"], target, multi_line)
    ) == [(1, ""), (2, None)]
    assert collect_sorted_tuples(target.table("quarantined_dump_rows")) == [
        (",f", "missing_key"),
        ("3,short", "wrong_cell_count"),
        ("4,long,x,x", "wrong_cell_count"),
        ("five,e", "bad_value"),
    ]


SIMPLE_XML_CASES = {
    '<?xml version="1.0"?>\n<r v="1"><x><a>no</a></x><a> &lt;1&#233;\r\n2 </a><a>again</a></r>\n': {
        "a": "<1é\n2"
    },
    "<r><a/><a>again</a></r>": {"a": None},
    "<r><a> </a><a>again</a></r>": {"a": None},
    "<r><a>null</a></r>": {"a": "null"},
    "<r></r>": {"a": None},
}
COMPLEX_XML_CASES = {
    "<r><a>North <b>East</b> Field</a></r>": {"a": "North"},
    "<r><A>other</A><a u='1'><![CDATA[<x>]]></a></r><!-- end -->": {"a": "<x>"},
    **dict.fromkeys(
        [None, "", "<r><a>1</a>", "<r><a>1</b></r>", "<r><a>&no;</a></r>", "<r/>x"]
    ),
    **dict.fromkeys(
        ["<html><a>1</a></html>", "<r><a>\x01</a></r>", '<r xmlns="other"><a>1</a></r>']
    ),
}


def parse_xml_fields(spark, xml_strings):
    df = create_local_df(spark, [(text,) for text in xml_strings], "xml string")
    return dict(
        collect_sorted_tuples(
            xml_documents.with_xml_fields(df, "xml", "r", ["a"], "fields")
        )
    )


def test_parses_only_well_formed_xml_with_expected_root(spark):
    assert (
        parse_xml_fields(spark, SIMPLE_XML_CASES | COMPLEX_XML_CASES)
        == SIMPLE_XML_CASES | COMPLEX_XML_CASES
    )


def test_simple_xml_is_parsed_without_python_udf(spark, monkeypatch):
    monkeypatch.setattr(
        xml_documents,
        "_parse_strictly",
        lambda _text, _root, schema: lit(None).cast(schema),
    )
    assert parse_xml_fields(spark, SIMPLE_XML_CASES) == SIMPLE_XML_CASES


def test_extracts_pages_tables_and_invoices_from_pdf_folder(target, tmp_path):
    def extract_text_pages(content):
        return content.decode().split("\f")

    folder = tmp_path / "scans"
    write_file(
        folder, "one.pdf", b"Invoice No: A-1\nShipping\t2,50\nTotal amount\t 1.012,50"
    )
    write_file(folder, "broken.pdf", b"\xff")
    write_file(folder, "notes.txt", b"not a document")
    ((file_key, page_no, _, tables),) = collect_sorted_tuples(
        sync_pdf_folder(str(folder), target, extract_text_pages)
    )
    assert (file_key, page_no) == ("one.pdf", 1)
    assert json.loads(tables) == [[["Shipping", "2,50"], ["Total amount", "1.012,50"]]]

    write_file(folder, "late.pdf", b"Invoice No: C-3")
    write_file(folder, "two.pdf", b"Invoice No: B-2", day=2)
    sync_pdf_folder(str(folder), target, extract_text_pages)
    assert collect_sorted_tuples(
        target.table("skipped_documents").select("file_key")
    ) == [("broken.pdf",)]
    invoices_df = sync_invoices(target.table("documents"), target).select(
        "invoice_id", "shipping", "total_amount"
    )
    assert collect_sorted_tuples(invoices_df) == [
        ("A-1", 2.5, 1012.5),
        ("B-2", None, None),
    ]


@pytest.fixture
def database(spark, tmp_path):
    """Yield JDBC options for an in-memory Derby database in Spark's JVM and a function to execute SQL against it."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    execute = connection.createStatement().execute
    execute(
        "CREATE TABLE shop.stock (shelf INT, item BIGINT, updated_at TIMESTAMP, PRIMARY KEY (item, shelf))"
    )
    execute("CREATE TABLE shop.notes (remark VARCHAR(20))")
    execute(
        "INSERT INTO shop.stock VALUES (1, -5, '2024-02-01 00:00:00'), (2, 7, NULL)"
    )
    execute("INSERT INTO shop.stock VALUES (1, 9000, '2023-01-01 00:00:00')")
    execute("INSERT INTO shop.notes VALUES (' a '), (' a '), (''), (NULL)")
    yield {"url": url}, execute
    connection.close()
