"""Tests for job side effects: persisted state, resumption, quarantine tables and auxiliary tables.

All records are synthetic.
"""

import json
from itertools import count

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tableferry import Destination, TableSpec
from tableferry.errors import MissingSettingError, SchemaError, TableWriteError
from tableferry.execution import create_local_df
from tableferry.operators.catalog import to_table_spec
from tableferry.plans import (
    api_crm,
    api_lookups,
    api_runs,
    api_users,
    backfills,
    catalogs,
    csv_loads,
    customers,
    documents,
    feed_nested,
    feed_records,
    feed_repairs,
    feed_routing,
    feed_schemas,
    inventory,
    invoices,
    products,
    profiles,
    web_pages,
)
from tableferry.plans.backfills_sql import PRIORITY_FIRST_SYNC_SQL, TIME_WINDOW_SYNC_SQL
from tableferry.plans.customers_sql import (
    HISTORY_MODE_SYNC_SQL,
    KEY_BASED_REPLICATION_SQL,
    REPLAY_WINDOW_SYNC_SQL,
)
from tableferry.plans.feed_sql import SCHEMA_CHANGE_SYNC_SQL
from tableferry.sources.tables import read_table, table_path
from tests import models
from tests.odd_tables import build_simple_pdf
from tests.support import (
    assert_same_rows,
    run_sql,
    collect_sorted_tuples,
    utc_datetime,
    write_rows,
)

JANUARY = utc_datetime(2024, 1, 1)
FEBRUARY = utc_datetime(2024, 2, 1)
MARCH = utc_datetime(2024, 3, 1)


@pytest.fixture
def give(spark, tmp_path):
    """Return a function that overwrites an input table with the given rows and returns the data directory."""
    write_rows(tmp_path / "data", "sync_cursors", [])
    return lambda table, *rows: write_rows(tmp_path / "data", table, rows)


def make_response_rows(*responses):
    return [
        (response_id, *request, JANUARY, 200, json.dumps(body))
        for response_id, (*request, body) in enumerate(responses)
    ]


def feed(*records):
    return [
        (record_no, 1, table, FEBRUARY, json.dumps(record))
        for record_no, (table, record) in enumerate(records)
    ]


def cursors(target, column):
    return dict(
        collect_sorted_tuples(target.table("sync_cursors").select("state_key", column))
    )


def make_change_row(seq, op, key=None, sync_no=1):
    return seq, sync_no, op, key, f"as of {seq}", None, None, None, None, JANUARY


def test_pending_changes_are_applied_after_next_checkpoint(spark, target, give):
    give("products")
    changes = [
        make_change_row(1, "upsert", 1),
        make_change_row(2, "checkpoint"),
        make_change_row(3, "upsert", 1),
        make_change_row(4, "delete"),
    ]
    first_run_df = products.checkpointed_change_commit(
        spark, give("product_changes", *changes), target
    )
    assert collect_sorted_tuples(
        first_run_df.select("product_name", "pending_changes")
    ) == [("as of 1", 1)]
    assert target.state == {"last_seq": 2}

    second_run_df = products.checkpointed_change_commit(
        spark,
        give("product_changes", *changes, make_change_row(5, "checkpoint")),
        target,
    )
    assert collect_sorted_tuples(
        second_run_df.select("product_name", "pending_changes")
    ) == [("as of 3", 0)]
    assert collect_sorted_tuples(
        target.table("quarantined_changes").select("seq", "reason")
    ) == [(4, "missing_key")]


def test_sync_next_run_processes_one_run_per_call(spark, target, give):
    give("products")
    data_dir = give(
        "product_changes",
        make_change_row(1, "upsert", 1, sync_no=3),
        make_change_row(2, "truncate", sync_no=8),
    )
    states = []
    while products.sync_next_run(spark, data_dir, target):
        states.append(target.state)
    assert states == [{"sync_no": 3, "last_seq": 1}, {"sync_no": 8, "last_seq": 2}]
    assert Destination(spark, target.path).state == states[-1]


def test_schema_mismatch_raises_before_writing(spark, target, sample_dir, tmp_path):
    changes_df = read_table(spark, sample_dir, "product_changes").withColumn(
        "price", col("price").cast("string")
    )
    changes_df.write.parquet(table_path(tmp_path, "product_changes"))
    with pytest.raises(SchemaError, match="price is string"):
        products.product_change_sync(spark, str(tmp_path), target)
    assert target.table_names == []


@pytest.mark.parametrize(
    "job", [feed_routing.multi_table_feed_sync, feed_routing.new_table_backfill_sync]
)
def test_missing_setting_raises_before_writing(spark, target, sample_dir, job):
    with pytest.raises(MissingSettingError):
        job(spark, sample_dir, target, settings={})
    assert target.table_names == []


def make_stock_row(read_no, taken_at, product_id):
    return read_no, taken_at, product_id, 1, read_no, None, None, None


def test_snapshot_syncs_track_key_that_is_deleted_and_reinserted(spark, tmp_path, give):
    refresh_target, first_seen_target = (
        Destination(spark, str(tmp_path / name)) for name in ("refreshed", "sighted")
    )
    snapshots = [
        make_stock_row(1, JANUARY, 1),
        make_stock_row(2, FEBRUARY, 2),
        make_stock_row(3, MARCH, 1),
    ]
    deleted_flags = []
    for num_snapshots in (1, 2, 3):
        data_dir = give("inventory_snapshots", *snapshots[:num_snapshots])
        inventory_df = inventory.inventory_full_refresh(spark, data_dir, refresh_target)
        deleted_flags.append(
            dict(collect_sorted_tuples(inventory_df.select("product_id", "_deleted")))
        )
        first_seen_df = inventory.inventory_first_seen(
            spark, data_dir, first_seen_target
        )
    assert deleted_flags == [{1: False}, {1: True, 2: False}, {1: False, 2: True}]
    assert collect_sorted_tuples(first_seen_df) == [
        (1, 1, JANUARY, MARCH, 2, 3),
        (2, 1, FEBRUARY, FEBRUARY, 1, 2),
    ]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(backfills.time_window_sync, TIME_WINDOW_SYNC_SQL, id="windows"),
        pytest.param(
            customers.key_based_replication, KEY_BASED_REPLICATION_SQL, id="time cursor"
        ),
        pytest.param(customers.history_mode_sync, HISTORY_MODE_SYNC_SQL, id="history"),
        pytest.param(customers.replay_window_sync, REPLAY_WINDOW_SYNC_SQL, id="replay"),
        pytest.param(
            feed_schemas.schema_change_sync, SCHEMA_CHANGE_SYNC_SQL, id="widening"
        ),
    ],
)
def test_job_resumes_after_crash_between_data_write_and_state_commit(
    spark, target, sample_dir, monkeypatch, job, sql
):
    commit_counter = count(1)

    def crash_at_third_commit(*summaries, **state):
        target.flush()
        if next(commit_counter) == 3:
            raise InterruptedError
        Destination.commit(target, *summaries, **state)

    monkeypatch.setattr(target, "commit", crash_at_third_commit)
    with pytest.raises(InterruptedError):
        job(spark, sample_dir, target)
    restarted_target = Destination(spark, target.path)
    assert restarted_target.state
    assert_same_rows(job(spark, sample_dir, restarted_target), run_sql(sql, sample_dir))


def test_priority_sync_loads_recent_rows_first_and_resumes_backfill(
    spark, target, odd_dir
):
    progress = []
    for max_loads in (0, 1, None):
        result_df = backfills.priority_first_sync(
            spark, odd_dir, target, max_backfill_loads=max_loads
        )
        progress.append(
            (
                result_df.agg(F.max("load_no")).first()[0],
                target.state["backward_cursor"][:10],
            )
        )
    assert progress == [(0, "2024-12-31"), (1, "2024-12-30"), (4, "2024-12-27")]
    assert_same_rows(result_df, run_sql(PRIORITY_FIRST_SYNC_SQL, odd_dir))


def version(version_id, customer_id, email):
    return version_id, customer_id, None, None, email, JANUARY, JANUARY


def test_id_scan_resumes_within_last_range(spark, target, give):
    backfills.id_step_sync(
        spark, give("customer_versions", version(1, 5200, "first")), target
    )
    data_dir = give(
        "customer_versions", version(2, 5200, "not read again"), version(3, 5201, "new")
    )
    result_df = backfills.id_step_sync(spark, data_dir, target)
    assert collect_sorted_tuples(result_df.select("start_id", "email")) == [
        (5001, "first"),
        (5001, "new"),
    ]


def test_extracted_changes_are_applied_in_order(spark, target, give):
    versions = [
        version(1, 1, "a"),
        version(2, 1, ""),
        version(3, 2, None),
        version(4, 2000, "b"),
    ]
    backfills.sharded_change_extract(
        spark, give("customer_versions", *versions), target
    )
    assert collect_sorted_tuples(
        target.table("customer_emails").drop("_synced_at")
    ) == [(1, 1, "a", True), (2000, 4, "b", False)]


def test_scroll_token_is_saved_on_failure_and_cleared_on_completion(
    spark, target, give
):
    first_page = (
        "users_scroll",
        "acme",
        "",
        {"data": [{"id": "1"}, {"name": "no id"}], "scroll_param": "t1"},
    )
    api_users.scroll_token_user_sync(
        spark, give("api_responses", *make_response_rows(first_page)), target
    )
    assert cursors(target, "page_token") == {"users_scroll/acme": "t1"}

    last_page = ("users_scroll", "acme", "t1", {"data": [{"id": "2"}]})
    users_df = api_users.scroll_token_user_sync(
        spark, give("api_responses", *make_response_rows(last_page)), target
    )
    assert collect_sorted_tuples(users_df.select("id")) == [("1",), ("2",)]
    assert cursors(target, "page_token") == {"users_scroll/acme": None}
    assert collect_sorted_tuples(
        target.table("quarantined_users").select("name", "reason")
    ) == [("no id", "missing_id")]


def test_invalid_users_are_quarantined_with_raw_record_and_counted(spark, target, give):
    page = {
        "data": [
            {"id": "1", "updatedAt": "2024-02-01T00:00:00Z"},
            {"id": "2", "updatedAt": "soon"},
        ]
    }
    api_users.validated_user_sync(
        spark,
        give("api_responses", *make_response_rows(("users_link", "acme", "", page))),
        target,
    )
    quarantined_df = target.table("quarantined_users").select("reason", "raw_record")
    assert collect_sorted_tuples(quarantined_df) == [
        ("bad_updated_at", '{"id":"2","updatedAt":"soon"}')
    ]
    assert target.state == {"loaded": 1, "failed": 1}
    assert cursors(target, "cursor_at") == {"users_link/acme": FEBRUARY}


def test_cursors_advance_only_with_new_records(spark, target, give):
    give(
        "sync_cursors",
        ("departments/a", JANUARY, None, None),
        ("departments/b", MARCH, None, None),
    )
    updated_at_field = {"updatedAt": "2024-02-01T00:00:00Z"}
    responses = make_response_rows(
        (
            "companies",
            "acme",
            "",
            {
                "data": [
                    {"company_id": company_id, **updated_at_field}
                    for company_id in "ab"
                ]
            },
        ),
        *(
            (
                "departments",
                company_id,
                "",
                {"data": [{"department_id": "1", **updated_at_field}]},
            )
            for company_id in "abc"
        ),
    )
    api_crm.company_department_sync(spark, give("api_responses", *responses), target)
    expected = {
        "companies/acme": FEBRUARY,
        "departments/a": FEBRUARY,
        "departments/b": MARCH,
    }
    assert cursors(target, "cursor_at") == expected


def test_failed_lookups_record_failing_step(spark, target, give):
    responses = make_response_rows(
        ("zip_places", "1", "", {"places": []}),
        *(
            (
                "zip_places",
                zip_code,
                "",
                {"places": [{"latitude": zip_code, "longitude": "0"}]},
            )
            for zip_code in "23"
        ),
        ("points", "3,0", "", {"properties": {"forecast": "gone"}}),
    )
    api_lookups.zip_forecast_sync(spark, give("api_responses", *responses), target)
    assert collect_sorted_tuples(target.table("failed_lookups")) == [
        ("1", "no_place"),
        ("2", "no_point"),
        ("3", "no_forecast"),
    ]


def test_routed_tables_have_separate_schemas_and_operation_counts(spark, target, give):
    records = feed(
        ("posts", {"id": 1, "title": "a"}),
        ("visits", {"name": "n"}),
        ("posts", {"id": ""}),
    )
    settings = {"tables": ["posts", "visits"]}
    feed_routing.multi_table_feed_sync(
        spark, give("source_records", *records), target, settings
    )
    assert target.table("posts").columns[:5] == [
        "userId",
        "row_key",
        "failed_values",
        "id",
        "title",
    ]
    assert target.table("visits").columns[:2] == ["row_key", "name"]
    assert collect_sorted_tuples(
        target.table("quarantined_records").select("record_no", "reason")
    ) == [(2, "unusable_key")]
    assert collect_sorted_tuples(target.table("operation_counts")) == [
        ("posts", 1, 1),
        ("visits", 1, 1),
    ]


def test_all_null_columns_are_created_only_if_declared(spark, target, give):
    records = feed(
        (
            "samples",
            {"id": 1, "blob": "AAE=", "remark": None, "unused": None, "origin": "here"},
        )
    )
    feed_schemas.declared_types_sync(spark, give("source_records", *records), target)
    samples_df = target.table("samples")
    assert collect_sorted_tuples(samples_df.select("blob", "remark", "origin")) == [
        (b"\x00\x01", None, "here")
    ]
    assert "unused" not in samples_df.columns


def test_quarantined_posts_list_missing_and_extra_fields(spark, target, give):
    records = feed(("posts", {"userId": 1, "id": 1, "Title": "a", "body": None}))
    feed_records.strict_post_sync(spark, give("source_records", *records), target)
    quarantined_df = target.table("quarantined_records")
    assert collect_sorted_tuples(
        quarantined_df.select("missing_fields", "extra_fields")
    ) == [(["title"], ["Title"])]


def test_replacing_parent_record_removes_stale_child_rows(spark, target, give):
    old_record = (
        "drug_ndc",
        {
            "product_id": "p",
            "packaging": [{"units": 1}, {"units": 2}],
            "parts": [{"name": "x"}],
        },
    )
    new_record = (
        "drug_ndc",
        {
            "product_id": "p",
            "packaging": [{"units": 3}],
            "registry": {"source": {"revision": 2}},
        },
    )
    for records in (feed(old_record), feed(old_record, new_record)):
        feed_nested.drug_child_table_sync(
            spark, give("source_records", *records), target
        )
    assert collect_sorted_tuples(
        target.table("drug_ndc_packaging").select("_parent_id", "_index", "units")
    ) == [("p", 0, 3)]
    assert collect_sorted_tuples(
        target.table("drug_ndc").select("packaging_count", "registry_source_revision")
    ) == [(1, 2)]
    assert "drug_ndc_parts" not in target.table_names


def test_flattening_large_array_preserves_all_values(spark, target, give):
    records = feed(
        (
            "drug_ndc",
            {"product_id": "p", "packaging": [{"units": n} for n in range(700)]},
        )
    )
    data_dir = give("source_records", *records)
    assert_same_rows(
        feed_nested.drug_flatten_sync(spark, data_dir, target),
        models.drug_flatten_sync(data_dir),
    )
    stored_row = target.table("drug_ndc").first()
    assert [
        stored_row["product_id"],
        *(stored_row[f"packaging_{n}_units"] for n in range(700)),
    ] == ["p", *range(700)]


def test_wide_events_and_csv_files_preserve_all_columns(spark, target, give):
    event = {
        "unique_aer_id_number": "1",
        "receivedate": "day",
        "reaction": [{"term": "t"}] * 600,
    }
    feed_nested.vet_event_sync(
        spark, give("source_records", *feed(("vet_events", event))), target
    )
    assert collect_sorted_tuples(
        target.table("vet_events").select("receivedate", "reaction_599_term")
    ) == [("day", "t")]

    csv_line = ",".join([*(f"c{n}" for n in range(600)), "order_id"]).encode()
    csv_loads.csv_folder_sync(
        spark,
        give(
            "bucket_files", ("drop/a/orders.csv", JANUARY, csv_line + b"\n" + csv_line)
        ),
        target,
    )
    assert collect_sorted_tuples(target.table("orders").select("order_id", "c599")) == [
        ("order_id", "c599")
    ]


def test_sparse_column_in_wide_table_is_preserved_and_type_widened(spark, target, give):
    extra_fields = {f"a{n}": n for n in range(510)}
    readings = [
        (1, {"id": 1, "amount": 5}),
        (2, {"id": 2, "amount": "five", **extra_fields}),
        (2, {"id": 3, **extra_fields}),
    ]
    rows = [
        (record["id"], run_no, "readings", JANUARY, json.dumps(record))
        for run_no, record in readings
    ]
    data_dir = give(
        "source_records",
        *rows,
        *feed(("samples", {"id": 1, "origin": "here", **extra_fields})),
    )
    feed_schemas.schema_change_sync(spark, data_dir, target)
    assert collect_sorted_tuples(target.table("readings").select("id", "amount")) == [
        (1, "5"),
        (2, "five"),
        (3, None),
    ]
    assert collect_sorted_tuples(
        feed_schemas.declared_types_sync(spark, data_dir, target).select("origin")
    ) == [("here",)]


def test_overflowing_number_and_long_numeric_key_are_loaded(spark, target, give):
    data_dir = give(
        "source_records",
        (1, 1, "readings", JANUARY, f'{{"id": {"7" * 50}, "amount": 1e400}}'),
    )
    feed_routing.multi_table_feed_sync(
        spark, data_dir, target, {"tables": ["readings"]}
    )
    assert collect_sorted_tuples(
        target.table("readings").select("row_key", "amount")
    ) == [("7" * 50, float("inf"))]


def test_overflowing_number_is_inferred_as_double(spark, target, give):
    data_dir = give(
        "source_records", (1, 1, "readings", JANUARY, '{"id": 1, "amount": -1e400}')
    )
    assert collect_sorted_tuples(feed_schemas.schema_change_sync(spark, data_dir)) == [
        (1, "amount", "DOUBLE", -float("inf"), None)
    ]
    assert ("readings", "amount", "DOUBLE", 1) in collect_sorted_tuples(
        feed_schemas.inferred_types_sync(spark, data_dir, target)
    )


@pytest.mark.parametrize(
    "job", [feed_nested.drug_flatten_sync, feed_nested.drug_child_table_sync]
)
def test_nested_numbers_preserve_source_formatting(spark, give, job):
    payload = '{"packaging": [{"a": 10000000.5, "b": [0.12345678901234567890123]}]}'
    cells_df = job(
        spark, give("source_records", (1, 1, "drug_ndc", JANUARY, payload))
    ).select("cell")
    assert collect_sorted_tuples(cells_df) == [
        ("10000000.5",),
        ("[0.12345678901234567890123]",),
    ]


def test_table_without_timestamps_gets_null_cursor(spark, target, give):
    cursors_df = feed_routing.cursor_advance(
        spark, give("source_records", (1, 1, "notes", None, "{}")), target
    )
    assert collect_sorted_tuples(cursors_df) == [("notes", None, None, False)]


def test_emitted_truncate_soft_deletes_rows_from_earlier_shards(spark, target, give):
    def reload_shard(shard_start, _batches):
        ids = pa.array([None, shard_start], pa.int64())
        emails = pa.nulls(2, pa.string())
        yield pa.record_batch(
            {
                "op": ["truncate", "upsert"],
                "customer_id": ids,
                "version_id": ids,
                "email": emails,
            }
        )

    data_dir = give("customer_versions", version(1, 5, "a"), version(2, 1005, "b"))
    backfills.sharded_change_extract(spark, data_dir, target, routine=reload_shard)
    assert collect_sorted_tuples(
        target.table("customer_emails").select("customer_id", "_deleted")
    ) == [(1, True), (1001, False)]


def test_creates_one_table_per_discovered_collection(spark, target, give):
    pages = (
        ("collection_page", "acme", token, {"results": [{"url": token}]})
        for token in "12"
    )
    responses = make_response_rows(
        ("collection_root", "acme", "", {"ships": "1", "Odd/é": "2"}), *pages
    )
    api_lookups.collection_discovery_sync(
        spark, give("api_responses", *responses), target
    )
    reader = Destination(spark, target.path)
    urls = {
        name: collect_sorted_tuples(reader.table(name).select("url"))
        for name in reader.part_names("collections")
    }
    assert urls == {"collections/ships": [("1",)], "collections/Odd/é": [("2",)]}


def test_paged_sync_resumes_from_failed_page(spark, target, give):
    pages = [
        (1, "", {"data": [{"id": "1"}], "next_page_url": "2"}),
        (2, "2", {"data": [{"id": "2"}]}),
    ]
    responses = [
        (run_no, run_no, "users_link", "acme", None, token, 200, json.dumps(body))
        for run_no, token, body in pages
    ]
    saved_tokens = []
    for num_runs in (1, 2):
        users_df = api_runs.paged_resume_sync(
            spark, give("run_responses", *responses[:num_runs]), target
        )
        saved_tokens += cursors(target, "page_token").values()
    assert saved_tokens == ["2", ""]
    assert collect_sorted_tuples(users_df.select("id", "run_no")) == [
        ("1", 1),
        ("2", 2),
    ]
    assert collect_sorted_tuples(
        target.table("failed_chains").select("run_no", "end_reason")
    ) == [(1, "unanswered")]


def test_quarantine_replay_loads_repaired_records_without_overwriting_newer_rows(
    spark, target, give
):
    give(
        "source_records",
        *feed(("posts", {}), ("posts", {"id": 1}), ("posts", []), ("posts", {})),
    )
    data_dir = give(
        "record_repairs",
        (1, 0, '{"id": 1}'),
        (2, 2, '{"id": 2}'),
        (3, 3, '{"id": 3}'),
        (4, 3, None),
    )
    feed_repairs.quarantine_replay_sync(spark, data_dir, target)
    assert collect_sorted_tuples(
        target.table("records/posts").select("row_key", "record_no")
    ) == [("1", 1), ("2", 2)]
    quarantined_df = target.table("quarantined_records").select(
        "record_no", "payload", "reason"
    )
    assert collect_sorted_tuples(quarantined_df) == [(3, "{}", "not_a_json_object")]
    assert collect_sorted_tuples(target.table("replay_counts")) == [("posts", 2, 1, 1)]


def test_incremental_pdf_sync_reads_only_newer_files_and_replaces_their_pages(
    spark, target, give
):
    two_page_pdf = build_simple_pdf([b"BT (old) Tj ET"] * 2, packed=True)
    one_page_pdf = build_simple_pdf([b"BT (new) Tj ET"], packed=False)
    documents.pdf_text_decode(
        spark,
        give(
            "pdf_files",
            ("a.pdf", JANUARY, two_page_pdf),
            ("b.pdf", MARCH, two_page_pdf[:-9]),
        ),
        target,
    )
    data_dir = give(
        "pdf_files",
        ("a.pdf", FEBRUARY, one_page_pdf),
        ("late.pdf", JANUARY, two_page_pdf),
    )
    assert collect_sorted_tuples(
        documents.pdf_text_decode(spark, data_dir, target)
    ) == [("a.pdf", 1, 0, 0, 0, "new")]
    assert collect_sorted_tuples(target.table("failed_files")) == [
        ("b.pdf", MARCH, "cut_off")
    ]


def test_table_write_failure_does_not_block_other_tables(spark, target, give, tmp_path):
    (tmp_path / "destination").mkdir()
    (tmp_path / "destination" / "drug_label").write_text(
        "a file where the table's folder should be"
    )
    records = feed(
        ("drug_label", {"effective_time": "20240101"}),
        ("drug_event", {"receivedate": "20240202"}),
    )
    with pytest.raises(TableWriteError, match="drug_label"):
        feed_nested.drug_flatten_sync(spark, give("source_records", *records), target)
    target.reload()
    assert collect_sorted_tuples(target.table("drug_event").select("primary_key")) == [
        ("drug_event_1",)
    ]
    assert (
        target.state["drug_event_cursor"],
        target.state.get("drug_label_cursor"),
    ) == ("2024-02-02", None)


def test_table_with_column_name_collision_is_rejected_without_renames(
    spark, target, give
):
    columns = [
        ("clean", "unitPrice"),
        ("clash", "unitPrice"),
        ("clash", "Unit Price"),
        ("clash", "id"),
    ]
    rows = [
        (n, "db", "snowflake", "s", table, "VIEW", name, n, *[None] * 4)
        for n, (table, name) in enumerate(columns)
    ]
    catalogs.column_name_normalize(spark, give("catalog_columns", *rows), target)
    assert collect_sorted_tuples(target.table("column_renames")) == [
        ("db", "s", "clean", "unitPrice", "unit_price")
    ]
    assert collect_sorted_tuples(target.table("refused_tables")) == [
        ("db", "s", "clash")
    ]


def test_discovered_table_converts_to_table_spec(spark, target, give):
    columns = [
        ("updated_at", 3, "DateTime2", None, None, None),
        ("id", 1, "int", 10, 0, 1),
    ]
    columns.append(("total", 2, "money", 19, 4, None))
    rows = [
        (n, "db", "sqlserver", "dbo", "orders", "BASE TABLE", *column)
        for n, column in enumerate(columns)
    ]
    catalogs.history_table_discovery(spark, give("catalog_columns", *rows), target)
    (declaration,) = target.table("table_declarations").collect()
    expected_types = {
        "id": "INT",
        "total": "DECIMAL(19,4)",
        "updated_at": "NAIVE_DATETIME",
    }
    assert to_table_spec(declaration["destination"], declaration) == TableSpec(
        "dbo_orders", ("id", "updated_at"), expected_types
    )


def test_table_syncs_with_discovered_schema_across_runs(spark, target, give):
    columns = [
        ("ID", 1, "INTEGER", None, None, 1),
        ("CREATED_AT", 2, "DATE", None, None, None),
    ]
    rows = [
        (n, "DB", "snowflake", "S", "ITEMS", "BASE TABLE", *column)
        for n, column in enumerate(columns)
    ]
    catalog_df = read_table(spark, give("catalog_columns", *rows), "catalog_columns")
    for settings in ({}, {"tables": ["absent"]}):
        with pytest.raises(MissingSettingError):
            catalogs.sync_discovered_tables(catalog_df, {}.get, settings, target)
    assert target.table_names == []

    for items in (
        [("1", "2024-02-01"), (None, "2024-02-01"), ("9", "1990-01-01")],
        [("2", "2024-02-01")],
    ):
        source_tables = {
            "ITEMS": create_local_df(spark, items, "ID string, CREATED_AT string")
        }
        (spec,) = catalogs.sync_discovered_tables(
            catalog_df, source_tables.get, {"tables": ["items"]}, target
        )
    assert collect_sorted_tuples(target.rows(spec)) == [
        (1, FEBRUARY.date()),
        (2, FEBRUARY.date()),
    ]
    assert collect_sorted_tuples(
        target.table("quarantined_items").select("reason")
    ) == [("incomplete_key",)]
    assert target.state == {"items_cursor": "2024-02-01"}


def test_incremental_invoice_sync_reads_only_newer_files(spark, target, give):
    invoices.invoice_sync(
        spark, give("invoice_files", ("a.pdf", FEBRUARY, ["Invoice No 1"])), target
    )
    files = [
        ("late.pdf", JANUARY, ["Invoice No 2"]),
        ("b.pdf", MARCH, ["Invoice No 3"]),
        ("c.pdf", MARCH, None),
    ]
    invoices_df = invoices.invoice_sync(spark, give("invoice_files", *files), target)
    assert collect_sorted_tuples(invoices_df.select("invoice_id")) == [("1",), ("3",)]
    assert collect_sorted_tuples(
        target.table("skipped_files").select("file_key", "reason")
    ) == [("c.pdf", "unreadable")]


def test_line_ids_continue_from_previous_run(spark, target, give):
    web_pages.html_line_sync(spark, give("pages", (1, None, "a\nb")), target)
    lines_df = web_pages.html_line_sync(
        spark, give("pages", (1, None, "a\nb"), (2, None, "<p>c</p>")), target
    )
    assert collect_sorted_tuples(lines_df) == [(0, 1, "a"), (1, 1, "b"), (2, 2, "c")]


def test_profile_ids_continue_from_saved_cursor_in_all_tables(spark, target, give):
    give("sync_cursors", ("profiles", None, 40, None))
    for fetch_ids in ([7], [7, 8, 9]):
        profiles.profile_split_sync(
            spark, give("user_profiles", *((n, *[None] * 7) for n in fetch_ids)), target
        )
    for name in profiles.PROFILE_TABLES:
        assert collect_sorted_tuples(target.table(name).select("profile_id")) == [
            (41,),
            (42,),
            (43,),
        ]
