"""Tests for large or skewed data: group splitting, long page chains, predicate pushdown and physical plans."""

from collections import Counter
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, explode, expr, lit, spark_partition_id

from tableferry.execution import broadcast_if_small, create_local_df, stage
from tableferry.operators import incremental
from tableferry.operators.chains import walk_chains
from tableferry.operators.changes import apply_changes
from tableferry.operators.extract import extract_changes, row_wise
from tableferry.operators.lookups import join_lookup
from tableferry.operators.merge import upsert_if_newer
from tableferry.operators.numbering import assign_ids
from tableferry.operators.snapshots import filter_changed_key_versions
from tableferry.plans import api_audits, csv_loads, customers, feed_schemas, invoices
from tableferry.plans.products import PRODUCTS
from tableferry.sources.csv_files import parse_csv_files
from tableferry.sources.tables import read_table
from tests.support import get_physical_plan, collect_sorted_tuples, utc_datetime


@pytest.mark.usefixtures("many_tasks")
def test_ids_have_no_gaps_across_partitions(spark):
    df = spark.range(1000, numPartitions=5).select(
        (col("id") > 900).alias("tied"), (-col("id")).alias("rest")
    )
    numbered_rows = collect_sorted_tuples(
        assign_ids(df, ["tied", "rest"], "number", first=41)
    )
    assert [number for *_, number in numbered_rows] == list(range(41, 1041))
    assert assign_ids(df.where("false"), ["rest"], "number").count() == 0


@pytest.mark.parametrize(
    "max_links_in_row", [0, 10, 1000], ids=["joins", "mixed", "rows"]
)
def test_chain_traversal_strategies_match_reference_implementation(
    spark, max_links_in_row
):
    successors = {
        "long": {str(n): str(n + 1) for n in range(100)},
        "power of two": {str(n): str(n + 1) for n in range(15)},
        "lasso": {str(n): str(n + 1) for n in range(40)} | {"40": "17"},
        "to itself": {"0": "0"},
        "stray": {"0": "1", "1": None, "5": "1", "8": "9"},
        "no links": {},
    }
    starts = [
        (scope, f"from {token}", token) for scope in successors for token in ("0", "5")
    ]
    expected = []
    for scope, label, token in starts:
        path = []
        while token is not None and token not in path:
            path.append(token)
            token = successors[scope].get(token)
        expected += [
            (scope, label, position, token) for position, token in enumerate(path)
        ]

    links = [
        (scope, *link) for scope, links in successors.items() for link in links.items()
    ]
    visited_df = walk_chains(
        create_local_df(spark, starts, "scope string, label string, page_token string"),
        create_local_df(
            spark, links, "scope string, page_token string, next_token string"
        ),
        ["scope"],
        max_links_in_row,
    )
    assert collect_sorted_tuples(
        visited_df.select("scope", "label", "position", "page_token")
    ) == sorted(expected)


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("split_shards", [True, False])
def test_splitting_skewed_shard_preserves_row_numbering(spark, split_shards):
    def filter_and_duplicate_rows(_shard, batches):
        for batch in batches:
            numbers = [n for n in batch["id"].to_pylist() for _ in range(2) if n % 10]
            partition_ids = [TaskContext.get().partitionId()] * len(numbers)
            yield pa.record_batch(
                [numbers, partition_ids],
                pa.schema({"n": pa.int64(), "task": pa.int64()}),
            )

    df = spark.range(900).withColumn(
        "shard", expr("CASE WHEN id < 600 THEN 'hot' ELSE string(id % 30) END")
    )
    extract_fn = (
        row_wise(filter_and_duplicate_rows)
        if split_shards
        else filter_and_duplicate_rows
    )
    output_rows = collect_sorted_tuples(
        extract_changes(df, "shard", ["id"], extract_fn, "n long, task long")
    )

    hot_shard_rows = [
        (index, n) for shard, index, n, _ in output_rows if shard == "hot"
    ]
    assert hot_shard_rows == list(
        enumerate(n for n in range(600) for _ in range(2) if n % 10)
    )
    assert [index for shard, index, _, _ in output_rows if shard != "hot"] == list(
        range(20)
    ) * 27
    assert (
        len(
            {
                partition_id
                for shard, _, _, partition_id in output_rows
                if shard == "hot"
            }
        )
        > 1
    ) == split_shards


@pytest.mark.usefixtures("many_tasks")
def test_large_csv_is_split_across_partitions_preserving_rows_and_order(spark):
    content = "\N{BYTE ORDER MARK}id,note\n" + "".join(
        f'{n},"a\n""{n}"""\r\n\n' for n in range(1, 5001)
    )
    files_df = create_local_df(
        spark, [("big.csv", content.encode())], "object_key string, content binary"
    )
    parsed_df = parse_csv_files(files_df, "id").rows
    parsed_rows = collect_sorted_tuples(
        parsed_df.select("row_no", "fields.id", "fields.note", spark_partition_id())
    )
    assert [row[:3] for row in parsed_rows] == [
        (n, str(n), f'a\n"{n}"') for n in range(1, 5001)
    ]
    assert len({partition_id for *_, partition_id in parsed_rows}) > 1


@pytest.mark.parametrize("partitions", [1, 4, 16])
def test_stateful_extractor_runs_once_per_shard(spark, partitions):
    def count_rows(_shard, batches):
        yield pa.record_batch({"n": [sum(map(len, batches))]})

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(300).withColumn("shard", col("id") % 3)
    assert collect_sorted_tuples(
        extract_changes(df, "shard", ["id"], count_rows, "n long")
    ) == [(n, 0, 100) for n in range(3)]


@pytest.mark.usefixtures("many_tasks")
def test_small_upsert_does_not_shuffle_unmatched_target_rows(spark):
    target_df = stage(spark.range(1000).withColumn("version", lit(5)))
    batch_df = create_local_df(
        spark, [(1, 4), (2, 6), (-1, 1)], "id bigint, version int"
    )
    merged_df = upsert_if_newer(target_df, batch_df, ["id"], ["version"])
    matched_plan, unmatched_plan = get_physical_plan(merged_df).split("LeftAnti")
    assert "hashpartitioning" not in unmatched_plan and matched_plan.rindex(
        "hashpartitioning"
    ) < matched_plan.index("LeftSemi")
    assert collect_sorted_tuples(merged_df)[:5] == [
        (-1, 1),
        (0, 5),
        (1, 5),
        (2, 6),
        (3, 5),
    ]


def test_long_page_chain_is_traversed_in_one_pass(spark):
    links_df = spark.range(60_000).selectExpr(
        "'one' AS scope", "string(id) AS page_token", "string(id + 1) AS next_token"
    )
    visited_df = walk_chains(
        create_local_df(spark, [("one", "0")], "scope string, page_token string"),
        links_df,
        ["scope"],
    )
    assert collect_sorted_tuples(visited_df.select("position", "page_token")) == [
        (n, str(n)) for n in range(60_001)
    ]
    assert not visited_df.inputFiles()


def test_time_slices_cover_range_without_gaps_or_overlap(spark):
    start = utc_datetime(2024, 1, 1)
    end = utc_datetime(2024, 1, 8)
    step = timedelta(days=3)
    forward_slices = incremental.build_time_slices(start, end, step)
    assert [
        (time_slice.start.day, time_slice.end.day) for time_slice in forward_slices
    ] == [(1, 4), (4, 7), (7, 8)]
    backfill_slices = incremental.build_backfill_slices(end, start, step)
    assert [
        (time_slice.start.day, time_slice.end.day) for time_slice in backfill_slices
    ] == [(5, 8), (2, 5), (1, 2)]
    timestamps_df = create_local_df(
        spark,
        [
            (start,),
            (utc_datetime(2024, 1, 4),),
            (utc_datetime(2024, 1, 4, 0, 0, 0, 1),),
        ],
        "at timestamp",
    )
    assert collect_sorted_tuples(
        timestamps_df.select(incremental.time_slice_number("at", start, step))
    ) == [(0,), (1,), (2,)]


@pytest.mark.usefixtures("many_tasks")
def test_broadcasts_only_when_measured_size_is_within_limit(spark):
    df = spark.range(100)
    assert "BroadcastHashJoin" in get_physical_plan(
        spark.range(500).join(broadcast_if_small(df), "id")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        spark.range(500).join(broadcast_if_small(df, limit_bytes=50), "id")
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join_and_distributes_skewed_keys(spark, how):
    join_key = expr(
        "CASE WHEN id < 300 THEN 0 WHEN id < 600 THEN 1 WHEN id < 900 THEN NULL ELSE id END"
    )
    skewed_df = spark.range(1000).withColumn("key", join_key)
    lookup_df = spark.range(0, 1000, 2).select(
        col("id").alias("key"), explode(lit(["a", "b"])).alias("value")
    )
    joined_df = join_lookup(
        skewed_df, lookup_df, "key", how, broadcast_bytes=0, rows_per_salt=10
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", how)
    )
    rows_per_partition = Counter(
        partition_id
        for (partition_id,) in collect_sorted_tuples(
            joined_df.select(spark_partition_id())
        )
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


def test_keyset_cursor_filter_is_pushed_down(spark, sample_dir):
    cursor = incremental.TimeCursor("updated_at", ("customer_id",))
    cursor_filter = cursor.unread(
        {"updated_at": "2024-07-01T00:00:00Z", "customer_id": 7}
    )
    plan = get_physical_plan(
        read_table(spark, sample_dir, "customer_versions").where(cursor_filter)
    )
    assert "PushedFilters: [Or(GreaterThan(updated_at," in plan


def test_replication_pushes_down_cursor_filter_and_shuffles_only_changed_customers(
    spark, sample_dir
):
    cursor_filter = incremental.TimeCursor("updated_at").unread(
        {"updated_at": "2024-07-01T00:00:00Z"}
    )
    plan_above_join, plan_below_join = get_physical_plan(
        customers.read_replica_as_of(
            spark, sample_dir, utc_datetime(2024, 10, 1), cursor_filter
        )
    ).split("LeftSemi")
    assert (
        "hashpartitioning" in plan_above_join
        and "hashpartitioning" not in plan_below_join
    )
    assert "GreaterThan(updated_at," in plan_below_join


def test_changed_keys_retain_full_history_with_or_without_broadcast(spark):
    versions_df = create_local_df(
        spark, [(1, 1), (1, 9), (1, 9), (2, 1), (None, 1), (None, 9)], "id int, at int"
    )
    is_new = col("at") > 5
    expected = collect_sorted_tuples(versions_df.where("id IS DISTINCT FROM 2"))
    assert (
        collect_sorted_tuples(filter_changed_key_versions(versions_df, ["id"], is_new))
        == expected
    )
    assert (
        collect_sorted_tuples(
            filter_changed_key_versions(versions_df, ["id"], is_new, broadcast_bytes=0)
        )
        == expected
    )


def test_changes_are_partially_aggregated_before_a_single_shuffle(spark, sample_dir):
    products_df, changes_df = (
        read_table(spark, sample_dir, name) for name in ("products", "product_changes")
    )
    plan = get_physical_plan(
        apply_changes(products_df, changes_df, PRODUCTS, utc_datetime(2025, 1, 1))
    )
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_max" in plan
    assert "Window" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize(
    "job",
    [
        api_audits.envelope_records,
        invoices.invoice_dates,
        invoices.invoice_labelled_totals,
    ],
)
def test_parsing_avoids_python_udfs_and_shuffles(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    assert "Python" not in plan and "Exchange" not in plan


def test_csv_parsing_avoids_python_udfs_scans_once_and_shuffles_only_blocks(
    spark, sample_dir
):
    plan = get_physical_plan(csv_loads.csv_json_cells(spark, sample_dir))
    (shuffle,) = (line for line in plan.splitlines() if "Exchange" in line)
    assert (
        "Python" not in plan and "block_no" in shuffle and plan.count("FileScan") == 1
    )


def test_filters_do_not_reparse_json(spark, sample_dir):
    assert (
        get_physical_plan(
            feed_schemas.schema_widening_history(spark, sample_dir)
        ).count("parseJson")
        == 1
    )
