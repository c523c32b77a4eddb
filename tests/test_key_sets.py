"""Tests for splitting a table by a batch's keys using a broadcast join, a Bloom filter or a shuffle join."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tableferry import TableSpec
from tableferry.execution import create_local_df, stage
from tableferry.operators import key_sets
from tableferry.operators.key_sets import KeySet
from tableferry.operators.merge import upsert_if_newer
from tests.support import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def large_batches(monkeypatch):
    """Set the broadcast threshold to zero so that batch keys are never broadcast."""
    monkeypatch.setattr(key_sets, "BROADCAST_LIMIT_BYTES", 0)


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total number of shuffle records written by its plan."""

    def sum_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.toArrow()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.mark.parametrize(
    "sizes",
    [
        {},
        *(
            {"broadcast_bytes": 0, "filter_bytes": size}
            for size in (key_sets.MAX_FILTER_BYTES, 192, 0)
        ),
    ],
    ids=["broadcast", "filter", "crowded filter", "no filter"],
)
def test_all_strategies_match_semi_and_anti_joins(spark, sizes):
    columns = {
        "name": when(col("id") % 7 > 0, F.hex("id")),
        "block": lit(1),
        "found": lit(2),
    }
    df = spark.range(2000).withColumns(columns)
    join_keys = ["name", "id"]
    batch_df = spark.range(-100, 1500, 8).withColumns(columns)
    key_set = KeySet(batch_df.union(batch_df), join_keys, **sizes)
    expected_matched, expected_unmatched = (
        collect_sorted_tuples(df.join(batch_df, join_keys, how).select(df.columns))
        for how in ("semi", "anti")
    )
    assert (
        collect_sorted_tuples(key_set.matching(df)),
        collect_sorted_tuples(key_set.others(df)),
    ) == (expected_matched, expected_unmatched)
    assert collect_sorted_tuples(
        key_set.candidates(df).union(key_set.ruled_out(df))
    ) == collect_sorted_tuples(df)


def test_equal_keys_with_different_binary_representations_match(spark):
    assert (
        KeySet(spark.range(9), ["id"], 0)
        .matching(spark.range(5).select(col("id").cast("int")))
        .count()
        == 5
    )
    batch_df, df = (
        create_local_df(spark, [(zero,), (float("nan"),)], "id double")
        for zero in (0.0, -0.0)
    )
    assert KeySet(batch_df, ["id"], 0).matching(df).count() == 2


@pytest.mark.usefixtures("large_batches")
def test_large_batch_shuffles_only_candidate_target_rows(spark):
    target_df = stage(spark.range(200_000).withColumn("version", lit(5)))
    batch_df = spark.range(0, 200_000, 40).withColumn(
        "version", (col("id") % 80).cast("int")
    )
    merged_df = upsert_if_newer(target_df, batch_df, ["id"], ["version"])
    assert 10_000 <= count_shuffled_rows(merged_df) < 10_500
    assert collect_sorted_tuples(merged_df.groupBy("version").count()) == [
        (5, 197_500),
        (40, 2500),
    ]
    assert (
        10_000
        <= count_shuffled_rows(KeySet(batch_df, ["id"]).others(target_df))
        < 10_500
    )


@pytest.mark.usefixtures("large_batches")
def test_destination_upserts_large_batch_with_bloom_filter(spark, target):
    spec = TableSpec("items", ("id",))
    for run_no, batch_df in enumerate(
        [spark.range(5000), spark.range(4000, 6000), spark.range(6000, 6500)]
    ):
        target.upsert(spec, batch_df.withColumn("run", lit(run_no)))
        target.commit()
    assert collect_sorted_tuples(target.table("items").groupBy("run").count()) == [
        (0, 4000),
        (1, 2000),
        (2, 500),
    ]
    assert len(target.folders("items")) == 3
