"""Test line deduplication against a brute-force reference."""

import random

from pyspark.sql.functions import col, when

from tableferry.llm import queries
from tableferry.llm.joins import with_group_minimum
from tableferry.llm.line_dedup import dedup_lines, remove_repeated_lines
from tests.llm import models
from tests.llm.support import documents, with_edge_case_rows
from tests.support import assert_same_rows, collect_sorted_tuples


def test_removes_duplicate_windows_and_keeps_first_occurrence(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\nb\nc\nd\ny\nb\nc"),
        (3, "p\nq\nr\np\nq\nr"),
        (4, "a\nb"),
        (5, "b\nc\nd"),
    ]
    deduped_df = dedup_lines(documents(spark, rows)).select("doc_id", "text")
    assert collect_sorted_tuples(deduped_df) == [
        (1, "a\nb\nc\nd"),
        (2, "x\ny\nb\nc"),
        (3, "p\nq\nr"),
        (4, "a\nb"),
        (5, ""),
    ]


def test_handles_overlapping_windows_edge_case_rows_and_long_text(spark):
    rng = random.Random(0)
    lines = ["a", "b", "a ", "", " ", "é\r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(3, 12))) for _ in range(80)]
    rows = with_edge_case_rows(
        [*texts, "\n".join(str(rng.randrange(40)) for _ in range(50_000)), "\n\n\n\n"]
    )
    assert_same_rows(dedup_lines(documents(spark, rows)), models.line_dedup(rows))


def test_removes_lines_per_text_when_doc_ids_are_duplicated(spark):
    rows = [
        (1, "a\nb\nc"),
        (2, "a\nb\nc\nx\ny"),
        (2, "p\nq\nr\na\nb\nc"),
        (2, None),
        (3, "p\nq\nr\nz"),
    ]
    deduped_df = remove_repeated_lines(documents(spark, rows)).select("doc_id", "text")
    assert collect_sorted_tuples(deduped_df) == [
        (1, "a\nb\nc"),
        (2, None),
        (2, "p\nq\nr"),
        (2, "x\ny"),
        (3, "z"),
    ]
    rows += [(4, f"{i}\nk\nl\nm") for i in range(5)]
    assert_same_rows(dedup_lines(documents(spark, rows)), models.line_dedup(rows))


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_hot_key_salting_does_not_drop_or_duplicate_rows(spark):
    skewed_df = spark.range(300).withColumn(
        "key", when(col("id") % 3 == 1, -1).otherwise(col("id"))
    )
    result_df = with_group_minimum(
        skewed_df, ["key"], col("id"), "first", rows_per_salt=7
    )
    assert collect_sorted_tuples(result_df.select("id", "first")) == [
        (row_id, 1) for row_id in range(1, 300, 3)
    ]


def test_query_matches_reference(spark, sample_dir, sample_docs):
    expected = list(models.line_dedup(sample_docs))
    for row in expected:
        row["n_spans"] = len(row.pop("spans"))
    assert any(row["n_removed"] for row in expected)
    assert_same_rows(queries.line_dedup(spark, sample_dir), expected)
