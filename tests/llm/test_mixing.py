"""Test source mixing on synthetic texts against exact budget allocation and exponential tilts solved by bisection."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import create_map, length

from tableferry.execution import create_local_df
from tableferry.llm import queries
from tableferry.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import collect_dicts, read_rows, collect_sorted_tuples


def make_corpus_df(spark, rows, num_partitions=3):
    df = create_local_df(spark, rows, "doc_id bigint, source string, text string")
    return with_clashing_columns(df.repartition(num_partitions))


def make_weights_df(spark, weights):
    return create_local_df(spark, weights.items(), "source string, weight double")


def exact_targets(sizes, weights, budget, max_copies):
    targets, active_sources, remaining_budget = (
        dict.fromkeys(sizes, 0),
        set(sizes) & set(weights),
        budget * sum(sizes.values()),
    )
    while active_sources:
        budget_per_weight = Fraction(remaining_budget) / sum(
            weights[source] for source in active_sources
        )
        targets |= {
            source: min(budget_per_weight * weights[source], max_copies * sizes[source])
            for source in active_sources
        }
        capped = {
            source
            for source in active_sources
            if targets[source] < budget_per_weight * weights[source]
        }
        active_sources, remaining_budget = (
            capped and active_sources - capped,
            remaining_budget - sum(targets[source] for source in capped),
        )
    return targets


def bisected_rates(sizes, target, max_copies):
    low, high = -50.0, 50.0
    for _ in range(100):
        tilt = (low + high) / 2
        rates = [
            math.exp(min(tilt * size, math.log(max_copies))) if size else 0
            for size in sizes
        ]
        low, high = (tilt, high) if math.sumprod(rates, sizes) < target else (low, tilt)
    return rates


def assert_valid_plan(plan, weights, budget=1, max_copies=3):
    rows_by_source = defaultdict(list)
    for row in plan:
        assert row["size"] == len((row["text"] or "").encode().split())
        assert (
            row["copies"] in (math.floor(row["rate"]), math.ceil(row["rate"]))
            and row["copies"] <= max_copies
        )
        assert row["taken"] == row["copies"] * row["size"]
        rows_by_source[row["source"]].append(row)
    totals = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    targets = exact_targets(totals, weights, Fraction(budget), max_copies)
    abs_errors = {}
    for source, rows in rows_by_source.items():
        sizes, target = [row["size"] for row in rows], float(targets[source])
        assert all(
            row["source_size"] == totals[source]
            and row["target"] == pytest.approx(target)
            for row in rows
        )
        rates = bisected_rates(sizes, target, max_copies)
        assert (
            sum(
                abs(row["rate"] - rate) * row["size"]
                for row, rate in zip(rows, rates, strict=True)
            )
            <= 0.51
        )
        abs_errors[source] = abs(sum(row["taken"] for row in rows) - target)
        assert abs_errors[source] <= max(sizes) / 2
    return abs_errors


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(0)
    sources = (
        ["hot"] * 200
        + ["Zebra", "apple", "\uffff", "\U0001f33f", None] * 25
        + ["tiny"] * 2
    )
    rows = [(source, "w " * int(rng.lognormvariate(3.5, 1.2))) for source in sources]
    rows += [("hot", "the same text")] * 150 + [
        ("apple", "long " * 30_000),
        ("silent", None),
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate([*rows, *(("", text) for text in EDGE_CASE_TEXTS)])
    ]
    return [*rows, rows[0], rows[0], (None, "hot", "no id"), (None, None, None)]


def test_rates_minimize_relative_entropy_regardless_of_partitioning(spark, odd_rows):
    docs_df = make_corpus_df(spark, odd_rows)
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    expected_weights = dict(
        zip([*sorted({row[1] for row in odd_rows} - {None}), None], cycle((5, 2, 1)))
    )
    assert dict(collect_sorted_tuples(weights_df)) == expected_weights
    plan_df = plan_mix(docs_df, weights_df, keep=docs_df.columns)
    assert Counter(
        collect_sorted_tuples(plan_df.select("doc_id", "source", "text"))
    ) == Counter(odd_rows)
    assert assert_valid_plan(collect_dicts(plan_df), expected_weights)["hot"] <= 2
    assert collect_sorted_tuples(
        plan_mix(
            make_corpus_df(spark, odd_rows[::-1], 7), weights_df, keep=docs_df.columns
        )
    ) == collect_sorted_tuples(plan_df)


@pytest.mark.parametrize(("budget", "max_copies"), [(0.01, 1), (0.5, 2), (9, 3)])
def test_handles_custom_budgets_and_unweighted_sources(
    spark, odd_rows, budget, max_copies
):
    docs_df = make_corpus_df(spark, odd_rows)
    weights = {"hot": 7, "Zebra": 1, None: 2, "absent": 100}
    plan_df = plan_mix(
        docs_df,
        make_weights_df(spark, weights),
        budget=budget,
        max_copies=max_copies,
        keep=["source", "text"],
    )
    assert_valid_plan(collect_dicts(plan_df), weights, budget, max_copies)


def test_mix_replicates_full_rows_and_accepts_custom_size_expression(spark):
    docs_df = make_corpus_df(
        spark, [(n, "rare" if n < 10 else "common", "12345") for n in range(40)]
    )
    tagged_df = docs_df.withColumn("tags", create_map("doc_id", "source"))
    mixed_df = mix_documents(
        tagged_df, make_weights_df(spark, {"rare": 1, "common": 1}), size=length("text")
    )
    assert mixed_df.dtypes == tagged_df.dtypes and set(
        collect_sorted_tuples(mixed_df.drop("tags"))
    ) <= set(collect_sorted_tuples(docs_df))
    copy_counts = Counter(
        collect_sorted_tuples(
            mixed_df.groupBy("source", "doc_id").count().drop("doc_id")
        )
    )
    assert copy_counts == {("rare", 2): 10, ("common", 1): 20}


def test_handles_empty_input(spark):
    docs_df = make_corpus_df(spark, [])
    assert plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,))).isEmpty()


def test_query_returns_valid_plan_for_all_documents(spark, sample_dir):
    docs_by_id = {row["doc_id"]: row for row in read_rows(sample_dir, "documents")}
    plan = [
        docs_by_id[row["doc_id"]] | row
        for row in collect_dicts(queries.source_mix(spark, sample_dir))
    ]
    assert sorted(row["doc_id"] for row in plan) == sorted(docs_by_id)
    assert_valid_plan(
        plan,
        dict(
            zip(sorted({row["source"] for row in plan}), cycle(queries.SOURCE_WEIGHTS))
        ),
    )
