"""Validate every job against an independent reference on the sample and edge-case ("odd") datasets."""

import importlib
import inspect
import math
import pkgutil
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from tableferry import Destination, plans
from tests import models
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_rows,
    to_row_multiset,
    run_sql,
)

JOBS = plans.find_jobs()
WRITING_JOBS = {
    name for name, job in JOBS.items() if "target" in inspect.signature(job).parameters
}
# A completed scroll clears its token, so the next run is expected to read the pages before the earlier resume point.
FULL_REFRESH_JOBS = {"scroll_token_user_sync"}
EXPECTED_SQL = {
    name.removesuffix("_SQL").lower(): sql
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    for name, sql in vars(importlib.import_module(module.name)).items()
    if name.endswith("_SQL")
}
MODELLED_JOBS = sorted(name for name in JOBS if hasattr(models, name))
# Tables and columns that describe only the latest run.
PER_RUN_TABLES = {"operation_counts", "failed_chains"}
PER_RUN_COLUMNS = ("advanced", "newly_deleted")

parametrize_datasets = pytest.mark.parametrize("data", ["sample", "odd"])


@pytest.fixture(scope="module")
def data_dirs(sample_dir, odd_dir):
    return {"sample": sample_dir, "odd": odd_dir}


@pytest.fixture(scope="module")
def runs(request, spark, data_dirs):
    """Yield futures for the job runs the selected tests need. Jobs run concurrently to improve Spark utilization."""
    pool = ThreadPoolExecutor(4)
    futures = {}
    targets = {}

    def run_job(name, dataset):
        if name not in WRITING_JOBS:
            return JOBS[name](spark, data_dirs[dataset])
        targets[name, dataset] = Destination(spark)
        return JOBS[name](spark, data_dirs[dataset], targets[name, dataset])

    def rerun_job(name, _):
        futures[name, "sample"].result()
        target = targets[name, "sample"]
        before = snapshot_tables(target)
        JOBS[name](spark, data_dirs["sample"], target)
        return before, snapshot_tables(target)

    selected_tests = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    for name, dataset in (
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected_tests
    ):
        for step in ("sample", "again") if dataset == "again" else (dataset,):
            if (name, step) not in futures:
                futures[name, step] = pool.submit(
                    rerun_job if step == "again" else run_job, name, step
                )
    yield futures
    pool.shutdown(cancel_futures=True)


def snapshot_tables(target):
    table_names = set(target.table_names) - PER_RUN_TABLES
    return {
        name: to_row_multiset(collect_dicts(target.table(name).drop(*PER_RUN_COLUMNS)))
        for name in table_names
    }


def test_every_job_has_result_check():
    property_tested_jobs = {
        "keyless_note_sync",
        "replica_lag_quantiles",
        "feed_field_cardinality",
    }
    assert set(JOBS) == {*EXPECTED_SQL, *MODELLED_JOBS, *property_tested_jobs}


@parametrize_datasets
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_reference_sql(runs, data_dirs, name, data):
    assert_same_rows(
        runs[name, data].result(), run_sql(EXPECTED_SQL[name], data_dirs[data])
    )


@pytest.mark.parametrize("data", ["odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_returns_rows_for_edge_case_dataset(runs, name, data):
    assert not runs[name, data].result().isEmpty()


@parametrize_datasets
@pytest.mark.parametrize("name", MODELLED_JOBS)
def test_job_matches_reference_model(runs, data_dirs, name, data):
    assert_same_rows(runs[name, data].result(), getattr(models, name)(data_dirs[data]))


@parametrize_datasets
@pytest.mark.parametrize("name", ["keyless_note_sync"])
def test_notes_are_deduplicated_with_unique_row_ids(runs, data_dirs, name, data):
    dedup_columns = ("message", "author", "level")
    delivery_counts = Counter(
        tuple(map(note.get, dedup_columns))
        for _, note in models.read_feed_objects(data_dirs[data], "notes")
    )
    notes = collect_dicts(runs[name, data].result())
    assert {
        tuple(map(note.get, dedup_columns)): note["deliveries"] for note in notes
    } == delivery_counts
    assert (
        len({note["_row_id"] for note in notes} - {None})
        == len(notes)
        == len(delivery_counts)
    )


@parametrize_datasets
@pytest.mark.parametrize("name", ["replica_lag_quantiles"])
def test_lag_quantiles_are_within_rank_tolerance(runs, data_dirs, name, data):
    lags_by_month = defaultdict(dict)
    for row in read_rows(data_dirs[data], "customer_versions"):
        if updated_at := row["updated_at"]:
            lag = (row["visible_at"] - updated_at) // timedelta(seconds=1)
            lags_by_month[updated_at.date().replace(day=1)][row["version_id"]] = lag
    monthly_stats = collect_dicts(runs[name, data].result())
    assert sorted(stats["month_start"] for stats in monthly_stats) == sorted(
        lags_by_month
    )
    for stats in monthly_stats:
        sorted_lags = sorted(lags_by_month[stats["month_start"]].values())
        expected = (
            len(sorted_lags),
            sum(lag > 7200 for lag in sorted_lags),
            sorted_lags[-1],
        )
        assert (stats["versions"], stats["beyond_buffer"], stats["max_lag"]) == expected
        for percentile in (50, 90, 99):
            rank = percentile / 100 * len(sorted_lags)
            assert (
                stats[f"lag_p{percentile}"]
                in sorted_lags[max(math.ceil(rank) - 2, 0) : math.floor(rank) + 1]
            )


@parametrize_datasets
@pytest.mark.parametrize("name", ["feed_field_cardinality"])
def test_approx_distinct_counts_are_within_tolerance(runs, data_dirs, name, data):
    values_by_field = defaultdict(list)
    for row, record in models.read_feed_objects(data_dirs[data]):
        for column_name, value in record.items():
            if type(value) in (str, int):
                values_by_field[row["table_name"], column_name].append(str(value))
    field_stats = {
        (row["table_name"], row["column_name"]): row
        for row in collect_dicts(runs[name, data].result())
    }
    assert field_stats.keys() == values_by_field.keys()
    for field, values in values_by_field.items():
        assert field_stats[field]["filled_records"] == len(values)
        assert field_stats[field]["approx_distinct"] == pytest.approx(
            len(set(values)), rel=0.03
        )


@pytest.mark.parametrize("data", ["again"])
@pytest.mark.parametrize("name", sorted(WRITING_JOBS - FULL_REFRESH_JOBS))
def test_job_is_idempotent(runs, name, data):
    before, after = runs[name, data].result()
    assert after == before
