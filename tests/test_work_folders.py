"""Tests that a work folder deletes its own staged data on exit and leaves all other data intact."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tableferry import Destination
from tableferry.execution import SplitRows, WorkFolder, run_concurrently, stage
from tableferry.streaming.runner import sync_stream
from tests.support import collect_sorted_tuples


def is_stored(rows):
    return all(Path(urlparse(file).path).exists() for file in rows.inputFiles())


def test_work_folder_cleans_up_only_its_own_staged_data(spark):
    df = spark.range(3)
    previously_staged_df = stage(df)
    other_folder = WorkFolder(spark)
    with WorkFolder(spark), ThreadPoolExecutor(1) as unrelated_pool:
        (future,) = run_concurrently(spark, [lambda: stage(df)])
        scoped_dfs = [
            stage(df),
            future.result(),
            SplitRows(df, "id").rows,
            WorkFolder(spark).stage(df),
        ]
        target = Destination(spark)
        target.replace("numbers", scoped_dfs[0])
        target.commit()
        external_dfs = [
            previously_staged_df,
            other_folder.stage(scoped_dfs[0]),
            unrelated_pool.submit(stage, df).result(),
            target.table("numbers"),
        ]
        assert all(map(is_stored, scoped_dfs))
    assert not any(map(is_stored, scoped_dfs))
    assert [collect_sorted_tuples(external_df) for external_df in external_dfs] == [
        [(0,), (1,), (2,)]
    ] * 4


def test_inner_work_folder_is_cleaned_up_on_error_and_outer_stays_active(spark):
    with WorkFolder(spark):
        before_df = stage(spark.range(1))
        with pytest.raises(KeyError), WorkFolder(spark):
            inner_df = stage(before_df)
            raise KeyError
        after_df = stage(before_df)
        assert list(map(is_stored, (before_df, inner_df, after_df))) == [
            True,
            False,
            True,
        ]
    assert (
        not is_stored(after_df)
        and "/work-" not in stage(spark.range(1)).inputFiles()[0]
    )


def test_stream_cleans_up_staged_data_after_each_micro_batch(spark, target, tmp_path):
    input_dir = str(tmp_path / "inbox")
    staged_dfs = []

    def load_batch(batch_df, destination):
        assert not any(map(is_stored, staged_dfs))
        staged_dfs.append(stage(batch_df))
        destination.append("numbers", staged_dfs[-1])

    spark.range(4, numPartitions=2).write.parquet(input_dir)
    sync_stream(
        spark.readStream.schema("id bigint")
        .option("maxFilesPerTrigger", 1)
        .parquet(input_dir),
        target,
        load_batch,
    )
    assert list(map(is_stored, staged_dfs)) == [False, False]
    assert collect_sorted_tuples(target.table("numbers")) == [(0,), (1,), (2,), (3,)]
