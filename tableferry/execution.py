"""Spark execution helpers for materializing intermediate results, broadcasting and running concurrent jobs.

Intermediate results are written to the shared `spark.checkpoint.dir` directory, so they survive executor loss.
"""

import copy
import re
import tempfile
import uuid
import zlib
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any, Self, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    crc32,
    explode,
    octet_length,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.errors import MissingSettingError
from tableferry.filesystem import Folder

Result = TypeVar("Result")

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
MAX_CONCURRENT_JOBS = 8

# A stored table is considered small without a scan if its file size times this ratio is within the limit.
_MAX_DECOMPRESSION_RATIO = 64
# Caps the files written per task, and is the most directories Spark lists without launching a listing job.
_SPLIT_FOLDERS = 32
# The thread-local Spark property that holds the path of the active `WorkFolder`.
_WORK_FOLDER_PROPERTY = "tableferry.workFolder"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise MissingSettingError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tableferry-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` so that they are computed once and every later action sees the same data."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet, for downstream steps that prune columns or join the rows.

    This gives Spark accurate size statistics. A checkpoint keeps the estimate, which each self-join in a loop squares.
    """
    return _write_and_reload(rows, _new_intermediate_path(rows.sparkSession, "stage"))


class WorkFolder(Folder):
    """A temporary folder for intermediate results, deleted when its `with` block exits.

    Inside `with WorkFolder(spark):`, `stage` and `SplitRows` write here from the current thread and from threads of
    `run_concurrently`. Other threads and destinations are unaffected. DataFrames derived from these results cannot be
    read after the block, so write them to a destination, or `stage` them in another work folder, before it exits.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, _new_intermediate_path(spark, "work"))
        self._context = spark.sparkContext
        self._outer: str | None = None

    def __enter__(self) -> Self:
        self._outer = self._context.getLocalProperty(_WORK_FOLDER_PROPERTY)
        self._context.setLocalProperty(_WORK_FOLDER_PROPERTY, self.path)
        return self

    def __exit__(self, *_: object) -> None:
        self._context.setLocalProperty(_WORK_FOLDER_PROPERTY, self._outer)
        self._client.delete(self._hadoop_path(self.path), True)

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage rows in this folder, whether or not its `with` block has been entered."""
        return _write_and_reload(rows, self / f"stage-{uuid.uuid4().hex}")


def with_computed(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Spark inlines a regular column's expression into every filter on it, which would re-parse a document
    for each validation rule. The output of a generator such as `explode` is never inlined.
    """
    return rows.withColumn(name, explode(array(value)))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan and starts no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def measure_json_bytes(rows: DataFrame) -> int:
    """Return the JSON size of `rows` in bytes. Unlike the planner's estimate, this accounts for filters and nesting."""
    return rows.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def get_file_size_bytes(rows: DataFrame) -> int | None:
    """Return the total file size of a stored table, or None if `rows` is not a plain table scan."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    return (
        plan.relation().sizeInBytes() if plan.nodeName() == "LogicalRelation" else None
    )


def is_small_by_file_size(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> bool:
    """Return whether `rows` is a stored table whose file size alone shows that it fits in `limit_bytes`."""
    size = get_file_size_bytes(rows)
    return size is not None and size * _MAX_DECOMPRESSION_RATIO <= limit_bytes


def fits_size_limit(rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether `rows` fits in `limit_bytes`, scanning the data unless its file size is conclusive."""
    size = get_file_size_bytes(rows)
    if size is None or limit_bytes / _MAX_DECOMPRESSION_RATIO < size <= limit_bytes:
        size = measure_json_bytes(rows)
    return size <= limit_bytes


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if `rows` fits in `limit_bytes`; larger inputs use a shuffle join."""
    return broadcast(rows) if fits_size_limit(rows, limit_bytes) else rows


def safe_folder_name(value: Column) -> Column:
    """Return the value if it is a valid folder name on every file system, otherwise its hash."""
    text = value.cast("string")
    return when(text.rlike(r"\A[a-z0-9][a-z0-9_-]{0,59}\z"), text).otherwise(
        sha2(text, 256)
    )


class SplitRows:
    """Rows written once, hash-partitioned and sorted by a column, so that reads by value skip most of the data."""

    def __init__(self, rows: DataFrame, column: str):
        spark = rows.sparkSession
        path = _new_intermediate_path(spark, "split")
        bucketed_df = rows.withColumn(
            "_folder", crc32(col(column).cast("string").cast("binary")) % _SPLIT_FOLDERS
        )
        bucketed_df.sortWithinPartitions("_folder", column).write.partitionBy(
            "_folder"
        ).parquet(path)
        self._column = column
        self._filed = spark.read.schema(bucketed_df.schema).parquet(path)

    @property
    def rows(self) -> DataFrame:
        """All rows."""
        return self._filed.drop("_folder")

    def where(self, condition: Column) -> "SplitRows":
        """Return a filtered view backed by the same files."""
        filtered = copy.copy(self)
        filtered._filed = self._filed.where(condition)
        return filtered

    def values(self) -> list[str | int]:
        """Return the sorted distinct values of the split column."""
        return sorted(
            value for (value,) in self._filed.select(self._column).distinct().collect()
        )

    def part(self, *values: str | int) -> DataFrame:
        """Return the rows whose split column matches one of `values`."""
        buckets = {zlib.crc32(str(value).encode()) % _SPLIT_FOLDERS for value in values}
        return self._filed.where(
            col("_folder").isin(buckets) & col(self._column).isin(*values)
        ).drop("_folder")


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Future[Result]]:
    """Run independent Spark actions concurrently and wait for all of them, even if some fail."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]


def _new_intermediate_path(spark: SparkSession, prefix: str) -> str:
    work_folder = spark.sparkContext.getLocalProperty(_WORK_FOLDER_PROPERTY)
    return (
        f"{work_folder}/{prefix}-{uuid.uuid4().hex}"
        if work_folder
        else new_scratch_path(spark, prefix)
    )


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
