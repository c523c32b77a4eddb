"""Read files from a directory or object store as rows: `object_key`, `last_modified`, `size_bytes` and `content`.

Listing and reading run on the executors. File names are never collected to a single node, and empty files are included.
"""

import math
import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from fnmatch import fnmatchcase
from itertools import islice
from typing import NamedTuple, TypeVar
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tableferry.execution import create_local_df, stage
from tableferry.filesystem import Folder
from tableferry.operators.incremental import is_after_cursor

Item = TypeVar("Item")

BYTES_PER_TASK = 128 << 20
BYTES_PER_BATCH = 4 << 20
# Non-retryable errors. Any other error fails the task so that Spark retries it.
UNREADABLE_FILE_ERRORS = (FileNotFoundError, PermissionError)

# A task recurses into subfolders until it has seen this many entries, then defers the rest to other tasks.
_MAX_ENTRIES_BEFORE_FANOUT = 64
_FOLDERS_PER_TASK = 256
_FILES_PER_TASK = 4096
_ENTRY_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "is_folder": pa.bool_(),
        "last_modified": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
    }
)


class FileEntry(NamedTuple):
    """File or folder metadata. Entries without a size are still pending. `last_modified` is in epoch microseconds."""

    object_key: str
    is_folder: bool
    last_modified: int | None = None
    size_bytes: int | None = None


@dataclass(frozen=True)
class FileTree:
    """A directory tree accessible from executors. Instantiate directly for custom file system settings or credentials."""

    storage: fs.FileSystem
    root: str

    @classmethod
    def at(cls, spark: SparkSession, folder: "str | FileTree") -> "FileTree":
        """Resolve a path the way Spark does, on a shared disk, HDFS, S3, GCS or Azure."""
        if isinstance(folder, cls):
            return folder
        uri = Folder(spark, folder).uri
        if uri.startswith("file:"):
            return cls(fs.LocalFileSystem(), uri.removeprefix("file:"))
        return cls(
            *fs.FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", uri), safe=":/@"))
        )

    def open(self, key: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self.storage.open_input_file(self._path(key))

    def describe(self, key: str) -> FileEntry | None:
        """Return the metadata for a key, or None if it is neither a file nor a folder."""
        return _to_file_entry(key, self.storage.get_file_info(self._path(key)))

    def entries(self, folder: str) -> Iterator[FileEntry]:
        """Yield a folder's direct children, if it exists. Local listings stream names only and skip symlinked folders."""
        prefix = folder and f"{folder}/"
        if not isinstance(self.storage, fs.LocalFileSystem):
            file_infos = self.storage.get_file_info(
                fs.FileSelector(self._path(folder), allow_not_found=True)
            )
            yield from filter(
                None,
                (_to_file_entry(prefix + info.base_name, info) for info in file_infos),
            )
        elif os.path.isdir(self._path(folder)):
            with os.scandir(self._path(folder)) as dir_entries:
                children = (
                    entry
                    for entry in dir_entries
                    if not (entry.is_symlink() and entry.is_dir())
                )
                yield from (
                    FileEntry(prefix + entry.name, entry.is_dir()) for entry in children
                )

    def _path(self, key: str) -> str:
        return f"{self.root}/{key}" if key else self.root


def list_files(
    spark: SparkSession,
    folder: str | FileTree,
    glob: str = "*",
    below: str = "",
    since: datetime | None = None,
) -> DataFrame:
    """Eagerly list files recursively, returning `object_key` (relative to `folder`), `last_modified` and `size_bytes`.

    Each iteration distributes the pending folders across tasks. Files in large local folders are distributed too,
    because each needs a separate stat call for its modification time and size.

    Args:
        spark: The Spark session.
        folder: The root folder, which must exist.
        glob: A case-sensitive pattern that file names must match.
        below: If set, list only this subfolder.
        since: If set, include only files modified strictly after this timestamp.
    """
    tree = FileTree.at(spark, folder)
    if tree.describe("") is None:
        raise FileNotFoundError(f"there is no folder {tree.root}")

    def list_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roots = (FileEntry(**row) for batch in batches for row in batch.to_pylist())
        entries = (
            entry._asdict()
            for root in roots
            for entry in _walk_path(tree, root, glob)
            if entry
        )
        while rows := list(islice(entries, _FILES_PER_TASK)):
            yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)

    schema = from_arrow_schema(_ENTRY_SCHEMA)
    is_pending = isnull("size_bytes")
    pending_df = create_local_df(spark, [FileEntry(below.strip("/"), True)], schema)
    num_tasks = 1
    files_df = pending_df.limit(0)
    while num_tasks:
        entries_df = pending_df.repartition(num_tasks, "object_key").mapInArrow(
            list_partition, schema
        )
        staged_df = stage(
            entries_df.where(is_pending | is_after_cursor("last_modified", since))
        )
        files_df = files_df.union(staged_df.where(~is_pending))
        pending_df = staged_df.where(is_pending)
        num_folders, num_files = pending_df.agg(
            count_if("is_folder"), count_if(~col("is_folder"))
        ).first()
        min_tasks = math.ceil(
            num_folders / _FOLDERS_PER_TASK + num_files / _FILES_PER_TASK
        )
        num_tasks = max(
            min_tasks,
            min(num_folders + num_files, spark.sparkContext.defaultParallelism),
        )
    return files_df.drop("is_folder")


def list_single_file(spark: SparkSession, path: str) -> tuple[FileTree, DataFrame]:
    """Return a file's parent folder and a listing containing only that file."""
    folder, _, name = Folder(spark, path).uri.rpartition("/")
    tree = FileTree.at(spark, folder)
    entry = tree.describe(name)
    if entry is None or entry.is_folder:
        raise FileNotFoundError(f"there is no file {path}")
    return tree, create_local_df(spark, [entry], from_arrow_schema(_ENTRY_SCHEMA)).drop(
        "is_folder"
    )


def read_folder(
    spark: SparkSession,
    folder: str | FileTree,
    glob: str = "*",
    since: datetime | None = None,
) -> DataFrame:
    """Return the `list_files` listing with a `content` column, which is null if a file is missing or access is denied."""
    tree = FileTree.at(spark, folder)
    files_df = list_files(spark, tree, glob, since=since)

    def read_file(key: str) -> bytes | None:
        try:
            with tree.open(key) as file:
                return file.read()
        except UNREADABLE_FILE_ERRORS:
            return None

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for contents in batch_by_size(
                map(read_file, batch["object_key"].to_pylist()),
                lambda data: len(data or b""),
            ):
                yield batch[: len(contents)].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                batch = batch[len(contents) :]

    schema = files_df.withColumn("content", lit(None).cast("binary")).schema
    return distribute_reads(files_df, estimate_read_tasks(files_df), lit(0)).mapInArrow(
        read_partition, schema
    )


def estimate_read_tasks(
    files_df: DataFrame, bytes_per_task: int = BYTES_PER_TASK
) -> int:
    """Estimate the number of read tasks from the total size and file count, with at least one task per core."""
    total_bytes, num_files = files_df.agg(F.sum("size_bytes"), count("*")).first()
    min_tasks = math.ceil(
        (total_bytes or 0) / bytes_per_task + num_files / _FILES_PER_TASK
    )
    return max(min_tasks, files_df.sparkSession.sparkContext.defaultParallelism)


def distribute_reads(
    splits_df: DataFrame, num_tasks: int, split_index: Column
) -> DataFrame:
    """Repartition file splits across tasks, assigning each file's splits round-robin."""
    base_partition = pmod(xxhash64("object_key"), lit(num_tasks))
    return splits_df.repartitionById(
        num_tasks, ((base_partition + split_index) % num_tasks).cast("int")
    )


def batch_by_size(
    items: Iterable[Item], get_size: Callable[[Item], int]
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, flushing each as soon as it reaches `BYTES_PER_BATCH`."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += get_size(item)
        if batch_bytes >= BYTES_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def filter_files(files_df: DataFrame, prefix: str, suffix: str) -> DataFrame:
    """Filter files by case-sensitive key prefix and suffix."""
    key = col("object_key")
    return files_df.where(key.startswith(prefix) & key.endswith(suffix))


def filter_new_files(
    files_df: DataFrame, suffix: str, cursor: datetime | None, key: str = "object_key"
) -> DataFrame:
    """Return files that match a case-sensitive suffix and were modified strictly after the cursor."""
    return files_df.where(
        col(key).endswith(suffix) & is_after_cursor("last_modified", cursor)
    )


def _walk_path(
    tree: FileTree, root: FileEntry, glob: str
) -> Iterator[FileEntry | None]:
    """Yield a file's metadata, or list a folder recursively until the fan-out threshold is reached."""
    if not root.is_folder:
        yield tree.describe(root.object_key)
        return
    pending_folders, num_entries = [root], 0
    while pending_folders and num_entries < _MAX_ENTRIES_BEFORE_FANOUT:
        for entry in tree.entries(pending_folders.pop().object_key):
            num_entries += 1
            if entry.is_folder and num_entries < _MAX_ENTRIES_BEFORE_FANOUT:
                pending_folders.append(entry)
            elif entry.is_folder:
                yield entry
            elif fnmatchcase(entry.object_key.rpartition("/")[2], glob):
                should_stat = (
                    entry.size_bytes is None and num_entries <= _FILES_PER_TASK
                )
                yield tree.describe(entry.object_key) if should_stat else entry
    yield from pending_folders


def _to_file_entry(key: str, info: fs.FileInfo) -> FileEntry | None:
    if info.is_file:
        return FileEntry(key, False, info.mtime_ns // 1000, info.size)
    return FileEntry(key, True) if info.type == fs.FileType.Directory else None
