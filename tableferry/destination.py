"""The sync destination: Parquet tables and the saved state that the next run resumes from."""

import hashlib
import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    lit,
    md5,
    regexp_extract,
    struct,
    unhex,
)
from pyspark.sql.types import StructType

from tableferry.errors import ConcurrentSyncError, TableWriteError
from tableferry.execution import (
    safe_folder_name,
    create_local_df,
    run_concurrently,
    new_scratch_path,
)
from tableferry.filesystem import Folder
from tableferry.functions.json_text import to_exact_json
from tableferry.functions.times import iso_text
from tableferry.operators import merge
from tableferry.operators.key_sets import KeySet
from tableferry.operators.schema import conform_to_schema, evolve_schema
from tableferry.specs import TableSpec, quoted, unique_column_name

# Default run time for a sync. It is fixed so that trial runs are reproducible.
DEFAULT_RUN_TIME = datetime(2025, 1, 1, tzinfo=UTC)

# Hash of each quarantined row. Stored in the data files but excluded from the table schema.
_REJECT_ID = "_reject_id"
# The path suffix that uniquely identifies a folder: its version, plus the table partition for multi-table writes.
_FOLDER_ID_PATTERN = r"[/=](\d{6,}-[0-9a-f]{12}(?:/[^/]+=[^/]+)?)"


class _Table(NamedTuple):
    """Table metadata: the Spark schema as JSON, glob patterns for the data folders, and the partition column."""

    schema: dict[str, Any]
    folders: list[str]
    routed_by: str | None = None

    def after(self, previous: "_Table | None") -> "_Table":
        return self._replace(
            folders=[*(previous.folders if previous else ()), *self.folders]
        )


class Destination:
    """A folder of tables and the saved state of the sync that writes them.

    `upsert`, `replace`, `append` and `quarantine` queue a write. `flush` runs the queued writes concurrently,
    each into a new folder. `commit` flushes, then writes a small commit file with the state and its data
    folders. Data is therefore always written before state, and a run that fails in between leaves the
    previous tables and state intact. Files are never overwritten or deleted.

    Args:
        spark: The session to read and write with.
        path: The destination folder. Defaults to a new folder under `spark.checkpoint.dir`.
        now: The run timestamp, recorded on the rows this run writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        now: datetime = DEFAULT_RUN_TIME,
    ):
        self.spark = spark
        self.path = path or new_scratch_path(spark, "destination")
        self.now = now
        self._folder = Folder(spark, self.path)
        self.reload()

    def reload(self) -> None:
        """Discard uncommitted changes and load the latest commit, as a new process would."""
        self._queued: dict[str, Callable[[], Mapping[str, _Table]]] = {}
        latest_file = self._folder.last_name("_commits/*.json")
        self._last_commit = int(latest_file.removesuffix(".json")) if latest_file else 0
        manifest = (
            json.loads(self._folder.read_text(_commit_file_path(self._last_commit)))
            if latest_file
            else {}
        )
        self._tables = {
            name: _Table(**table) for name, table in manifest.get("tables", {}).items()
        }
        self.state: dict[str, Any] = manifest.get("state", {})

    @property
    def table_names(self) -> list[str]:
        """The names of all tables that are stored or have a queued write."""
        return sorted({*self._tables, *self._queued})

    def table(self, name: str) -> DataFrame:
        """Read a table including this run's uncommitted changes, flushing first if it has a queued write.

        Each partition of a routed table can be read as the table `<table>/<value>`, without scanning the others.
        """
        base_name, separator, value = name.partition("/")
        if separator and name not in self.table_names:
            partition_dir = concat(
                lit("/_route="), safe_folder_name(lit(value)), lit("/")
            )
            return self.table(base_name).where(
                col("_metadata.file_path").contains(partition_dir)
            )
        self.settle(name)
        return self._read(self._tables[name])

    def part_names(self, name: str) -> list[str]:
        """Return the `<table>/<value>` name of each partition of a routed table."""
        values_df = (
            self.table(name).select(self._tables[name].routed_by).dropna().distinct()
        )
        return sorted(f"{name}/{value}" for (value,) in values_df.collect())

    def stored(self, name: str) -> DataFrame | None:
        """Like `table`, but return None if the table has never been written."""
        return self.table(name) if name in self.table_names else None

    def rows(self, spec: TableSpec) -> DataFrame:
        """Read the declared columns of a table."""
        return self.table(spec.name).select(*map(quoted, spec.columns))

    def common_columns(self, names: Sequence[str], columns: Sequence[str]) -> DataFrame:
        """Read columns shared by one or more tables in a single scan. Their types must match across tables."""
        self.settle(*names)
        folders = [folder for name in names for folder in self._tables[name].folders]
        return self._read(self._tables[names[0]]._replace(folders=folders)).select(
            *map(quoted, columns)
        )

    def last_written(self, name: str) -> DataFrame:
        """Read only a table's latest folder, which holds the most recently upserted or appended rows."""
        self.settle(name)
        table = self._tables[name]
        return self._read(table._replace(folders=table.folders[-1:]))

    def folders(self, name: str) -> list[str]:
        """Return glob patterns for a table's current data folders. Any other folders under it are superseded."""
        return [self._folder / folder for folder in self._tables[name].folders]

    def upsert(
        self,
        spec: TableSpec,
        df: DataFrame,
        order: Sequence[str] = (),
        routed_by: str | None = None,
    ) -> None:
        """Insert or replace rows by key, evolving the table schema as needed.

        Duplicate keys resolve to the latest row by the `order` columns. Without `order`, keys must be unique. The
        input is read once. If it only adds new keys, the existing rows are not rewritten.
        """
        existing_df = self.stored(spec.name)
        typed_df = conform_to_schema(df, spec, also=order)
        if order:
            typed_df = conform_to_schema(
                merge.get_latest_records(typed_df, spec.key, order), spec
            )
        typed_df = merge.add_sync_metadata(typed_df, self.now)
        if spec.key:
            keyed_df = merge.require_complete_key(typed_df, spec.key)
            self._queue(
                spec.name, partial(self._merge, spec, existing_df, keyed_df, routed_by)
            )
        else:
            self.replace(
                spec.name, merge.keyless_upsert(existing_df, typed_df), routed_by
            )

    def upsert_alike(
        self,
        tables: Mapping[str, str],
        key: Sequence[str],
        df: DataFrame,
        source_col: str,
    ) -> None:
        """Upsert into multiple tables with the same columns, using about as many Spark jobs as a single upsert.

        Each table still has its own folders, under `alike/`. Tables that are written together also fail together.

        Args:
            tables: The target table name for each value of `source_col`.
            key: The key columns of every table. Keys must be unique within each table.
            df: The typed input rows.
            source_col: The string column that determines a row's target table. It is not stored.
        """
        self.settle(*tables.values())
        tables_by_schema = defaultdict(dict)
        for value, name in tables.items():
            tables_by_schema[
                json.dumps(self._tables[name].schema) if name in self._tables else None
            ][value] = name
        keyed_df = merge.require_complete_key(
            merge.add_sync_metadata(df, self.now), key
        )
        for schema, group in tables_by_schema.items():
            existing_columns = (
                StructType.fromJson(json.loads(schema)).names if schema else []
            )
            table_col = unique_column_name(
                [*keyed_df.columns, *existing_columns], "table"
            )
            lookup_df = self._lookup(
                ((value, _unique_dir_name(name)) for value, name in group.items()),
                source_col,
                table_col,
            )
            write = partial(
                self._merge_alike,
                list(group.values()),
                key,
                keyed_df.join(lookup_df, source_col).drop(source_col),
                table_col,
            )
            self._queued |= dict.fromkeys(group.values(), write)

    def replace(self, name: str, df: DataFrame, routed_by: str | None = None) -> None:
        """Replace a table's contents with `df`, partitioned by the `routed_by` column if given."""
        self._queue(name, partial(self._write, name, df, routed_by))

    def append(self, name: str, df: DataFrame, routed_by: str | None = None) -> None:
        """Append rows to a table, partitioned by the `routed_by` column if given."""
        self.settle(name)
        previous = self._tables.get(name)
        self._queue(name, lambda: self._write(name, df, routed_by).after(previous))

    def quarantine(self, name: str, rejected_df: DataFrame) -> None:
        """Add rejects to a table, except those it already has, which are told by a digest and not read again."""
        self.settle(name)
        previous = self._tables.get(name)
        new_df = rejected_df.distinct().withColumn(
            _REJECT_ID, unhex(md5(to_exact_json(struct("*"))))
        )
        if previous:
            existing_ids_df = self._read(
                previous._replace(schema=new_df.select(_REJECT_ID).schema.jsonValue())
            )
            new_df = new_df.join(existing_ids_df, _REJECT_ID, "left_anti")
        public_schema = rejected_df.schema.jsonValue()
        self._queue(
            name,
            lambda: self._write(name, new_df, None)
            ._replace(schema=public_schema)
            .after(previous),
        )

    def forget(self, *names: str) -> None:
        """Drop tables from future commits unless they are written again. Their data files are not deleted."""
        self._tables = {
            name: table for name, table in self._tables.items() if name not in names
        }

    def flush(self) -> None:
        """Run the queued writes. If some fail, the others still finish before `TableWriteError` is raised."""
        writes, self._queued = self._queued, {}
        unique_writes = list(dict.fromkeys(writes.values()))
        futures = dict(zip(unique_writes, run_concurrently(self.spark, unique_writes)))
        failures = {
            name: error
            for name, write in writes.items()
            if (error := futures[write].exception())
        }
        self._tables |= {
            name: futures[write].result()[name]
            for name, write in writes.items()
            if name not in failures
        }
        if failures:
            raise TableWriteError(failures) from next(iter(failures.values()))

    def settle(self, *names: str) -> None:
        """Flush if any of these tables has a queued write. Writes to them can then be queued from multiple threads."""
        if any(name in self._queued for name in names):
            self.flush()

    def commit(self, *summaries: DataFrame, **state: Any) -> None:
        """Flush all writes, then atomically save the state and publish the tables.

        Args:
            summaries: Aggregates of at most one row, computed concurrently with the writes. Each column becomes a
                state entry, with timestamps as ISO 8601 strings. A null, such as the max timestamp of an empty
                batch, leaves the saved entry unchanged.
            state: Additional entries to save. Other existing entries are preserved.
        """
        flush_future, *summary_futures = run_concurrently(
            self.spark,
            [
                self.flush,
                *(partial(_summary_to_state, summary) for summary in summaries),
            ],
        )
        flush_future.result()
        new_state = self.state | state
        for summary in summary_futures:
            new_state |= summary.result()
        tables = {name: table._asdict() for name, table in self._tables.items()}
        manifest_json = json.dumps(
            {"state": new_state, "tables": tables}, default=iso_text
        )
        if not self._folder.create_text(
            _commit_file_path(self._last_commit + 1), manifest_json
        ):
            raise ConcurrentSyncError(
                f"another sync has committed to {self.path} since this one began"
            )
        self._last_commit += 1
        self.state = json.loads(manifest_json)["state"]

    def _queue(self, name: str, write: Callable[[], _Table]) -> None:
        self._queued[name] = lambda: {name: write()}

    def _new_version(self) -> str:
        return f"{self._last_commit + 1:06d}-{uuid.uuid4().hex[:12]}"

    def _read(self, table: _Table) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(table.schema))
        return reader.parquet(*(self._folder / folder for folder in table.folders))

    def _write(self, name: str, df: DataFrame, routed_by: str | None) -> _Table:
        """Write rows to new versioned folders."""
        table_dir = _sanitize_dir_name(name)
        version = self._new_version()
        if routed_by is None:
            df.write.parquet(self._folder / f"{table_dir}/{version}")
            return _Table(df.schema.jsonValue(), [f"{table_dir}/{version}"])
        partition_cols = {
            "_route": safe_folder_name(col(routed_by)),
            "_version": lit(version),
        }
        df.withColumns(partition_cols).write.mode("append").partitionBy(
            *partition_cols
        ).parquet(self._folder / table_dir)
        pattern = f"{table_dir}/_route=*/_version={version}"
        return _Table(
            df.schema.jsonValue(),
            [pattern] if self._folder.last_name(pattern) else [],
            routed_by,
        )

    def _merge(
        self,
        spec: TableSpec,
        existing_df: DataFrame | None,
        df: DataFrame,
        routed_by: str | None,
    ) -> _Table:
        """Write the new rows, then rewrite the unmatched existing rows if any key matched or the schema changed.

        Only existing rows that may match an incoming key are shuffled.
        """
        if existing_df is None:
            return self._write(spec.name, df, routed_by)
        evolved_df, df = evolve_schema(existing_df, df)
        added = self._write(spec.name, df, routed_by)
        previous = self._tables[spec.name]
        batch_df = self._read(added)
        batch_keys = KeySet(batch_df, spec.key)
        if (
            evolved_df.dtypes == existing_df.dtypes
            and batch_keys.matching(existing_df).isEmpty()
        ):
            return previous if batch_df.isEmpty() else added.after(previous)
        return added.after(
            self._write(spec.name, batch_keys.others(evolved_df), routed_by)
        )

    def _merge_alike(
        self, names: list[str], key: Sequence[str], df: DataFrame, table_col: str
    ) -> dict[str, _Table]:
        """Like `_merge`, for tables that share a stored schema or are all new. `table_col` labels each row's table."""
        previous = {name: self._tables[name] for name in names if name in self._tables}
        if not previous:
            return self._write_alike(names, df, table_col)
        existing_df = self._read_alike(previous, table_col)
        evolved_df, df = evolve_schema(existing_df, df)
        added = self._write_alike(names, df, table_col)
        batch_keys = KeySet(self._read_alike(added, table_col), [table_col, *key])
        to_rewrite = previous
        if evolved_df.dtypes == existing_df.dtypes:
            matched_labels = {
                label
                for (label,) in batch_keys.matching(existing_df)
                .select(table_col)
                .distinct()
                .collect()
            }
            to_rewrite = {
                name: table
                for name, table in previous.items()
                if _unique_dir_name(name) in matched_labels
            }
            evolved_df = to_rewrite and self._read_alike(to_rewrite, table_col)
        retained = previous | (
            to_rewrite
            and self._write_alike(to_rewrite, batch_keys.others(evolved_df), table_col)
        )
        return {name: added[name].after(retained[name]) for name in names}

    def _write_alike(
        self, names: Iterable[str], df: DataFrame, table_col: str
    ) -> dict[str, _Table]:
        base_dir = f"alike/{self._new_version()}"
        # Rebalance by table so that not every task writes a file for every table. Spark splits skewed partitions.
        df.hint("rebalance", table_col).write.partitionBy(table_col).parquet(
            self._folder / base_dir
        )
        schema = df.drop(table_col).schema.jsonValue()
        written_dirs = set(self._folder.names(f"{base_dir}/*=*"))
        dirs_by_table = {
            name: {f"{table_col}={_unique_dir_name(name)}"} & written_dirs
            for name in names
        }
        return {
            name: _Table(schema, [f"{base_dir}/{folder}" for folder in dirs])
            for name, dirs in dirs_by_table.items()
        }

    def _read_alike(self, tables: Mapping[str, _Table], table_col: str) -> DataFrame:
        """Read tables with the same schema in a single scan, deriving `table_col` from each row's file path."""
        label_by_folder = {
            folder: _unique_dir_name(name)
            for name, table in tables.items()
            for folder in table.folders
        }
        df = self._read(
            next(iter(tables.values()))._replace(folders=list(label_by_folder))
        )
        folder_col = unique_column_name([*df.columns, table_col], "folder")
        file_path = df.metadataColumn("_metadata")["file_path"]
        id_label_pairs = (
            (re.search(rf"{_FOLDER_ID_PATTERN}\Z", folder)[1], label)
            for folder, label in label_by_folder.items()
        )
        tagged_df = df.withColumn(
            folder_col, regexp_extract(file_path, rf"{_FOLDER_ID_PATTERN}/[^/]+\z", 1)
        )
        return tagged_df.join(
            self._lookup(id_label_pairs, folder_col, table_col), folder_col
        ).drop(folder_col)

    def _lookup(self, pairs: Iterable[tuple[str, str]], *columns: str) -> DataFrame:
        """Build a broadcast lookup of string pairs. Like the commit file, it has at most one per table or folder."""
        return broadcast(
            create_local_df(self.spark, pairs, "given string, found string").toDF(
                *columns
            )
        )


def _sanitize_dir_name(name: str) -> str:
    return re.sub(r"^_|[^A-Za-z0-9_]", "-", name)[:100] or "-"


def _unique_dir_name(name: str) -> str:
    return (
        f"{_sanitize_dir_name(name)}-{hashlib.sha256(name.encode()).hexdigest()[:16]}"
    )


def _commit_file_path(commit_number: int) -> str:
    return f"_commits/{commit_number:010d}.json"


def _summary_to_state(summary: DataFrame) -> dict[str, Any]:
    row = summary.select(to_exact_json(struct("*"))).first()
    return json.loads(row[0]) if row else {}
