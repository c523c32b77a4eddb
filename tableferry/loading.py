"""Load steps shared by sync jobs, between reading a source and committing to a `Destination`."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from tableferry.destination import Destination
from tableferry.execution import SplitRows, create_local_df, run_concurrently
from tableferry.operators.cursors import CURSOR_SCHEMA
from tableferry.operators.incremental import TimeCursor
from tableferry.operators.inference import Layout, infer_columns, collect_field_kinds
from tableferry.operators.quality import quarantine
from tableferry.operators.schema import conform_to_schema, conform_cells
from tableferry.sources.csv_files import parse_csv_files
from tableferry.sources.feed import NOT_AN_OBJECT, to_quarantine_records
from tableferry.specs import DELETED, ROW_ID, SYNCED_AT, TableSpec, unique_column_name

CURSOR_TABLE = "sync_cursors"


def get_saved_timestamp(target: Destination, state_key: str) -> datetime | None:
    """Return the timestamp saved in the state under `state_key`, or None if there is none."""
    iso_timestamp = target.state.get(state_key)
    return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None


def get_saved_watermark(target: Destination, spec: TableSpec) -> dict[str, Any] | None:
    """Return the saved watermark of a table tracked by a `TimeCursor`, or None if no rows have been loaded yet."""
    return target.state.get(_watermark_state_key(spec))


def load_cursors(target: Destination, initial_df: DataFrame | None = None) -> DataFrame:
    """Return the cursor table saved by the last run. On the first run, return `initial_df` or an empty DataFrame."""
    if CURSOR_TABLE in target.table_names:
        return target.table(CURSOR_TABLE)
    return (
        create_local_df(target.spark, [], CURSOR_SCHEMA)
        if initial_df is None
        else initial_df
    )


def commit_cursors(
    target: Destination, cursors_df: DataFrame, *summary_dfs: DataFrame
) -> None:
    """Flush all queued data, then write the cursor table and commit."""
    target.flush()
    target.replace(CURSOR_TABLE, cursors_df)
    target.commit(*summary_dfs)


def sync_batch(
    target: Destination, spec: TableSpec, source_df: DataFrame, cursor: TimeCursor
) -> None:
    """Run an incremental sync: upsert the rows of `source_df` past the saved watermark, then advance the watermark.

    The watermark is computed from the written rows, so the two stay consistent even if the source changes mid-run.
    The table must therefore include the cursor's columns. A run that finds no new rows rewrites nothing.
    """
    state_key = _watermark_state_key(spec)
    watermark = get_saved_watermark(target, spec)
    target.upsert(spec, source_df.where(cursor.unread(watermark)))
    target.commit(
        cursor.next_mark(target.last_written(spec.name), watermark, state_key),
        last_synced_at=target.now,
    )


def resync(
    target: Destination,
    spec: TableSpec,
    source_df: DataFrame,
    cursor: TimeCursor | None = None,
) -> None:
    """Run a full resync: clear the watermark, upsert every row of `source_df`, and save a new watermark."""
    target.state.pop(_watermark_state_key(spec), None)
    target.upsert(spec, source_df)
    watermark_dfs = (
        [
            cursor.next_mark(
                target.last_written(spec.name), None, _watermark_state_key(spec)
            )
        ]
        if cursor
        else []
    )
    target.commit(*watermark_dfs, last_synced_at=target.now)


def _watermark_state_key(spec: TableSpec) -> str:
    return f"{spec.name}_cursor"


def validate_records(
    target: Destination, records_df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Return the parsed feed records that are JSON objects and violate no rule, and quarantine the rest."""
    valid_df, rejected_df = quarantine(
        records_df, {NOT_AN_OBJECT: isnull("record"), **rules}
    )
    target.quarantine("quarantined_records", to_quarantine_records(rejected_df))
    return valid_df


def validate_csv_rows(
    target: Destination,
    files_df: DataFrame,
    key: Column | str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Parse CSV files once and return the valid rows. Quarantine invalid rows and record skipped files."""
    parsed = parse_csv_files(files_df, key, columns).staged()
    target.quarantine("quarantined_rows", parsed.rejected)
    target.quarantine("skipped_files", parsed.skipped)
    return parsed.rows


def get_saved_layout(target: Destination, table_name: str) -> Layout:
    """Return the layout of the columns inferred for a table so far."""
    return Layout(**target.state.get("layouts", {}).get(table_name, {}))


def upsert_inferred(
    target: Destination,
    spec: TableSpec,
    records_df: DataFrame,
    field_kinds: Mapping[str, int],
) -> None:
    """Upsert records with unique keys, expanding `cells` into columns and evolving the table's layout as needed.

    Args:
        target: The destination. The new layout is stored in its state and persisted by the next commit.
        spec: The table spec. Declared fields use their declared type; other fields use an inferred type.
        records_df: The rows to load, with the key columns and `cells`.
        field_kinds: The value kinds observed for each field in `cells`, from `collect_field_kinds`.
    """
    layout = _evolve_layout(target, spec, records_df.columns, field_kinds)
    target.upsert(
        replace(spec, keeps_undeclared=True),
        _cells_to_columns(records_df, spec, layout),
    )


def infer_and_upsert(
    target: Destination, spec: TableSpec, records_df: DataFrame
) -> None:
    """Infer the records' fields in a first pass, then call `upsert_inferred`."""
    inferred_columns_df = infer_columns(records_df, by=()).withColumn(
        "table_name", lit(spec.name)
    )
    upsert_inferred(
        target,
        spec,
        records_df,
        collect_field_kinds(inferred_columns_df, "table_name").get(spec.name, {}),
    )


def route_to_tables(
    target: Destination,
    specs: Mapping[str, TableSpec],
    records: SplitRows,
    inferred_columns_df: DataFrame | None = None,
    carried: Sequence[str] = (),
) -> None:
    """Upsert records partitioned by `table_name` into their destination tables, expanding `cells` into columns.

    All tables that end up with the same key and schema share a single query plan and a single write.

    Args:
        target: The destination.
        specs: The destination table spec for each `table_name`.
        records: Rows with `cells` and their table's key columns. Keys must be unique within each table.
        inferred_columns_df: The result of `infer_columns` by `table_name`, if the caller has already computed it.
        carried: Additional passthrough columns to store in every table.
    """
    inferred_columns_df = (
        infer_columns(records.rows, ["table_name"])
        if inferred_columns_df is None
        else inferred_columns_df
    )
    field_kinds_by_table = collect_field_kinds(inferred_columns_df, "table_name")
    tables_by_schema = defaultdict(list)
    for name, spec in specs.items():
        layout = _evolve_layout(
            target, spec, [*spec.key, *carried], field_kinds_by_table.get(name, {})
        )
        # A table without a key is merged on its values, so it gets its own group.
        tables_by_schema[
            spec.key or name, tuple(spec.columns.items()), layout.signature
        ].append(name)

    def queue_upsert(table_names: list[str]) -> None:
        spec = replace(specs[table_names[0]], keeps_undeclared=True)
        layout = get_saved_layout(target, spec.name)
        routing_column = unique_column_name(
            [*spec.key, *spec.columns, *carried, *layout.names.values()], "table_name"
        )
        routed_df = records.part(*table_names).select(
            col("table_name").alias(routing_column), *spec.key, *carried, "cells"
        )
        if len(table_names) == 1:
            target.upsert(
                spec, _cells_to_columns(routed_df.drop(routing_column), spec, layout)
            )
        else:
            conformed_df = conform_to_schema(
                _cells_to_columns(routed_df, spec, layout), spec
            )
            target.upsert_alike(
                {name: specs[name].name for name in table_names},
                spec.key,
                conformed_df,
                routing_column,
            )

    target.settle(*(spec.name for spec in specs.values()))
    # Plan concurrently: analysing a wide table's plan takes about as long as writing a small table.
    for future in run_concurrently(
        target.spark,
        [
            partial(queue_upsert, table_names)
            for table_names in tables_by_schema.values()
        ],
    ):
        future.result()


def _evolve_layout(
    target: Destination,
    spec: TableSpec,
    other_columns: Sequence[str],
    field_kinds: Mapping[str, int],
) -> Layout:
    """Widen a table's layout in the state, avoiding name collisions with declared columns and `other_columns`."""
    undeclared_fields = {
        field: kinds
        for field, kinds in field_kinds.items()
        if field not in spec.value_columns
    }
    declared_columns = (
        [*spec.value_columns, "failed_values"] if spec.value_columns else []
    )
    reserved_names = {DELETED, SYNCED_AT, ROW_ID, *other_columns, *declared_columns} - {
        "cells"
    }
    layout = get_saved_layout(target, spec.name).widened(
        undeclared_fields, reserved_names
    )
    target.state.setdefault("layouts", {})[spec.name] = asdict(layout)
    return layout


def _cells_to_columns(
    records_df: DataFrame, spec: TableSpec, layout: Layout
) -> DataFrame:
    return layout.spread(
        conform_cells(records_df, spec) if spec.value_columns else records_df
    )
