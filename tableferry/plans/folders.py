"""Sync CSV files from a shared filesystem or object store: either a directory tree or a single large file."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    to_json,
    transform_values,
    try_element_at,
    when,
)

from tableferry.destination import Destination
from tableferry.errors import SchemaError
from tableferry.execution import SplitRows, stage
from tableferry.functions.cells import JsonKind, make_cell
from tableferry.functions.keys import has_null_key
from tableferry.functions.text import non_empty
from tableferry.functions.times import iso_instant
from tableferry.loading import route_to_tables, get_saved_timestamp
from tableferry.operators.inference import infer_columns
from tableferry.operators.merge import get_latest_records
from tableferry.operators.quality import first_failed_rule
from tableferry.sources.csv_blocks import BLOCK_BYTES
from tableferry.sources.csv_files import (
    FILE_ORDER,
    ParsedCsv,
    scan_csv_files,
    table_name_from_key,
)
from tableferry.sources.files import FileTree, list_files, list_single_file
from tableferry.specs import TableSpec, quoted, spark_type

TABLE_PREFIX = "csv_"
INITIAL_CURSOR = datetime(1990, 1, 1, tzinfo=UTC)
# Maps each lineage column, which identifies a row's source file, to its column in the file listing.
LINEAGE_COLUMNS = {"_source_file": "object_key", "_source_modified": "last_modified"}


def infer_key_column(table_name: Column) -> Column:
    """Infer the key column from a table name: `order_id` for `orders`, `inventory_id` for `inventory`."""
    return concat(regexp_replace(table_name, r"s\z", ""), lit("_id"))


def sync_folder_tree(
    folder: str | FileTree,
    target: Destination,
    below: str = "",
    initial_cursor: datetime = INITIAL_CURSOR,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Incrementally load each new `<name>.csv` in a directory tree into the table `csv_<name>`.

    Only files modified after all previously loaded files are opened. Each table has the union of its files' columns
    and is keyed by `infer_key_column`. Deduplication keeps the row with the latest modification time, then the greatest
    path, then the highest row number. Invalid rows go to `quarantined_rows`, and `synced_files` records every file,
    whether or not it was loaded.

    Args:
        folder: Root of the directory tree.
        target: Destination whose state stores the cursor.
        below: Subfolder to sync. Defaults to the entire tree.
        initial_cursor: Cursor to use on the first run.
        block_bytes: Bytes of a large file to read per task.

    Returns:
        One row per file processed in this run: `run_no`, `object_key`, `table_name`, `last_modified`, `size_bytes`,
        `outcome` (`loaded` or the rejection reason), `accepted_rows` and `rejected_rows`.
    """
    tree = FileTree.at(target.spark, folder)
    table_name = table_name_from_key(col("object_key"))
    files_df = list_files(
        target.spark,
        tree,
        "*.csv",
        below,
        since=get_saved_timestamp(target, "files_cursor") or initial_cursor,
    )
    table_files_df = files_df.withColumns(
        {"table_name": table_name, "key_column": infer_key_column(table_name)}
    )
    parsed = scan_csv_files(
        table_files_df, tree, col("key_column"), block_bytes=block_bytes
    ).staged()
    report_df = stage(_build_file_report(parsed))

    keyed_df = parsed.rows.withColumn(
        "row_key", try_element_at("fields", col("key_column"))
    )
    lineage_cols = (col(source).alias(name) for name, source in LINEAGE_COLUMNS.items())
    cells = transform_values(
        "fields", lambda _, text: make_cell(JsonKind.STRING, text)
    ).alias("cells")
    latest_df = get_latest_records(
        keyed_df, ["table_name", "row_key"], FILE_ORDER
    ).select("table_name", "row_key", *lineage_cols, cells)
    loaded_files_df = report_df.where(col("outcome") == "loaded")
    table_names = [
        name for (name,) in loaded_files_df.select("table_name").distinct().collect()
    ]
    if table_names:
        specs = {
            name: TableSpec(TABLE_PREFIX + name, key=("row_key",))
            for name in table_names
        }
        columns = infer_columns(
            parsed.headers.select("table_name", cells), ["table_name"]
        )
        route_to_tables(
            target,
            specs,
            SplitRows(latest_df, "table_name"),
            columns,
            carried=list(LINEAGE_COLUMNS),
        )

    run_no = target.state.get("run_no", 0) + 1
    target.quarantine(
        "quarantined_rows", parsed.rejected.select(*FILE_ORDER, "raw_row", "reason")
    )
    target.quarantine("synced_files", report_df)
    target.commit(
        loaded_files_df.agg(F.max("last_modified").alias("files_cursor")), run_no=run_no
    )
    return report_df.select(lit(run_no).alias("run_no"), "*")


def with_stored_row_counts(files_df: DataFrame, target: Destination) -> DataFrame:
    """Add `stored_rows` to a `sync_folder_tree` report: the number of rows currently stored from each file."""
    table_names = [name for name in target.table_names if name.startswith(TABLE_PREFIX)]
    if not table_names:
        return files_df.withColumn("stored_rows", lit(0).cast("bigint"))
    lineage_df = target.common_columns(
        table_names, list(LINEAGE_COLUMNS)
    ).withColumnsRenamed(LINEAGE_COLUMNS)
    counts_df = lineage_df.groupBy(*lineage_df.columns).agg(
        count("*").alias("stored_rows")
    )
    return (
        files_df.join(counts_df, lineage_df.columns, "left")
        .select(*files_df.columns, "stored_rows")
        .fillna({"stored_rows": 0})
    )


def sync_csv_file(
    path: str, spec: TableSpec, target: Destination, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Load the declared columns of a CSV file of any size in parallel, with support for multiline fields.

    Empty fields become null, and the last row per key is kept. Rows with a different field count than the header, a
    value that cannot be cast to its type or an incomplete key go to `quarantined_rows` with their row number. An
    unusable file raises `SchemaError` before anything is written.

    Returns:
        Every row of the file, with its 1-based `row_no`, the declared columns and a `stored` flag that marks the rows
        written to the table.
    """
    if not spec.key:
        raise SchemaError(f"table {spec.name!r} needs a key")
    tree, file_df = list_single_file(target.spark, path)
    parsed = scan_csv_files(
        file_df,
        tree,
        spec.key[0],
        list(spec.columns),
        key_may_be_empty=True,
        block_bytes=block_bytes,
    )
    cells = {name: non_empty(col("fields")[name]) for name in spec.columns}
    values = struct(
        *(
            _cast_cell(cells[name], declared_type).alias(name)
            for name, declared_type in spec.columns.items()
        )
    )
    cast_failures = array(
        *(
            cell.isNotNull() & col("values")[name].isNull()
            for name, cell in cells.items()
        )
    )
    is_missing_key = has_null_key(f"values.{quoted(name)}" for name in spec.key)
    rules = {
        "bad_value": array_contains(cast_failures, True),
        "empty_key": is_missing_key,
    }
    typed_df = parsed.outcomes.where(~col("row_no").eqNullSafe(0)).withColumn(
        "values", values
    )
    rows_df = typed_df.withColumn(
        "reason", coalesce("reason", first_failed_rule(rules))
    )
    rejected_text = when(
        isnotnull("reason"), coalesce("raw_row", to_json("fields"))
    ).alias("raw_row")
    validated_df = stage(rows_df.select(*FILE_ORDER, "values", rejected_text, "reason"))
    if file_error := validated_df.where(isnull("row_no")).first():
        raise SchemaError(f"{path} cannot be loaded: {file_error['reason']}")

    # Shuffle only keys and row numbers to find the last row per key.
    rows_by_key = validated_df.where(isnull("reason")).groupBy(
        *(col("values")[name] for name in spec.key)
    )
    last_rows_df = stage(
        rows_by_key.agg(F.max("row_no").alias("row_no")).select(
            "row_no", lit(True).alias("stored")
        )
    )
    target.upsert(
        spec, validated_df.join(last_rows_df, "row_no", "semi").select("values.*")
    )
    target.quarantine(
        "quarantined_rows", validated_df.dropna(subset="reason").drop("values")
    )
    target.commit(
        file_df.select(struct("*").alias("loaded_file")),
        validated_df.agg(count("*").alias("rows_read")),
    )
    return (
        validated_df.join(last_rows_df, "row_no", "left")
        .fillna({"stored": False})
        .select("row_no", "values.*", "stored")
    )


def _cast_cell(cell: Column, declared_type: str) -> Column:
    return (
        iso_instant(cell)
        if declared_type == "UTC_DATETIME"
        else cell.try_cast(spark_type(declared_type))
    )


def _build_file_report(parsed: ParsedCsv) -> DataFrame:
    is_data_row = col("row_no") > 0
    file_error = F.max(when(isnull("row_no"), col("reason")))
    outcome = (
        when(file_error.isNull(), "loaded")
        .when(col("size_bytes") == 0, "empty")
        .when(file_error.isin("empty_file", "missing_key_column"), "no_key_column")
        .otherwise(file_error)
    )
    return parsed.outcomes.groupBy(
        "object_key", "table_name", "last_modified", "size_bytes"
    ).agg(
        outcome.alias("outcome"),
        count_if(is_data_row & isnull("reason")).alias("accepted_rows"),
        count_if(is_data_row & isnotnull("reason")).alias("rejected_rows"),
    )
