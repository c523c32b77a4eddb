"""Jobs that load CSV files from an object store, represented by the `bucket_files` table.

Each file is parsed with its own header. Invalid files are listed in `skipped_files` and invalid rows in
`quarantined_rows`. Rows are deduplicated by key, keeping the last row from the latest file.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    create_map,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    map_zip_with,
    struct,
    to_csv,
    transform_values,
    try_element_at,
    when,
)

from tableferry.destination import Destination
from tableferry.execution import SplitRows, stage
from tableferry.functions.cells import JsonKind, make_cell
from tableferry.functions.json_text import (
    is_unpadded_json_object,
    variant_to_string,
    variant_to_bigint,
)
from tableferry.functions.keys import has_null_key
from tableferry.functions.text import non_empty
from tableferry.functions.times import iso_instant
from tableferry.loading import validate_csv_rows, route_to_tables
from tableferry.operators.cleaning import parse_json_cells, add_record_timestamps
from tableferry.operators.merge import get_latest_records
from tableferry.operators.numbering import assign_ids
from tableferry.operators.quality import first_failed_rule
from tableferry.plans.api_users import USER_COLUMNS
from tableferry.sources.csv_files import (
    FILE_ORDER,
    MALFORMED_COLUMN,
    csv_scan,
    parse_csv_files,
    select_fields,
    table_name_from_key,
)
from tableferry.sources.feed import lookup_by_table
from tableferry.sources.files import filter_files, filter_new_files
from tableferry.sources.tables import read_table
from tableferry.specs import TableSpec, quoted, text_columns

EXPORTED_USERS = TableSpec("users", ("id",), USER_COLUMNS)
BULK_ROWS = TableSpec(
    "bulk_rows",
    ("has_id",),
    {**text_columns("has_id", "name", "city"), "created_at": "UTC_DATETIME"},
)
# The tables that can be uploaded as `<table>.csv`, mapped to their key columns.
DROP_TABLE_KEYS = {
    "campaigns": "campaign_id",
    "customers": "customer_id",
    "employees": "employee_id",
    "inventory": "inventory_id",
    "orders": "order_id",
    "products": "product_id",
    "tickets": "ticket_id",
    "transactions": "transaction_id",
}
JSON_COLUMN = "target_demographics"


def csv_export_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Load the user exports under `export/` into a typed table. Quoted fields may span multiple lines."""
    target = target or Destination(spark)
    files = filter_files(read_table(spark, data_dir, "bucket_files"), "export/", ".csv")
    valid_df = validate_csv_rows(target, files, "id")
    users = select_fields(
        valid_df,
        "id",
        "name",
        "email",
        "address",
        "company",
        "job",
        "updatedAt",
        "createdAt",
    )
    target.upsert(EXPORTED_USERS, add_record_timestamps(users), order=FILE_ORDER)
    target.commit()
    return target.rows(EXPORTED_USERS)


def large_csv_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Load only the declared columns from the large CSV files under `bulk/`, converting empty fields to null."""
    target = target or Destination(spark)
    files = filter_files(read_table(spark, data_dir, "bucket_files"), "bulk/", ".csv")
    df = select_fields(
        validate_csv_rows(target, files, "has_id", list(BULK_ROWS.columns)),
        *BULK_ROWS.columns,
    )
    typed_columns = {
        "name": non_empty(df["name"]),
        "city": non_empty(df["city"]),
        "created_at": iso_instant(df["created_at"]),
    }
    target.upsert(BULK_ROWS, df.withColumns(typed_columns), order=FILE_ORDER)
    target.commit()
    return target.rows(BULK_ROWS)


def sync_csv_tables(
    files: DataFrame, keys: Mapping[str, str], target: Destination
) -> DataFrame:
    """Load each `<table>.csv` file into the matching table, whose schema is the union of its files' columns.

    Args:
        files: One row per file, as returned by `read_folder`.
        keys: The tables to load, mapped to their key columns.
        target: The destination.

    Returns:
        The `table_name`, `row_key` and `fields` of each loaded row.
    """
    table_files = files.withColumn(
        "table_name", table_name_from_key(col("object_key"))
    ).where(col("table_name").isin(*keys))
    key_column = lookup_by_table(keys)
    df = validate_csv_rows(target, table_files, key_column).withColumn(
        "row_key", try_element_at("fields", key_column)
    )
    key = ["table_name", "row_key"]
    latest_df = get_latest_records(df, key, FILE_ORDER).select(
        *key, "fields", _build_csv_cells().alias("cells")
    )
    rows_by_table = SplitRows(latest_df, "table_name")
    route_to_tables(
        target,
        {name: TableSpec(name, key=("row_key",)) for name in keys},
        rows_by_table,
    )
    target.commit()
    return rows_by_table.rows.drop("cells")


def csv_folder_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Load each CSV file under `drop/` whose name matches a known table, and return the loaded cells."""
    files = filter_files(read_table(spark, data_dir, "bucket_files"), "drop/", ".csv")
    loaded_df = sync_csv_tables(files, DROP_TABLE_KEYS, target or Destination(spark))
    return loaded_df.select(
        "table_name", "row_key", explode("fields").alias("column_name", "cell")
    )


def sync_csv_dump(
    folder: str,
    spec: TableSpec,
    order_by: Sequence[str],
    target: Destination,
    multi_line: bool = False,
) -> DataFrame:
    """Load the declared columns of a table dump: CSV files of any size with the same header.

    Rows are deduplicated by key, keeping the latest by the declared `order_by` columns. Rows with the wrong field
    count, a value that cannot be cast to its declared type or a null key column are quarantined.
    """
    df = csv_scan(
        target.spark, folder, columns=list(spec.columns), multi_line=multi_line
    )
    column_types = [(df[quoted(field.name)], field.dataType) for field in spec.schema]
    cast_failures = array(
        *(
            column.isNotNull() & column.try_cast(dtype).isNull()
            for column, dtype in column_types
        )
    )
    rules = {
        "wrong_cell_count": isnotnull(MALFORMED_COLUMN),
        "bad_value": array_contains(cast_failures, True),
        "missing_key": has_null_key(spec.key),
    }
    flagged_df = stage(df.withColumn("_reason", first_failed_rule(rules)))
    target.upsert(
        spec,
        flagged_df.where(isnull("_reason")).drop(MALFORMED_COLUMN, "_reason"),
        order_by,
    )
    raw_row = coalesce(
        MALFORMED_COLUMN, to_csv(struct(*map(quoted, spec.columns)), {"escape": '"'})
    )
    rejected_df = flagged_df.dropna(subset="_reason").select(
        raw_row.alias("raw_row"), col("_reason").alias("reason")
    )
    target.quarantine("quarantined_dump_rows", rejected_df)
    target.commit()
    return target.rows(spec)


def csv_json_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse campaign `target_demographics` values that are JSON objects, leaving other values as text."""
    files = filter_files(
        read_table(spark, data_dir, "bucket_files"), "drop/", "/campaigns.csv"
    )
    campaigns = parse_csv_files(files, JSON_COLUMN, key_may_be_empty=True).rows
    cells = campaigns.select(
        "object_key", "row_no", campaigns["fields"][JSON_COLUMN].alias("raw_cell")
    )
    return parse_json_cells(
        cells, "raw_cell", "age_min variant, region variant"
    ).select(
        *cells.columns,
        "is_json",
        variant_to_bigint(col("parsed.age_min")).alias("age_min"),
        variant_to_string(col("parsed.region")).alias("region"),
    )


def new_file_listing(
    spark: SparkSession,
    data_dir: str,
    suffix: str = ".csv",
    cursor: datetime = datetime(2024, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """List files ending in `suffix` and modified after the cursor, ranked oldest first, with the next cursor."""
    files = filter_new_files(
        read_table(spark, data_dir, "bucket_files"), suffix, cursor
    )
    file_metadata = files.select(
        "object_key",
        "last_modified",
        length("content").cast("bigint").alias("size_bytes"),
    )
    ranked_files = assign_ids(
        file_metadata, ["last_modified", "object_key"], "file_rank"
    )
    return ranked_files.withColumn(
        "new_cursor", ranked_files.select(F.max("last_modified")).scalar()
    )


def _build_csv_cells() -> Column:
    """Convert a row's fields to string cells, adding a JSON cell when `JSON_COLUMN` holds a valid JSON object."""
    string_cells = transform_values(
        "fields", lambda _, value: make_cell(JsonKind.STRING, value)
    )
    raw_json = col("fields")[JSON_COLUMN]
    json_cell = when(
        is_unpadded_json_object(raw_json), make_cell(JsonKind.JSON, raw_json)
    )
    json_cells = create_map(lit(f"{JSON_COLUMN}_json"), json_cell)
    return map_zip_with(
        string_cells, json_cells, lambda _, text, parsed: coalesce(text, parsed)
    )
