"""Raw input tables for the jobs, each stored as a Parquet file or directory `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators.cursors import CURSOR_SCHEMA

_PRODUCT_SCHEMA = "product_id bigint, product_name string, category string, price double, in_stock boolean"

INPUT_SCHEMAS = {
    "api_responses": """
        response_id bigint, endpoint string, scope_id string, page_token string, fetched_at timestamp,
        http_status int, body string""",
    "bucket_files": "object_key string, last_modified timestamp, content binary",
    "catalog_columns": """
        column_id bigint, database_name string, dialect string, schema_name string, table_name string,
        table_type string, column_name string, ordinal_no int, data_type string, numeric_precision int,
        numeric_scale int, key_ordinal int""",
    "customer_versions": """
        version_id bigint, customer_id bigint, first_name string, last_name string, email string,
        updated_at timestamp, visible_at timestamp""",
    "inventory_snapshots": """
        read_no bigint, taken_at timestamp, product_id bigint, warehouse_id bigint, quantity int,
        unit_cost double, fill_rate double, last_updated timestamp""",
    "invoice_files": "file_key string, last_modified timestamp, page_texts array<string>",
    "pages": "page_id bigint, url string, html string",
    "pdf_files": "file_key string, last_modified timestamp, content binary",
    "product_changes": f"""
        seq bigint, sync_no int, op string, {_PRODUCT_SCHEMA}, set_columns array<string>, emitted_at timestamp""",
    "products": f"{_PRODUCT_SCHEMA}, _deleted boolean, _synced_at timestamp",
    "record_repairs": "repair_no bigint, record_no bigint, payload string",
    "run_responses": """
        response_id bigint, run_no int, endpoint string, scope_id string, updated_since timestamp,
        page_token string, http_status int, body string""",
    "source_records": "record_no bigint, sync_no int, table_name string, changed_at timestamp, payload string",
    "station_reports": "poll_no bigint, station_code string, fetched_at timestamp, xml_body string",
    "sync_cursors": CURSOR_SCHEMA,
    "user_profiles": """
        fetch_no bigint, user_id string, person struct<title: string, given: string, family: string>,
        email string, age int,
        home struct<
            street: struct<house_no: int, road: string>, city: string, country: string, postcode: string>,
        login struct<uuid: string, username: string>,
        order_list array<struct<order_id: string, amount: double>>""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))
