"""Helpers for building inputs and comparing results."""

import json
import os
import uuid
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.sources.tables import INPUT_SCHEMAS, table_path

# Normalized before comparison: JSON formatting can vary, and the last digits of float sums depend on summation order.
FREEFORM_JSON_COLUMNS = {"record_json", "orders_json", "extra"}
FLOAT_SUM_COLUMNS = {"live_price_sum"}


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=UTC)


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df):
    """Collect a DataFrame as sorted tuples, with timestamps in UTC."""
    rows = [tuple(row.values()) for row in collect_dicts(df)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to the given values and return the results as a list."""
    df = spark.createDataFrame(pa.table({"value": values}), f"value {data_type}")
    return df.select(function(df["value"])).toArrow().column(0).to_pylist()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_jobs(spark, action):
    """Count the Spark jobs triggered by `action`, including those submitted from its worker threads."""
    job_tag = uuid.uuid4().hex
    spark.sparkContext.addJobTag(job_tag)
    try:
        action()
    finally:
        spark.sparkContext.removeJobTag(job_tag)
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return len(jvm_context.statusTracker().getJobIdsForTag(job_tag))


def write_file(directory, name, content, day=1):
    """Write a file and set its modification time to the given day in January 2024."""
    path = directory / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (utc_datetime(2024, 1, day).timestamp(),) * 2)


def read_rows(data_dir, table):
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def write_rows(data_dir, table, rows):
    """Write tuples to Parquet using the input table's schema and return the data directory."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), table_path(data_dir, table))
    return str(data_dir)


def run_sql(sql, data_dir):
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(df, expected):
    """Assert that a DataFrame's rows match the expected list of dicts, ignoring order."""
    actual_rows = to_row_multiset(collect_dicts(df))
    expected_rows = to_row_multiset(expected)
    unexpected = sorted(actual_rows - expected_rows)
    missing = sorted(expected_rows - actual_rows)
    assert not (
        unexpected or missing
    ), f"{len(unexpected)} unexpected rows, such as {unexpected[:2]}\n{len(missing)} absent, such as {missing[:2]}"


def to_row_multiset(rows):
    """Convert dicts to a multiset of normalized rows for order-independent comparison."""
    return Counter(map(_normalize_row, rows))


def _normalize_row(row):
    values = dict(sorted(row.items()))
    for name, value in values.items():
        if isinstance(value, datetime):
            values[name] = value.isoformat()
        elif name in FREEFORM_JSON_COLUMNS and value is not None:
            values[name] = json.dumps(json.loads(value), sort_keys=True)
        elif name in FLOAT_SUM_COLUMNS:
            values[name] = f"{value:.10g}"
    return repr(values)
