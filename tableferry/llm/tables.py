"""Read corpus tables, each stored as a Parquet file or directory named `<name>.parquet` in a data directory.

documents      doc_id, text, lang, source, n_chars
benchmark      item_id, text
pages          page_id, url, html
embeddings     vec_id, embedding
conversations  conv_id, turn, role, text
"""

from pyspark.sql import DataFrame, SparkSession

from tableferry.execution import get_file_size_bytes
from tableferry.sources.tables import table_path

# Spark's approximate minimum scan partition size. Text processing is CPU-heavy, so much smaller tasks are worthwhile.
_MIN_SCAN_BYTES = 4 << 20
_MIN_TASK_BYTES = 1 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning by its first column if it is too small for the scan to use all cores."""
    df = spark.read.parquet(table_path(data_dir, name))
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = get_file_size_bytes(df) or 0
    if 2 * _MIN_TASK_BYTES <= size_bytes < num_cores * _MIN_SCAN_BYTES:
        return df.repartition(min(size_bytes // _MIN_TASK_BYTES, num_cores), df[0])
    return df
