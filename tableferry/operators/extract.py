"""Run user-defined extraction functions over the shards of a source."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    spark_partition_id,
)
from pyspark.sql.types import LongType, StructField, StructType

from tableferry.execution import create_local_df, materialize

ExtractFn = Callable[[Any, Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def row_wise(routine: ExtractFn) -> ExtractFn:
    """Mark an extraction function as processing each row independently, so that large shards can be split."""
    routine.row_wise = True
    return routine


def extract_changes(
    df: DataFrame,
    shard_col: str,
    order_by: Sequence[str],
    routine: ExtractFn,
    schema: str,
) -> DataFrame:
    """Run an extraction function over each shard's rows, in order, and index its output rows.

    The function is called once per shard and receives the rows as a stream. Only if it is marked `row_wise` can a
    large shard be split into contiguous ranges, each processed by a separate call in its own task.

    Args:
        df: The source rows.
        shard_col: The non-null column that identifies a row's shard.
        order_by: The columns that sort a shard's rows, without ties.
        routine: Takes a shard ID and an iterator over its rows as Arrow batches, and yields batches of `schema`.
        schema: The output schema of `routine`, as a DDL string.

    Returns:
        The shard column, `emit_index` (zero-based within the shard), and the emitted columns. The result does not
        depend on partitioning or task retries.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in groupby(
            _split_batches_by(batches, shard_col), key=lambda batch: batch[shard_col][0]
        ):
            row_count = 0
            for emitted in routine(shard.as_py(), shard_batches):
                index = pa.array(np.arange(row_count, row_count + emitted.num_rows))
                row_count += emitted.num_rows
                yield emitted.add_column(0, "emit_index", index).add_column(
                    0, shard_col, pa.repeat(shard, len(index))
                )

    output_schema = StructType(
        [
            df.schema[shard_col],
            StructField("emit_index", LongType()),
            *StructType.fromDDL(schema),
        ]
    )
    if not getattr(routine, "row_wise", False):
        return materialize(
            df.repartition(shard_col)
            .sortWithinPartitions(shard_col, *order_by)
            .mapInArrow(process_partition, output_schema)
        )
    return _add_emit_index_offsets(
        df.orderBy(shard_col, *order_by).mapInArrow(process_partition, output_schema),
        shard_col,
    )


def _split_batches_by(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split sorted batches so that each slice has a single value in `column`."""
    for batch in batches:
        start = 0
        for end in pc.run_end_encode(batch[column]).run_ends.to_pylist():
            yield batch.slice(start, end - start)
            start = end


def _add_emit_index_offsets(emitted_df: DataFrame, shard_col: str) -> DataFrame:
    """Offset `emit_index` so that it is contiguous for shards that span multiple partitions.

    Only a partition's first shard can start in an earlier partition and only its last can continue into a later
    one, so collecting one row per partition is enough to compute the offsets.
    """
    emitted_df = materialize(emitted_df.withColumn("_task", spark_partition_id()))
    counts_df = emitted_df.groupBy("_task", shard_col).count()
    bounds_df = counts_df.groupBy("_task").agg(
        F.min(shard_col), F.max(shard_col), max_by("count", shard_col)
    )
    running_counts, offset_rows = Counter(), []
    for partition_id, first_shard, last_shard, last_shard_count in sorted(
        bounds_df.collect()
    ):
        if running_counts[first_shard]:
            offset_rows.append((partition_id, first_shard, running_counts[first_shard]))
        running_counts[last_shard] += last_shard_count
    if not offset_rows:
        return emitted_df.drop("_task")
    offset_schema = (
        StructType()
        .add("_task", "integer")
        .add(emitted_df.schema[shard_col])
        .add("_earlier", "long")
    )
    offsets_df = broadcast(
        create_local_df(emitted_df.sparkSession, offset_rows, offset_schema)
    )
    return (
        emitted_df.join(offsets_df, ["_task", shard_col], "left")
        .withColumn("emit_index", col("emit_index") + coalesce("_earlier", lit(0)))
        .drop("_task", "_earlier")
    )
