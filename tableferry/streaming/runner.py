"""Write a stream to a `Destination` with exactly-once semantics for each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tableferry.destination import Destination
from tableferry.execution import WorkFolder
from tableferry.sources.tables import INPUT_SCHEMAS

BatchLoader = Callable[[DataFrame, Destination], None]


def read_inbox(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from a directory, using the declared schema of an input table."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def sync_stream(
    stream: DataFrame,
    target: Destination,
    load_batch: BatchLoader,
    mode: str = "append",
) -> None:
    """Load all available data in micro-batches, then stop. The next call resumes from the checkpoint.

    Each batch is committed together with its batch ID. If Spark stops before checkpointing a committed batch,
    it replays the batch, and the stored ID makes the replay a no-op. A batch's staging tables are removed
    after its commit, so they do not accumulate over the life of the stream.

    Args:
        stream: The streaming DataFrame to load.
        target: The destination, which also holds the stream's checkpoint.
        load_batch: Queues the writes for one batch on the destination passed to it.
        mode: The stream's output mode.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        dest = Destination(batch_df.sparkSession, target.path, target.now)
        if batch_id == dest.state.get("batch_id"):
            # A replayed batch must still be evaluated so that a stateful query updates its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with WorkFolder(dest.spark):
            load_batch(batch_df, dest)
            dest.commit(batch_id=batch_id)

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{target.path}/_stream"
    )
    writer.foreachBatch(commit_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
    target.reload()
