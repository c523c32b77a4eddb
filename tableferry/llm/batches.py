"""Helpers for running NumPy and tokenizer code over Arrow batches of text, in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType

from tableferry.specs import quoted

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096


class WorkerSingleton:
    """An object built once per Python worker from plain, fixed-size broadcast values and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[..., Any], *values: Any):
        self._build = factory
        self._shipped = spark.sparkContext.broadcast({"values": values})

    def get(self) -> Any:
        """Return this worker's instance, creating it on first use."""
        cache = self._shipped.value
        if "instance" not in cache:
            cache["instance"] = self._build(*cache["values"])
        return cache["instance"]


def map_texts(
    docs_df: DataFrame,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    passthrough_columns: Sequence[str] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `compute` to slices of the text column, returning `passthrough_columns` and the columns in `schema`.

    Before `compute` is called, nulls are replaced with empty strings and invalid UTF-8 with U+FFFD. A computed
    column replaces a passthrough column of the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    input_df = docs_df.select(
        *(
            quoted(name)
            for name in passthrough_columns
            if name.lower() not in computed_schema.names
        ),
        make_valid_utf8(coalesce("text", lit(""))),
    )
    output_schema = StructType([*input_df.schema.fields[:-1], *computed_schema.fields])

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, -1, slice_bytes):
            *passthrough_arrays, texts = batch.columns
            yield pa.record_batch(
                [*passthrough_arrays, *compute(texts)], names=output_schema.names
            )

    # Use positional column names: PySpark resolves columns by unquoted name, which fails for names containing a dot.
    return input_df.toDF(
        *(f"column_{i}" for i in range(len(input_df.columns)))
    ).mapInArrow(process_batches, output_schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: int | str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `max_bytes` in a non-null column. A larger value gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch.column(column)).to_numpy())
        start = 0
        while start < len(batch):
            rows_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
                - 1
                - start
            )
            row_count = min(max(rows_within_limit, 1), SLICE_ROWS)
            yield batch.slice(start, row_count)
            start += row_count


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and their start offsets plus the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets. This is the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
