"""Split CSV files into rows using multiple tasks per file, with support for multiline cells.

A line break ends a row only if an even number of quotes precedes it, which cannot be determined from one block alone.

1. Count each block's quotes, and count its rows for both possible initial states: outside a quoted cell and inside
   one.
2. Use running sums over these statistics, one row per block, to resolve each block's initial state and first row number.
3. Read the rows that start in each block, continuing past the block boundary to complete the last row.

Files that fit in a single read skip the first two steps. A task buffers a few megabytes, or one row if that is larger.
"""

import codecs
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tableferry.execution import stage
from tableferry.sources.files import (
    BYTES_PER_BATCH,
    UNREADABLE_FILE_ERRORS,
    FileTree,
    distribute_reads,
    batch_by_size,
    estimate_read_tasks,
)

BLOCK_BYTES = 128 << 20

_QUOTE, _CR, _LF = b'"\r\n'
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_BLOCK_STATS_SCHEMA = pa.schema(
    {
        "quotes": pa.int64(),
        "rows": pa.list_(pa.int64()),
        "firsts": pa.list_(pa.int64()),
        "fault": pa.string(),
    }
)
_CHUNK_SCHEMA = pa.schema(
    {
        "header_row": pa.string(),
        "first_row": pa.int64(),
        "fault": pa.string(),
        "raw_rows": pa.list_(pa.string()),
    }
)


class BlockStats(NamedTuple):
    """A block's quote count, plus its row count and first row offset per initial state (outside, inside quotes)."""

    quotes: int = 0
    rows: tuple[int, ...] = (0, 0)
    firsts: tuple[int | None, ...] = (None, None)
    fault: str | None = None


class _Chunk(NamedTuple):
    header_row: str | None
    first_row: int
    fault: str | None
    raw_rows: pa.Array


def read_row_chunks(
    files_df: DataFrame, tree: FileTree, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the listed files' non-empty rows in chunks of a few MB. `block_bytes` does not affect rows or numbering.

    Returns:
        The columns of `files_df`, the file's `header_row`, the chunk's `raw_rows`, and its `first_row` number, where
        the header is row 0. An invalid file produces one empty chunk whose `fault` is `unreadable`,
        `changed_since_listing`, `invalid_utf8`, `unclosed_quote` or `empty_file`. The read fails if a file changes
        between the two passes.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    passthrough_columns = files_df.columns
    num_tasks = estimate_read_tasks(files_df, max(block_bytes, BYTES_PER_BATCH))
    is_large = col("size_bytes") > min(block_bytes, BYTES_PER_BATCH)
    spans_df = files_df.where(~is_large).withColumn("block_no", lit(0))
    if not files_df.where(is_large).isEmpty():
        stats_df = _collect_block_stats(
            files_df.where(is_large), tree, block_bytes, num_tasks
        )
        spans_df = spans_df.unionByName(
            stage(_compute_row_spans(stats_df, passthrough_columns)),
            allowMissingColumns=True,
        )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_chunks = (
                (index, chunk)
                for index, span in enumerate(batch.to_pylist())
                for chunk in _read_span_chunks(tree, span)
            )
            for group in batch_by_size(
                indexed_chunks, lambda pair: pair[1].raw_rows.nbytes
            ):
                indices, chunks = zip(*group, strict=True)
                columns = [
                    *batch.select(passthrough_columns).take(list(indices)).columns,
                    *_to_arrow_columns(chunks),
                ]
                yield pa.record_batch(
                    columns, names=[*passthrough_columns, *_CHUNK_SCHEMA.names]
                )

    spans_with_mtime_df = spans_df.withColumn(
        "listed_micros", unix_micros("last_modified")
    )
    schema = StructType([*files_df.schema, *from_arrow_schema(_CHUNK_SCHEMA)])
    return distribute_reads(spans_with_mtime_df, num_tasks, col("block_no")).mapInArrow(
        read_partition, schema
    )


def compute_block_stats(file: pa.NativeFile, start: int, end: int) -> BlockStats:
    """Count quotes and candidate rows, and validate UTF-8, for the characters that start within a byte range."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    quote_count = 0
    row_counts = [0, 0]
    first_offsets = [None, None]
    offset = _next_char_offset(file, start)
    try:
        for data, line_starts, parities in _scan_byte_range(
            file, offset, _next_char_offset(file, end)
        ):
            decoder.decode(data)
            for in_quotes in (0, 1):
                row_starts = line_starts[parities == in_quotes]
                row_counts[in_quotes] += len(row_starts)
                if first_offsets[in_quotes] is None and len(row_starts):
                    first_offsets[in_quotes] = offset + int(row_starts[0])
            quote_count, offset = quote_count + data.count(_QUOTE), offset + len(data)
        decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        return BlockStats(fault="invalid_utf8")
    return BlockStats(quote_count, tuple(row_counts), tuple(first_offsets))


def read_rows(file: pa.NativeFile, start: int, end: int) -> Iterator[pa.Array]:
    """Yield batches of rows in the byte range [start, end). Both offsets must be row starts, or EOF for `end`."""
    partial_row, remaining_bytes = [], end - start
    for data, line_starts, parities in _scan_byte_range(file, start, end):
        remaining_bytes -= len(data)
        boundaries = (
            line_starts[parities == 0]
            if remaining_bytes
            else np.append(line_starts[parities == 0], len(data))
        )
        if len(boundaries):
            buffer = b"".join([*partial_row, data[: boundaries[-1]]])
            offsets = np.append(
                0, np.trim_zeros(boundaries + len(buffer) - boundaries[-1])
            ).astype(np.int32)
            rows = pa.StringArray.from_buffers(
                len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(buffer)
            )
            partial_row, data = [], data[boundaries[-1] :]
            if len(rows):
                yield pc.ascii_rtrim(rows, "\r\n")
        partial_row.append(data)


def _collect_block_stats(
    files_df: DataFrame, tree: FileTree, block_bytes: int, num_tasks: int
) -> DataFrame:
    def scan_block(block: dict[str, Any]) -> BlockStats:
        start = block["block_no"] * block_bytes
        size = block["size_bytes"]
        try:
            with tree.open(block["object_key"]) as file:
                if file.size() != size:
                    return BlockStats(fault="changed_since_listing")
                return compute_block_stats(file, start, min(start + block_bytes, size))
        except UNREADABLE_FILE_ERRORS:
            return BlockStats(fault="unreadable")

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = pa.RecordBatch.from_pylist(
                [scan_block(block)._asdict() for block in batch.to_pylist()],
                _BLOCK_STATS_SCHEMA,
            )
            yield pa.record_batch(
                [*batch.columns, *stats.columns],
                names=[*batch.schema.names, *BlockStats._fields],
            )

    last_block = expr(f"(size_bytes - 1) DIV {block_bytes}")
    blocks_df = files_df.withColumn("block_no", explode(sequence(lit(0), last_block)))
    schema = StructType([*blocks_df.schema, *from_arrow_schema(_BLOCK_STATS_SCHEMA)])
    return distribute_reads(blocks_df, num_tasks, col("block_no")).mapInArrow(
        scan_partition, schema
    )


def _compute_row_spans(stats_df: DataFrame, carried: list[str]) -> DataFrame:
    """Return a row-aligned byte range for each block in which a row starts. Invalid files keep only their first block."""
    file_window = Window.partitionBy("object_key")
    ordered_window = file_window.orderBy("block_no")
    in_quotes = ((F.sum("quotes").over(ordered_window) - col("quotes")) % 2).cast("int")
    resolved_df = stats_df.withColumn("inside", in_quotes).withColumns(
        {"start": get("firsts", "inside"), "rows": get("rows", "inside")}
    )
    unclosed_quote_error = when(
        F.sum("quotes").over(file_window) % 2 == 1, "unclosed_quote"
    )
    empty_file_error = when(F.sum("rows").over(file_window) == 0, "empty_file")
    numbered_df = resolved_df.select(
        *carried,
        "block_no",
        "start",
        F.min("start").over(file_window).alias("header_start"),
        (F.sum("rows").over(ordered_window) - col("rows")).alias("first_row"),
        coalesce(
            F.min("fault").over(file_window), unclosed_quote_error, empty_file_error
        ).alias("fault"),
    )
    spans_df = numbered_df.where(
        when(isnull("fault"), isnotnull("start")).otherwise(col("block_no") == 0)
    )
    return spans_df.withColumn(
        "end", coalesce(lead("start").over(ordered_window), "size_bytes")
    )


def _read_span_chunks(tree: FileTree, span: dict[str, Any]) -> Iterator[_Chunk]:
    key = span["object_key"]
    if span.get("fault"):
        yield _error_chunk(span["fault"])
    elif span.get("start") is None:
        yield from _read_small_file_chunks(tree, key, span["size_bytes"])
    else:
        with tree.open(key) as file:
            header = next(read_rows(file, span["header_start"], span["end"]))[0].as_py()
            yield from _number_chunks(
                read_rows(file, span["start"], span["end"]), span["first_row"], header
            )
        if tree.describe(key) != (
            key,
            False,
            span["listed_micros"],
            span["size_bytes"],
        ):
            raise OSError(f"{key} changed while it was read")


def _read_small_file_chunks(tree: FileTree, key: str, size: int) -> Iterable[_Chunk]:
    try:
        with tree.open(key) as source_file:
            file = pa.BufferReader(source_file.read(size + 1))
    except UNREADABLE_FILE_ERRORS:
        return [_error_chunk("unreadable")]
    if file.size() != size:
        return [_error_chunk("changed_since_listing")]
    quote_count, (row_count, _), (first_offset, _), fault = compute_block_stats(
        file, 0, size
    )
    if fault or quote_count % 2 or not row_count:
        return [
            _error_chunk(
                fault or ("unclosed_quote" if quote_count % 2 else "empty_file")
            )
        ]
    return _number_chunks(read_rows(file, first_offset, size), 0)


def _number_chunks(
    parts: Iterable[pa.Array], first_row: int, header: str | None = None
) -> Iterator[_Chunk]:
    for rows in parts:
        header = header or rows[0].as_py()
        yield _Chunk(header, first_row, None, rows)
        first_row += len(rows)


def _to_arrow_columns(chunks: Iterable[_Chunk]) -> list[pa.Array]:
    *metadata_columns, row_arrays = zip(*chunks, strict=True)
    raw_rows = pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, row_arrays)], dtype=np.int32),
        pa.concat_arrays(row_arrays),
    )
    return [*map(pa.array, metadata_columns, _CHUNK_SCHEMA.types), raw_rows]


def _error_chunk(fault: str) -> _Chunk:
    return _Chunk(None, 0, fault, pa.array([], pa.string()))


def _scan_byte_range(
    file: pa.NativeFile, start: int, end: int
) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Yield each buffer in a byte range, its non-empty line offsets, and the quote parity from `start` to each offset."""
    is_file_start = start <= len(codecs.BOM_UTF8) and start == _next_char_offset(
        file, 0
    )
    follows_newline = is_file_start or file.read_at(1, start - 1) in (b"\r", b"\n")
    quotes_before = 0
    for offset in range(start, end, BYTES_PER_BATCH):
        data = file.read_at(min(BYTES_PER_BATCH, end - offset), offset)
        byte_values = np.frombuffer(data, np.uint8)
        is_newline = (byte_values == _CR) | (byte_values == _LF)
        quote_offsets = np.flatnonzero(byte_values == _QUOTE)
        line_starts = np.flatnonzero(
            np.append(follows_newline, is_newline[:-1]) & ~is_newline
        )
        yield data, line_starts, (
            quotes_before + np.searchsorted(quote_offsets, line_starts)
        ) % 2
        follows_newline = is_newline[-1]
        quotes_before = quotes_before + len(quote_offsets)


def _next_char_offset(file: pa.NativeFile, offset: int) -> int:
    """Return the first UTF-8 character boundary at or after `offset`, skipping a leading byte order mark."""
    lookahead = file.read_at(3, offset)
    if offset == 0:
        return len(lookahead) if lookahead == codecs.BOM_UTF8 else 0
    return offset + len(lookahead) - len(lookahead.lstrip(_CONTINUATION_BYTES))
