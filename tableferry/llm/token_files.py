"""Store a corpus as a single stream of token ids in compressed files that are written and read in parallel.

Each task writes one file of segments. A segment contains whole documents and can be decoded independently:

    magic bytes, lengths of the five arrays below, number of documents with a null id
    doc ids, tokens per document, frequency table, block checkpoints, rANS words
    CRC-32 of all the above

The `manifest` Parquet table lists the segments. Spark commits it only after all tasks succeed, and each task attempt
writes to a unique file name, so readers never see output from a failed attempt.
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from tableferry.filesystem import Folder
from tableferry.llm import rans
from tableferry.llm.batches import (
    SLICE_BYTES,
    WorkerSingleton,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    slice_batches,
)
from tableferry.llm.words import CachedTokenizer

SEGMENT_TOKENS = 4 << 20
MANIFEST_SCHEMA = """
    file string, file_no bigint, first_byte bigint, n_bytes bigint, first_token bigint, n_tokens bigint,
    n_docs bigint"""

_MAGIC = b"TFRANS01"
_HEADER_FORMAT = "<8s6Q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_CHECKSUM_BYTES = 4
_ARRAY_TYPES = (
    np.dtype("<i8"),
    np.dtype("<u4"),
    rans.TABLE_ENTRY,
    rans.CHECKPOINT,
    rans.WORD_DTYPE,
)


class Segment(NamedTuple):
    """A run of consecutive documents: their ids (nulls first), token counts and concatenated tokens."""

    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the segment to its storage format."""
        arrays = (
            self.doc_ids.drop_null().to_numpy(),
            self.lengths,
            *rans.compress(self.tokens),
        )
        body = struct.pack(
            _HEADER_FORMAT, _MAGIC, *map(len, arrays), self.doc_ids.null_count
        )
        body += b"".join(
            array.astype(dtype).tobytes()
            for array, dtype in zip(arrays, _ARRAY_TYPES, strict=True)
        )
        return body + _checksum(body)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Segment":
        """Validate and deserialize a stored segment."""
        if not data.startswith(_MAGIC) or data[-_CHECKSUM_BYTES:] != _checksum(
            data[:-_CHECKSUM_BYTES]
        ):
            raise rans.CorruptTokensError(
                "a segment of tokens is missing, cut off or damaged"
            )
        _, *counts, num_null_ids = struct.unpack_from(_HEADER_FORMAT, data)
        byte_sizes = [
            count * dtype.itemsize
            for count, dtype in zip(counts, _ARRAY_TYPES, strict=True)
        ]
        array_specs = zip(
            _ARRAY_TYPES,
            counts,
            _HEADER_BYTES + lengths_to_offsets(byte_sizes)[:-1],
            strict=True,
        )
        doc_ids, lengths, *compressed = (
            np.frombuffer(data, *spec) for spec in array_specs
        )
        doc_ids = pa.concat_arrays(
            [pa.nulls(num_null_ids, pa.int64()), pa.array(doc_ids)]
        )
        return cls(
            doc_ids, lengths, rans.decompress(rans.CompressedTokens(*compressed))
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = True,
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Tokenize each text, append `end_id`, and write the tokens to a new folder in ascending `doc_id` order.

    Null or empty text produces only `end_id`. Rows with a null id come first, and rows with duplicate ids are all
    written, ordered by text. One file is written per shuffle partition. A segment is flushed after the first batch of
    documents that brings it to at least `segment_tokens`. For `by_word`, see `CachedTokenizer`.
    """
    spark = docs.sparkSession
    uri = Folder(spark, folder).uri
    tokenizer = WorkerSingleton(
        spark,
        CachedTokenizer,
        Path(tokenizer_path).read_text(encoding="utf-8"),
        by_word,
    )

    def tokenize_batch(batch: pa.RecordBatch) -> Segment:
        token_ids, offsets = tokenizer.get().encode(batch["text"])
        doc_ids_copy = pa.concat_arrays([batch["doc_id"]])
        return Segment(
            doc_ids_copy,
            np.diff(offsets) + 1,
            np.insert(token_ids, offsets[1:], end_id),
        )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = _coalesce_segments(
            map(tokenize_batch, slice_batches(batches, "text", SLICE_BYTES)),
            segment_tokens,
        )
        if (first_segment := next(segments, None)) is not None:
            yield pa.RecordBatch.from_pylist(
                _write_file(uri, chain([first_segment], segments))
            )

    text = make_valid_utf8(coalesce("text", lit("")))
    texts = docs.select(col("doc_id").cast("bigint"), text.alias("text"))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    sorted_texts.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{uri}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per segment. `first_token` is its token offset in its file, and `start` in the whole stream."""
    segments = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    file_sizes = segments.groupBy("file_no").agg(F.sum("n_tokens").alias("size"))
    # The unpartitioned window is safe because it has one row per file, not per document.
    file_offset = F.sum("size").over(Window.orderBy("file_no")) - col("size")
    with_offsets = segments.join(
        file_sizes.select("file_no", file_offset.alias("start")), "file_no"
    )
    return with_offsets.withColumn("start", col("start") + col("first_token"))


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return one row per document with `doc_id`, `start` (token offset in the stream), `n_tokens` and `token_ids`.

    `token_ids` is an array or, if `packed` is set, a binary value of little-endian unsigned 32-bit integers. A corrupt
    file fails the read with `CorruptTokensError`.
    """
    uri = Folder(spark, folder).uri

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                doc_ids, lengths, tokens = Segment.from_bytes(
                    file.read_at(entry["n_bytes"], entry["first_byte"])
                )
            offsets = lengths_to_offsets(lengths)
            token_ids = (
                to_binary_array(tokens, 4 * offsets)
                if packed
                else to_list_array(tokens.view(np.int32), offsets)
            )
            starts = entry["start"] + offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "n_tokens": np.diff(offsets),
                    "token_ids": token_ids,
                }
            )

    # Manifest rows are tiny but expensive to process, so set the partition count instead of letting Spark use data size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return (
        read_manifest(spark, uri)
        .repartitionByRange(num_partitions, "start")
        .mapInArrow(read_partition, schema)
    )


def _coalesce_segments(
    parts: Iterable[Segment], segment_tokens: int
) -> Iterator[Segment]:
    """Merge small batches of documents into segments of at least `segment_tokens` tokens. The last may be smaller."""

    def flush() -> Segment:
        doc_ids, lengths, tokens = zip(*buffer, strict=True)
        buffer.clear()
        return Segment(
            pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(tokens)
        )

    buffer = []
    for part in parts:
        buffer.append(part)
        if sum(len(segment.tokens) for segment in buffer) >= segment_tokens:
            yield flush()
    if buffer:
        yield flush()


def _write_file(uri: str, segments: Iterable[Segment]) -> list[dict]:
    """Write this task's file and return its manifest entries."""
    file_no = TaskContext.get().partitionId()
    file_name = f"tokens-{file_no:06d}-{uuid.uuid4().hex}.rans"
    fs, path = _resolve_filesystem(uri)
    fs.create_dir(path)
    entries, token_offset = [], 0
    with fs.open_output_stream(f"{path}/{file_name}") as file:
        for segment in segments:
            location = {
                "first_byte": file.tell(),
                "n_bytes": file.write(segment.to_bytes()),
                "first_token": token_offset,
            }
            counts = {"n_tokens": len(segment.tokens), "n_docs": len(segment.lengths)}
            entries.append({"file": file_name, "file_no": file_no} | location | counts)
            token_offset += len(segment.tokens)
    return entries


def _checksum(data: bytes) -> bytes:
    return zlib.crc32(data).to_bytes(_CHECKSUM_BYTES, "little")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
