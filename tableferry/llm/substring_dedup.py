"""Exact substring deduplication: remove long substrings seen in an earlier document, using a depth-limited suffix sort.

The leading digits of the sort are shuffles that partition windows into buckets by anchor (see `stretches`). Each
shuffle fans out at most `FAN_OUT` ways, so that a task's payloads stay large enough to compress. A single task then
sorts each bucket on the raw bytes (see `radix`). Hashes are only used to choose the bucket, so the result is exact.

To handle skew, an anchor is treated as hot if a count over the whole corpus shows it would fill a bucket on its own.
Periodic runs of its windows are collapsed to one period. The remaining windows are sorted and deduplicated within each
task, keeping those from the first document that contains each, and are then partitioned by their full contents.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, length, lit

from tableferry.execution import stage
from tableferry.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    find_run_starts,
    slice_batches,
)
from tableferry.llm.hyperminhash import mix64
from tableferry.llm.identity import with_text_ids
from tableferry.llm.spans import total_span_length, merge_spans, spans_or_empty
from tableferry.llm.stretches import Stretches, ByteWindows, merge_adjacent_windows

WINDOW_BYTES = 50
BUCKET_WINDOWS = 4 << 20
FAN_OUT = 512

_PAYLOAD_SCHEMA = "bucket int, sender int, parcel binary"
_WINDOWS_PER_CHUNK = 20
_BUCKETS_PER_RELAY = 16
_ROUTING_BATCH_BYTES = 16 << 20
_HOT_ANCHOR_MIN_UNITS = 20
_MAX_HOT_ANCHORS = 1_000_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def find_repeated_byte_spans(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    bucket_windows: int = BUCKET_WINDOWS,
    fan_out: int = FAN_OUT,
    variant_bits: int = 0,
) -> DataFrame:
    """Return `doc_id` and the UTF-8 byte `spans` covered by windows that also occur in a document with a smaller id.

    Windows never cross document boundaries, and repeats within a document are ignored. `bucket_windows` and `fan_out`
    control task size and do not affect the result. Each `doc_id` must map to a single text; use `with_text_ids` to
    generate such ids and their `variant_bits`.
    """
    spark = docs.sparkSession
    windows = ByteWindows(window_bytes, variant_bits)
    texts = docs.select(
        col("doc_id").cast("bigint"), col("text").cast("binary")
    ).dropna()
    total_bytes = texts.select(F.sum(length("text"))).first()[0] or 0
    hot_anchors, num_hot_windows = _find_hot_anchors(texts, windows, bucket_windows)
    # A window that is shuffled individually costs as much as a whole chunk.
    estimated_load = total_bytes + num_hot_windows * _WINDOWS_PER_CHUNK
    num_buckets = max(
        math.ceil(estimated_load / bucket_windows),
        min(spark.sparkContext.defaultParallelism, fan_out),
    )
    buckets_per_payload = 1
    while buckets_per_payload * fan_out < num_buckets:
        buckets_per_payload *= fan_out

    router = BucketRouter(windows, hot_anchors, num_buckets, buckets_per_payload)
    # Row order determines which copy of a hot window is shuffled, so sort to make task retries deterministic.
    payloads = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        router.deal_texts, _PAYLOAD_SCHEMA
    )
    while router.width > 1:
        relay_key = col("sender") % math.ceil(router.width / _BUCKETS_PER_RELAY)
        router = replace(router, width=router.width // fan_out)
        shuffled = payloads.repartition("bucket", relay_key).sortWithinPartitions(
            "bucket"
        )
        payloads = shuffled.mapInArrow(router.deal_parcels, _PAYLOAD_SCHEMA)

    num_partitions = min(
        num_buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    duplicate_ranges = (
        payloads.repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _find_bucket_duplicates(bucket, windows),
            "doc_id bigint, start int, end int",
        )
    )
    with _release_shuffle_files(spark):
        return stage(merge_spans(duplicate_ranges))


def dedup_substrings(
    docs: DataFrame, window_bytes: int = WINDOW_BYTES, **size_options: int
) -> DataFrame:
    """Remove repeated substrings, returning `doc_id`, `n_bytes`, `spans`, `kept` and `n_removed` for each row.

    `spans` comes from `find_repeated_byte_spans`, and `kept` holds the remaining bytes. Windows are matched against
    the original input, not the deduplicated output. Null text is treated as empty, and text shorter than a window is
    unchanged. A span may split a multi-byte character, so `kept` is binary. Different texts that share an id are each
    compared with documents that have smaller ids, never with each other.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    docs_with_ids, variant_bits = with_text_ids(
        docs.select("doc_id", "text"), "text_id"
    )
    texts = docs_with_ids.select(col("text_id").alias("doc_id"), "text")
    repeated_spans = find_repeated_byte_spans(
        texts, window_bytes, variant_bits=variant_bits, **size_options
    )
    joined = docs_with_ids.join(
        repeated_spans.withColumnRenamed("doc_id", "text_id"), "text_id", "left"
    )
    n_bytes = length(text_bytes).cast("bigint")
    spans = spans_or_empty(col("spans"))
    df = joined.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        spans.alias("spans"),
        text_bytes.alias("kept"),
    )
    return df.mapInArrow(_remove_byte_spans, df.schema).withColumn(
        "n_removed", total_span_length("spans")
    )


@dataclass(frozen=True)
class BucketRouter:
    """One pass of routing chunks (`Stretches`) to buckets. After the pass, `width` buckets still share each payload."""

    windows: ByteWindows
    crowded: np.ndarray
    buckets: int
    width: int

    def deal_texts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run the first routing pass. Known duplicates are sent to a negative bucket id, as positions only."""
        parts = (
            self._split_crowded(part)
            for batch in batches
            for part in self.windows.cut(*batch.columns)
        )
        for chunks in _coalesce_chunks(parts):
            hot_rows = np.flatnonzero(self._is_crowded(chunks))
            if len(hot_rows):
                duplicates, duplicate_idx = self.windows.repeats(chunks.take(hot_rows))
                known_duplicates = Stretches(
                    merge_adjacent_windows(duplicates), chunks.data[:0]
                )
                yield _build_payload_batch(
                    {-1 - TaskContext.get().partitionId(): known_duplicates}
                )
                chunks = chunks.take(
                    np.delete(np.arange(len(chunks.places)), hot_rows[duplicate_idx])
                )
            yield self._deal(chunks)

    def deal_parcels(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Run a subsequent routing pass. Payloads of known duplicates pass through unchanged."""
        for batch in batches:
            is_known_duplicate = batch["bucket"].to_numpy() < 0
            yield batch.filter(is_known_duplicate)
            parts = (
                Stretches.unpack(batch["parcel"][row].as_py())
                for row in np.flatnonzero(~is_known_duplicate)
            )
            yield from map(self._deal, _coalesce_chunks(parts))

    def _is_crowded(self, chunks: Stretches) -> np.ndarray:
        if not len(self.crowded):
            return np.zeros(len(chunks.places), bool)
        keys = self.windows.anchor_keys(chunks)
        return (
            self.crowded.take(np.searchsorted(self.crowded, keys), mode="clip") == keys
        )

    def _split_crowded(self, chunks: Stretches) -> Stretches:
        is_hot = self._is_crowded(chunks)
        if not is_hot.any():
            return chunks
        hot_windows = self.windows.collapsed(
            self.windows.singles(chunks.take(np.flatnonzero(is_hot)))
        )
        return Stretches.join([chunks.take(np.flatnonzero(~is_hot)), hot_windows])

    def _deal(self, chunks: Stretches) -> pa.RecordBatch:
        keys = self.windows.anchor_keys(chunks)
        hot_rows = np.flatnonzero(self._is_crowded(chunks))
        keys[hot_rows] = self.windows.window_keys(chunks.take(hot_rows))
        targets = keys % self.buckets // self.width
        order = np.argsort(targets, kind="stable")
        (positions, data), targets = chunks.take(order), targets[order]
        offsets = lengths_to_offsets(positions["length"])
        runs = pairwise([*find_run_starts(targets), len(targets)])
        return _build_payload_batch(
            {
                int(targets[a]): Stretches(
                    positions[a:b], data[offsets[a] : offsets[b]]
                )
                for a, b in runs
            }
        )


def _find_hot_anchors(
    texts: DataFrame, windows: ByteWindows, bucket_windows: int
) -> tuple[np.ndarray, int]:
    """Return the sorted hot anchor keys and their estimated window count. These affect load balancing, not results.

    Each task counts every anchor and reports whole units, using stochastic rounding so that small counts are preserved
    in expectation. Nearly all counts round to zero and are never shuffled.
    """
    unit_size = max(bucket_windows // (_WINDOWS_PER_CHUNK * _HOT_ANCHOR_MIN_UNITS), 1)

    def count_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in _coalesce_chunks(
            part for batch in batches for part in windows.cut(*batch.columns)
        ):
            keys, inverse, counts = np.unique(
                windows.anchor_keys(chunks), return_inverse=True, return_counts=True
            )
            window_counts = np.bincount(
                inverse, chunks.places["length"] - windows.length + 1
            )
            rounding_noise = (
                mix64(keys + zlib.crc32(chunks.places[:1].tobytes())) % unit_size
            )
            units = (counts + rounding_noise.astype(np.int64)) // unit_size
            stats = {
                "key": keys.view(np.int64),
                "units": units,
                "windows": window_counts / counts * units * unit_size,
            }
            yield pa.record_batch(stats).filter(units > 0)

    partial_counts = texts.mapInArrow(
        count_anchors, "key bigint, units bigint, windows double"
    )
    totals = partial_counts.groupBy("key").agg(
        F.sum("units").alias("units"), F.sum("windows").alias("windows")
    )
    heavy_hitters = totals.where(col("units") >= _HOT_ANCHOR_MIN_UNITS).orderBy(
        desc("units")
    )
    hot_anchors = heavy_hitters.limit(_MAX_HOT_ANCHORS).toArrow()
    return np.sort(hot_anchors["key"].to_numpy().view(np.uint64)), int(
        hot_anchors["windows"].to_numpy().sum()
    )


def _coalesce_chunks(parts: Iterable[Stretches]) -> Iterator[Stretches]:
    buffer, buffered_bytes = [], 0
    for part in parts:
        buffer.append(part)
        buffered_bytes += len(part.data) + part.places.nbytes
        if buffered_bytes >= _ROUTING_BATCH_BYTES:
            merged = Stretches.join(buffer)
            buffer = []
            buffered_bytes = 0
            yield merged
    if buffered_bytes:
        yield Stretches.join(buffer)


def _build_payload_batch(chunks_by_bucket: dict[int, Stretches]) -> pa.RecordBatch:
    sender_ids = np.full(
        len(chunks_by_bucket), TaskContext.get().partitionId(), np.int32
    )
    payloads = pa.array(
        [chunks.pack() for chunks in chunks_by_bucket.values()], pa.binary()
    )
    return pa.record_batch(
        {
            "bucket": pa.array(list(chunks_by_bucket), pa.int32()),
            "sender": sender_ids,
            "parcel": payloads,
        }
    )


def _find_bucket_duplicates(bucket: pa.Table, windows: ByteWindows) -> pa.Table:
    chunks = Stretches.join(
        [Stretches.unpack(payload.as_py()) for payload in bucket["parcel"]]
    )
    is_known_duplicate = bucket["bucket"][0].as_py() < 0
    positions = chunks.places if is_known_duplicate else windows.repeats(chunks)[0]
    starts = positions["start"].copy()
    return pa.table(
        {
            "doc_id": positions["doc_id"].copy(),
            "start": starts,
            "end": starts + positions["length"],
        }
    )


def _remove_byte_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "kept", SLICE_BYTES):
        data, offsets = flatten_bytes(batch["kept"])
        span_counts = batch["spans"].value_lengths().to_numpy()
        doc_starts, doc_ends = np.repeat(offsets[:-1], span_counts), np.repeat(
            offsets[1:], span_counts
        )
        starts, ends = (
            np.minimum(doc_starts + endpoint.to_numpy(), doc_ends)
            for endpoint in batch["spans"].flatten().flatten()
        )
        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        kept_bytes, _ = flatten_bytes(
            to_binary_array(data, bounds).take(np.arange(0, len(bounds) - 1, 2))
        )
        removed_before = lengths_to_offsets(ends - starts)[
            lengths_to_offsets(span_counts)
        ]
        yield pa.record_batch(
            [
                *batch.columns[:-1],
                to_binary_array(kept_bytes, offsets - removed_before),
            ],
            names=batch.schema.names,
        )


@contextmanager
def _release_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the enclosed queries' shuffle files on completion instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
