"""Compact encoding for shuffling all fixed-length windows of a corpus at a few bytes per window.

A window's anchor is its minimizer: the short substring with the lowest hash. Equal windows have equal anchors, so the
anchor can serve as the first digit of a radix sort. Consecutive windows usually share an anchor and are shuffled
together as one contiguous byte range, called a stretch (a super-k-mer in the minimizer literature).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from tableferry.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from tableferry.llm.hyperminhash import mix64
from tableferry.llm.radix import DIGIT_BYTES, DigitView, find_shared_prefixes

# The byte range of a stretch in its document, and the offset of its anchor within the stretch. A window may also
# represent overlapping or adjacent duplicates that follow it; `echo` is the number of extra bytes they cover.
LOCATION_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("anchor", "<i4"),
        ("echo", "<i4"),
    ]
)

_WINDOWS_PER_STEP = 1 << 15
_ODD_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class Stretches(NamedTuple):
    """A batch of stretches: their locations (`places`) and concatenated bytes (`data`)."""

    places: np.ndarray
    data: np.ndarray

    @classmethod
    def join(cls, batches: Sequence["Stretches"]) -> "Stretches":
        """Concatenate one or more batches of stretches."""
        return cls(*map(np.concatenate, zip(*batches, strict=True)))

    @classmethod
    def unpack(cls, payload: bytes) -> "Stretches":
        """Deserialize a payload produced by `pack`."""
        raw = np.frombuffer(zstandard.decompress(payload[4:]), np.uint8)
        count = int.from_bytes(payload[:4], "little")
        byte_planes = raw[: count * LOCATION_DTYPE.itemsize].reshape(
            LOCATION_DTYPE.itemsize, count
        )
        return cls(
            byte_planes.T.copy().view(LOCATION_DTYPE).ravel(), raw[byte_planes.size :]
        )

    def pack(self) -> bytes:
        """Serialize to one compressed payload. Locations are transposed into byte planes, which compress better."""
        byte_planes = self.places.view(np.uint8).reshape(-1, LOCATION_DTYPE.itemsize).T
        compressor = zstandard.ZstdCompressor(level=1).compressobj(
            byte_planes.size + len(self.data)
        )
        location_bytes = compressor.compress(byte_planes.tobytes()) + compressor.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
        return (
            len(self.places).to_bytes(4, "little")
            + location_bytes
            + compressor.compress(self.data)
            + compressor.flush()
        )

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each stretch in `data`, followed by the end offset of the last."""
        return lengths_to_offsets(self.places["length"])

    def take(self, indices: np.ndarray) -> "Stretches":
        """Return the stretches at `indices`, in that order."""
        return Stretches(
            self.places.take(indices),
            flatten_bytes(to_binary_array(self.data, self.offsets).take(indices))[0],
        )


@dataclass(frozen=True)
class ByteWindows:
    """Extracts, hashes and compares sliding windows of `length` bytes over documents.

    Ids that differ only in their lowest `variant_bits` bits identify variants of the same document.
    """

    length: int
    variant_bits: int = 0

    @property
    def anchor_length(self) -> int:
        """The anchor size in bytes: long enough for high cardinality, short enough for many windows to share one."""
        return max(self.length // 4, min(self.length, 4))

    def cut(self, doc_ids: pa.Array, texts: pa.Array) -> Iterator[Stretches]:
        """Split texts into stretches that contain every window exactly once, yielding batches of bounded size."""
        data, offsets = flatten_bytes(texts)
        boundaries = np.sort(np.concatenate([offsets, offsets - self.length + 1]))
        for chunk_start in range(0, len(data) - self.length + 1, _WINDOWS_PER_STEP):
            chunk = data[
                chunk_start : chunk_start + _WINDOWS_PER_STEP + self.length - 1
            ]
            anchors = self._anchors(chunk)
            is_start = np.append(True, anchors[1:] != anchors[:-1])
            is_start[
                boundaries[
                    slice(
                        *np.searchsorted(
                            boundaries, [chunk_start, chunk_start + len(anchors)]
                        )
                    )
                ]
                - chunk_start
            ] = True
            starts = np.flatnonzero(is_start)
            lengths = np.diff(starts, append=len(anchors)) + self.length - 1
            rows = np.searchsorted(offsets, chunk_start + starts, "right") - 1
            in_bounds = chunk_start + starts + self.length <= offsets[rows + 1]
            starts = starts[in_bounds]
            lengths = lengths[in_bounds]
            rows = rows[in_bounds]
            fields = (
                doc_ids.to_numpy()[rows],
                chunk_start + starts - offsets[rows],
                lengths,
                anchors[starts] - starts,
            )
            yield Stretches(
                _places(*fields), _gather_byte_ranges(chunk, starts, lengths)
            )

    def anchor_keys(self, stretches: Stretches) -> np.ndarray:
        """Hash the anchor of each stretch."""
        starts = stretches.offsets[:-1] + stretches.places["anchor"]
        return mix64(
            _hash_windows(DigitView(stretches.data), starts, self.anchor_length)
        )

    def window_keys(self, windows: Stretches) -> np.ndarray:
        """Hash the first window of each stretch."""
        return mix64(
            _hash_windows(DigitView(windows.data), windows.offsets[:-1], self.length)
        )

    def singles(self, stretches: Stretches) -> Stretches:
        """Explode stretches into one stretch per window."""
        counts = stretches.places["length"] - self.length + 1
        window_offsets = concat_ranges(0, counts)
        parents = np.repeat(stretches.places, counts)
        locations = _places(
            parents["doc_id"],
            parents["start"] + window_offsets,
            self.length,
            parents["anchor"] - window_offsets,
        )
        starts = np.repeat(stretches.offsets[:-1], counts) + window_offsets
        return Stretches(
            locations, _gather_byte_ranges(stretches.data, starts, locations["length"])
        )

    def collapsed(self, windows: Stretches) -> Stretches:
        """Deduplicate equal windows that overlap or are adjacent, as in a run of one byte, keeping the first.

        The input must be single-window stretches ordered by document and position.
        """
        order = np.argsort(self.window_keys(windows), kind="stable")
        locations = windows.places.take(order)
        texts = windows.data.reshape(-1, self.length)[order]
        is_contiguous = (np.diff(locations["doc_id"]) == 0) & (
            np.diff(locations["start"]) <= self.length
        )
        run_starts = np.flatnonzero(
            np.append(True, ~is_contiguous | (texts[1:] != texts[:-1]).any(axis=1))
        )
        extra_lengths = (
            np.maximum.reduceat(locations["start"], run_starts)
            - locations["start"][run_starts]
        )
        input_order = np.argsort(order[run_starts])
        deduplicated = windows.take(order[run_starts][input_order])
        deduplicated.places["echo"] = extra_lengths[input_order]
        return deduplicated

    def repeats(self, stretches: Stretches) -> tuple[np.ndarray, np.ndarray]:
        """Find runs of windows that also occur under a smaller document id. Return their locations and stretch indices.

        Equal windows have their anchor at the same offset, so each anchor offset is sorted separately. Each sort has
        at most one window per stretch, regardless of how much text is duplicated.
        """
        digits = DigitView(stretches.data)
        n_offsets = self.length - self.anchor_length + 1
        doc_ids = stretches.places["doc_id"] >> self.variant_bits
        max_offsets = stretches.places["anchor"].copy()
        min_offsets = max_offsets - (stretches.places["length"] - self.length)
        anchors = stretches.offsets[:-1] + max_offsets
        is_duplicate = np.zeros((len(doc_ids), n_offsets + 2), bool)

        # Every window contains its anchor plus `half` bytes before or after it. Few of these seeds are duplicated,
        # so use them to prefilter candidates.
        half = n_offsets // 2
        for offset_range in (range(half), range(half, n_offsets)):
            rows = np.flatnonzero(
                (max_offsets >= offset_range.start) & (min_offsets < offset_range.stop)
            )
            seed_starts = anchors[rows] - offset_range.start
            candidates = rows[
                find_shared_prefixes(
                    digits, seed_starts, doc_ids[rows], self.anchor_length + half
                )[0]
            ]
            for offset in offset_range if len(candidates) else ():
                rows = candidates[
                    (min_offsets[candidates] <= offset)
                    & (offset <= max_offsets[candidates])
                ]
                matches, in_earlier_doc = find_shared_prefixes(
                    digits, anchors[rows] - offset, doc_ids[rows], self.length
                )
                rows = rows[matches[in_earlier_doc]]
                is_duplicate[rows, 1 + max_offsets[rows] - offset] = True

        rows, boundaries = np.nonzero(is_duplicate[:, 1:] != is_duplicate[:, :-1])
        parents = stretches.places.take(rows[::2])
        run_starts = boundaries[::2]
        counts = boundaries[1::2] - boundaries[::2]
        lengths = counts + self.length - 1 + parents["echo"]
        return (
            _places(
                parents["doc_id"],
                parents["start"] + run_starts,
                lengths,
                parents["anchor"] - run_starts,
            ),
            rows[::2],
        )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the position of each window's anchor, choosing the leftmost on hash ties.

        Uses a sliding minimum whose width doubles at each step.
        """
        count = len(data) - self.anchor_length + 1
        n_candidates = self.length - self.anchor_length + 1
        minima = _hash_windows(
            DigitView(data), slice(count), self.anchor_length
        ) >> 32 << 32 | np.arange(count, dtype=np.uint64)
        width = 1
        while step := min(width, n_candidates - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima.astype(np.int32)


def merge_adjacent_windows(windows: np.ndarray) -> np.ndarray:
    """Merge each run of windows with consecutive start offsets into a single location."""
    run_starts = find_run_starts(
        windows["doc_id"], windows["start"] - np.arange(len(windows))
    )
    merged = windows.take(run_starts)
    merged["length"] = (
        np.maximum.reduceat(windows["start"] + windows["length"], run_starts)
        - merged["start"]
    )
    return merged


def _places(*fields: np.ndarray | int) -> np.ndarray:
    locations = np.empty(len(fields[0]), LOCATION_DTYPE)
    for name, values in zip(LOCATION_DTYPE.names, (*fields, 0), strict=True):
        locations[name] = values
    return locations


def _hash_windows(
    digits: DigitView, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    hashes = np.uint64(length)
    for offset in range(0, length, DIGIT_BYTES):
        hashes = (
            digits.read(starts, offset, length) + (hashes ^ hashes >> 32)
        ) * _ODD_MULTIPLIER
    return hashes


def _gather_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Concatenate the bytes of short, possibly overlapping ranges."""
    width = int(lengths.max(initial=1))
    rows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    return rows[np.arange(width, dtype=np.int32) < lengths.astype(np.int32)[:, None]]
