"""Most-significant-digit (MSD) radix sort of suffixes, limited to the depth needed to find duplicate windows."""

import numpy as np

from tableferry.llm.batches import find_run_starts

DIGIT_BYTES = 8


class DigitView:
    """A view of a byte array that reads a 64-bit radix digit at any byte offset."""

    def __init__(self, data: np.ndarray):
        padded = np.append(data, np.zeros(DIGIT_BYTES, np.uint8))
        self._at = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read(self, starts: np.ndarray | slice, offset: int, depth: int) -> np.ndarray:
        """Return the little-endian digit at `offset` in each suffix, masking out bytes beyond `depth`."""
        mask = (1 << 8 * min(depth - offset, DIGIT_BYTES)) - 1
        return self._at[offset:][starts] & np.uint64(mask)


def find_shared_prefixes(
    digits: DigitView, starts: np.ndarray, doc_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the suffixes that share their first `depth` bytes with a suffix from another document.

    Return their indices into `starts`, sorted by prefix, and a mask of those whose prefix also occurs under a smaller
    document id. Each pass splits the buckets by their next digit. Buckets whose digits are all equal skip the sort,
    and buckets with a single document are dropped, so the remaining buckets are exactly the duplicate windows.
    """
    indices = np.arange(len(starts))
    buckets = np.zeros(len(starts), np.int64)
    for offset in range(0, depth, DIGIT_BYTES):
        digit = digits.read(starts[indices], offset, depth)
        needs_sort = np.zeros(len(starts), bool)
        needs_sort[
            buckets[1:][(buckets[1:] == buckets[:-1]) & (digit[1:] != digit[:-1])]
        ] = True
        positions = np.flatnonzero(needs_sort[buckets])
        order = positions[np.lexsort((digit[positions].byteswap(), buckets[positions]))]
        indices[positions], digit[positions] = indices[order], digit[order]

        bucket_starts = find_run_starts(buckets, digit)
        active_doc_ids = doc_ids[indices]
        buckets = np.repeat(
            np.arange(len(bucket_starts)), np.diff(bucket_starts, append=len(indices))
        )
        min_doc_ids = np.minimum.reduceat(active_doc_ids, bucket_starts)
        is_shared = (min_doc_ids != np.maximum.reduceat(active_doc_ids, bucket_starts))[
            buckets
        ]
        indices = indices[is_shared]
        buckets = buckets[is_shared]
    return indices, doc_ids[indices] > min_doc_ids[buckets]
