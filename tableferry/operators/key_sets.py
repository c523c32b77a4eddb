"""Split a large table by the keys of a batch without shuffling the rows that the batch does not affect.

Small key sets are broadcast directly. For larger ones, a split-block Bloom filter (Putze, Sanders and Singler, 2007) is
built in one aggregation and broadcast instead. It uses two bytes per key regardless of key length, capped at
`MAX_FILTER_BYTES`. Only rows that pass the filter are shuffled: true matches, plus about 0.1% of the other rows.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tableferry.execution import (
    BROADCAST_LIMIT_BYTES,
    fits_size_limit,
    is_small_by_file_size,
    stage,
)
from tableferry.specs import quoted, unique_column_name

MAX_FILTER_BYTES = 128 << 20

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
_BITS_PER_KEY = 16
# Below this many bits per key, the false positive rate exceeds 50% and the filter is not worth broadcasting.
_MIN_BITS_PER_KEY = 3


class KeySet:
    """The join keys of a batch. The batch must be deterministic across reads. Keys containing a null never match.

    `matching` and `others` split a table exactly. `candidates` and `ruled_out` split it without a shuffle, for
    callers that can tolerate false positives.
    """

    def __init__(
        self,
        batch_df: DataFrame,
        key: Sequence[str],
        broadcast_bytes: int | None = None,
        filter_bytes: int = MAX_FILTER_BYTES,
    ):
        broadcast_limit = (
            BROADCAST_LIMIT_BYTES if broadcast_bytes is None else broadcast_bytes
        )
        self._key = list(key)
        self._keys = batch_df.select(*map(quoted, key))
        self._is_small = is_small_by_file_size(
            batch_df, broadcast_limit
        ) or fits_size_limit(self._keys, broadcast_limit)
        self._blocks = (
            0 if self._is_small else _block_count(self._keys.count(), filter_bytes)
        )
        if self._blocks:
            words = (
                bit_or(mask).alias(f"word_{index}")
                for index, mask in enumerate(self._masks())
            )
            self._filter = stage(
                self._keys.groupBy(self._block().alias("block")).agg(*words)
            )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return the rows that may match a key. False positives are possible, but false negatives are not."""
        return (
            self._joined(rows, "semi")
            if self._is_small
            else self._probed(rows, passing=True)
        )

    def ruled_out(self, rows: DataFrame) -> DataFrame:
        """Return the rows that `candidates` excludes."""
        return (
            self._joined(rows, "anti")
            if self._is_small
            else self._probed(rows, passing=False)
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match a key (semi join)."""
        return (
            self.candidates(rows)
            if self._is_small
            else self._confirmed(rows, found=True)
        )

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match no key (anti join)."""
        excluded_df = self.ruled_out(rows)
        return (
            excluded_df
            if self._is_small
            else self._confirmed(rows, found=False).union(excluded_df)
        )

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(broadcast(self._keys), self._key, how).select(
            *map(quoted, rows.columns)
        )

    def _probed(self, rows: DataFrame, passing: bool) -> DataFrame:
        # Equal values of different types hash differently, so skip the filter if the key types differ.
        if (
            not self._blocks
            or rows.select(*map(quoted, self._key)).dtypes != self._keys.dtypes
        ):
            return rows if passing else rows.limit(0)
        filter_cols = [
            unique_column_name(rows.columns, name) for name in self._filter.columns
        ]
        block, *words = map(col, filter_cols)
        may_match = reduce(
            and_,
            (
                word.bitwiseAND(mask) != 0
                for word, mask in zip(words, self._masks(), strict=True)
            ),
        )
        probed_df = rows.join(
            broadcast(self._filter.toDF(*filter_cols)), self._block() == block, "left"
        )
        return probed_df.where(coalesce(may_match, lit(False)) == passing).drop(
            *filter_cols
        )

    def _confirmed(self, rows: DataFrame, found: bool) -> DataFrame:
        # Use a left join: Spark would push a semi or anti join below the Bloom filter probe and shuffle every row.
        flag_col = unique_column_name(rows.columns, "found")
        joined_df = self.candidates(rows).join(
            self._keys.distinct().withColumn(flag_col, lit(True)), self._key, "left"
        )
        return joined_df.where(isnotnull(flag_col) == found).select(
            *map(quoted, rows.columns)
        )

    def _block(self) -> Column:
        return pmod(xxhash64(*map(quoted, self._key)), lit(self._blocks))

    def _masks(self) -> list[Column]:
        """Return a single-bit mask for each word in a block, each selected by six bits of a second hash."""
        key_hash = xxhash64(xxhash64(*map(quoted, self._key)))
        one = lit(1).cast("bigint")
        bit_offsets = (
            shiftright(key_hash, 6 * word).bitwiseAND(63).cast("int")
            for word in range(_WORDS_PER_BLOCK)
        )
        return [
            call_function("shiftleft", one, bit_offset) for bit_offset in bit_offsets
        ]


def _block_count(num_keys: int, filter_bytes: int) -> int:
    num_blocks = min(
        math.ceil(num_keys * _BITS_PER_KEY / _BLOCK_BITS),
        filter_bytes * 8 // _BLOCK_BITS,
    )
    return num_blocks if num_blocks * _BLOCK_BITS >= num_keys * _MIN_BITS_PER_KEY else 0
