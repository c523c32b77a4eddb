"""Assign consecutive ids across a table without shuffling it into a single partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from tableferry.execution import materialize

# `monotonically_increasing_id` stores the row index in the lower bits and the partition id in the upper bits.
_ROW_BITS = 33


def assign_ids(
    df: DataFrame, order: Sequence[str], id_col: str, first: int = 1
) -> DataFrame:
    """Assign consecutive ids starting at `first`, sorted by the `order` columns, which must have no ties."""
    return number_sorted_rows(df.orderBy(*order), id_col, first)


def number_sorted_rows(df: DataFrame, id_col: str, first: int = 1) -> DataFrame:
    """Assign consecutive ids to sorted rows. Only filters and explodes may have been applied since the sort.

    Each id is the row's index within its partition plus the partition's cumulative offset. The rows are
    materialized before counting, because recomputing a sort may produce different partition boundaries.
    """
    indexed_df = materialize(df.withColumn("_slot", monotonically_increasing_id()))
    partition_id = shiftright("_slot", _ROW_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=first
    )
    offset = get(
        from_json(lit(json.dumps(list(offsets))), "array<bigint>"), partition_id
    )
    row_index = col("_slot").bitwiseAND(2**_ROW_BITS - 1)
    return indexed_df.withColumn(id_col, offset + row_index).drop("_slot")
