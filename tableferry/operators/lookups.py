"""Skew-aware joins for enriching rows from lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tableferry.execution import (
    BROADCAST_LIMIT_BYTES,
    broadcast_if_small,
    fits_size_limit,
    materialize,
)
from tableferry.functions.keys import has_null_key
from tableferry.operators.quality import ValidationResult

ROWS_PER_SALT = 500_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_LIMIT_BYTES,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join to a lookup table with few rows per key, handling skew in `df`. Supports inner, left, semi and anti joins.

    The lookup table is broadcast if it fits within `broadcast_bytes`. Otherwise each hot key in `df` is salted
    into a number of buckets proportional to its row count, and its lookup rows are replicated to every bucket.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_size_limit(lookup_df, broadcast_bytes):
        return df.join(broadcast(lookup_df), join_keys, how)

    salt_counts = df.groupBy(*join_keys).agg(
        ceil(count("*") / rows_per_salt).alias("_parts")
    )
    hot_keys = broadcast_if_small(materialize(salt_counts.where(col("_parts") > 1)))
    num_salts = coalesce("_parts", lit(1))
    row_hash = xxhash64(to_json(struct("*")))
    # Null keys never match, so they can be spread across all partitions.
    salt = when(has_null_key(join_keys), row_hash).otherwise(pmod(row_hash, num_salts))
    salted_df = df.join(hot_keys, join_keys, "left").withColumn("_salt", salt)
    replicated_df = lookup_df.join(hot_keys, join_keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(
        replicated_df.drop("_parts"), [*join_keys, "_salt"], how
    ).drop("_parts", "_salt")


def enrich(
    df: DataFrame, lookup_df: DataFrame, on: str, reason: str
) -> ValidationResult:
    """Join to a lookup table with at most one row per key, and reject unmatched rows.

    Calls can be chained: the accepted rows of one lookup can supply the join key for the next.
    """
    joined_df = materialize(
        join_lookup(
            df, materialize(lookup_df.withColumn("_found", lit(True))), on, "left"
        )
    )
    unmatched_df = joined_df.where(isnull("_found")).select(
        *df.columns, lit(reason).alias("reason")
    )
    return ValidationResult(joined_df.where("_found").drop("_found"), unmatched_df)
