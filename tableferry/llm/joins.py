"""Skew-aware joins on corpus-derived keys, where a single hot key may account for a third of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tableferry.execution import broadcast_if_small, stage
from tableferry.operators.lookups import ROWS_PER_SALT, join_lookup

# These lookup tables grow with the corpus and several are in memory at once, so only very small ones are broadcast.
BROADCAST_BYTES = 1 << 20


def join_skewed(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with few rows per key, broadcasting it if small and salting the hot keys otherwise."""
    return join_lookup(df, lookup, on, how, broadcast_bytes=BROADCAST_BYTES)


def with_group_minimum(
    df: DataFrame,
    key_cols: Sequence[str],
    value: Column,
    output_col: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return the rows whose key occurs more than once, with the minimum `value` for that key as `output_col`.

    Rows are partially aggregated before the shuffle, and the per-key counts set the number of salts for the join.
    """
    key_stats = df.groupBy(*key_cols).agg(
        F.min(value).alias(output_col), count("*").alias("_rows")
    )
    num_salts = ceil(col("_rows") / rows_per_salt).alias("_parts")
    groups = stage(
        key_stats.where(col("_rows") > 1).select(*key_cols, output_col, num_salts)
    )
    hot_keys = broadcast_if_small(groups.where(col("_parts") > 1).drop(output_col))
    salt = pmod(xxhash64(value), coalesce("_parts", lit(1)))
    salted = (
        df.join(hot_keys, list(key_cols), "left")
        .withColumn("_salt", salt)
        .drop("_parts")
    )
    replicated = groups.select(
        *key_cols, output_col, explode_salts("_parts").alias("_salt")
    )
    return salted.join(replicated, [*key_cols, "_salt"]).drop("_salt")


def explode_salts(num_salts_col: str) -> Column:
    """Replicate each row once per salt, from 0 up to but excluding the value of `num_salts_col`."""
    return explode(sequence(lit(0).cast("bigint"), col(num_salts_col) - 1))


def deterministic_salt(num_salts_col: str, *hash_cols: Column | str) -> Column:
    """Hash `hash_cols` to a salt below the value of `num_salts_col`. The salt is stable if the row is recomputed."""
    return pmod(xxhash64(*hash_cols), col(num_salts_col))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Prefix `candidate` with underscores until it does not collide with any column of `df`."""
    existing = {name.lower() for name in df.columns}
    while candidate in existing:
        candidate = f"_{candidate}"
    return candidate
