"""Compare a hot group of near-duplicates with other candidate documents without an all-pairs comparison.

A hot group (`crowd`), such as pages generated from one template, has a core: the shingles found in most of its members.
The overlap between an outside document (`visitor`) and a member is at most the visitor's overlap with the core plus
the member's shingles that are neither in the core nor unique to that member. The match condition therefore splits into
two terms, one per side, whose sum must be non-negative. Both sides are binned by their term, and tiles are generated
only for bin pairs that can satisfy the condition. Pruning causes no false negatives, whichever core is chosen.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    isnull,
    lit,
    row_number,
    when,
    xxhash64,
)

from tableferry.execution import stage
from tableferry.llm.batches import SLICE_BYTES, slice_batches
from tableferry.llm.joins import explode_salts, join_skewed, deterministic_salt

TILE_KEY = ("crowd", "visitor_bin", "member_bin", "visitor_block", "member_block")

ShingleSetsFn = Callable[[pa.Array | pa.ChunkedArray], list[np.ndarray]]

_CORE_SAMPLE_SIZE = 15
_BINS_PER_CORE = 50


def find_hot_groups(members: DataFrame, block_weight: int) -> DataFrame:
    """Return each `(leader, component)` whose `asks` rows and remaining group rows both exceed `block_weight`."""
    component_weights = (
        members.where("asks")
        .groupBy("leader", "component")
        .agg(F.sum("weight").alias("weight"))
    )
    group_weights = members.groupBy("leader").agg(F.sum("weight").alias("total"))
    large_components = component_weights.where(col("weight") > block_weight).join(
        group_weights, "leader"
    )
    return large_components.where(col("total") - col("weight") > block_weight).select(
        "leader", "component"
    )


def seats_around_crowds(
    members: DataFrame,
    crowds: DataFrame,
    texts: DataFrame,
    sets: ShingleSetsFn,
    threshold: Fraction,
    block_weight: int,
) -> DataFrame:
    """Assign documents to tiles, pairing each hot group member with every possible outside match under its `leader`.

    Args:
        members: Rows of `leader`, `doc_id`, `component`, `weight`, and the number of `private` shingles.
        crowds: The output of `find_hot_groups` for `members`.
        texts: The `text` and `n_shingles` of each `doc_id`.
        sets: Function that converts texts to shingle sets.
        threshold: The minimum similarity for a match.
        block_weight: The target weight of one side of a tile.
    """
    flagged = join_skewed(
        members,
        crowds.withColumn("in_crowd", lit(True)),
        ["leader", "component"],
        "left",
    )
    paired = join_skewed(flagged, crowds.toDF("leader", "crowd"), "leader")
    # Compare each pair of hot groups in one direction only.
    eligible = paired.where(isnull("in_crowd") | (col("component") <= col("crowd")))
    candidates = stage(
        eligible.select("crowd", "doc_id", "component", "weight", "private").distinct()
    )
    is_visitor = col("component") != col("crowd")
    cores = stage(_compute_core_shingles(candidates.where(~is_visitor), texts, sets))
    overlaps = _with_core_overlap(
        join_skewed(candidates.join(texts, "doc_id"), cores, "crowd"), sets
    )

    size = col("n_shingles")
    numerator = threshold.numerator
    denominator = threshold.denominator
    overlap_bound = when(is_visitor, col("in_core")).otherwise(
        size - col("in_core") - col("private")
    )
    term = overlap_bound * (denominator + numerator) - size * numerator
    bin_index = floor(term * _BINS_PER_CORE / (denominator * (col("core_size") + 1)))
    binned = stage(
        overlaps.withColumns({"asks": is_visitor, "term": term, "bin": bin_index})
    )
    bins = binned.groupBy("asks", "crowd", "bin").agg(
        F.max("term"), ceil(F.sum("weight") / block_weight)
    )
    side_filters = {"visitor": col("asks"), "member": ~col("asks")}
    visitor_bins, member_bins = (
        bins.where(is_side)
        .drop("asks")
        .toDF("crowd", f"{side}_bin", f"{side}_term", f"{side}_blocks")
        for side, is_side in side_filters.items()
    )
    bin_pairs = stage(
        visitor_bins.join(member_bins, "crowd").where("visitor_term + member_term >= 0")
    )

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        side_df = binned.where(side_filters[side]).withColumnRenamed(
            "bin", f"{side}_bin"
        )
        joined = join_skewed(side_df, bin_pairs, ["crowd", f"{side}_bin"])
        salted = joined.withColumn(
            f"{side}_block", deterministic_salt(f"{side}_blocks", "doc_id")
        )
        return salted.withColumn(
            f"{other_side}_block", explode_salts(f"{other_side}_blocks")
        )

    return assign_tiles("visitor", "member").unionByName(
        assign_tiles("member", "visitor")
    )


def _compute_core_shingles(
    members: DataFrame, texts: DataFrame, sets: ShingleSetsFn
) -> DataFrame:
    """Return the shingles found in a majority of sampled members, and in at least two so that none is private."""

    def select_majority_shingles(group: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            np.concatenate(sets(group["text"])), return_counts=True
        )
        return pa.table(
            {
                "crowd": group["crowd"][:1],
                "core": [shingles[counts > max(len(group) // 2, 1)].tobytes()],
            }
        )

    sample_rank = row_number().over(
        Window.partitionBy("crowd").orderBy(xxhash64("doc_id"))
    )
    sample = members.select("crowd", "doc_id", sample_rank.alias("turn")).where(
        col("turn") <= _CORE_SAMPLE_SIZE
    )
    return (
        sample.join(texts, "doc_id")
        .groupBy("crowd")
        .applyInArrow(select_majority_shingles, "crowd bigint, core binary")
    )


def _with_core_overlap(rows: DataFrame, sets: ShingleSetsFn) -> DataFrame:
    """Replace `text` and `core` with `core_size` and `in_core`, the number of shingles they have in common."""
    output_template = rows.drop("text", "core").withColumns(
        dict.fromkeys(("core_size", "in_core"), col("n_shingles"))
    )
    columns = output_template.columns

    def count_overlaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            cores = [
                np.frombuffer(core, np.uint64) for core in batch["core"].to_pylist()
            ]
            overlaps = [
                len(np.intersect1d(*pair, True))
                for pair in zip(sets(batch["text"]), cores, strict=True)
            ]
            counts = pa.array(map(len, cores), pa.int64()), pa.array(
                overlaps, pa.int64()
            )
            yield pa.record_batch(
                [*batch.select(columns[:-2]).columns, *counts], names=columns
            )

    return rows.mapInArrow(count_overlaps, output_template.schema)
