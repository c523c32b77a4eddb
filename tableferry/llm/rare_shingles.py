"""Prefix filtering on rare shingles, to split groups of similar texts such as pages generated from one template.

Sort the shingles of every set in one global order, rarest first. Two sets that match at a threshold `t` share at least
`t` of the larger set and `2t / (1 + t)` of the smaller, so their first common shingle lies within a long prefix of
each, and within a short prefix of the smaller (Xiao, Wang, Lin and Yu, 2008). Only texts whose prefixes overlap need to
be compared. Template shingles appear in the short prefix only for texts with so little other content that they match
anyway.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    explode,
    row_number,
    when,
    xxhash64,
)

from tableferry.execution import stage
from tableferry.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    lengths_to_offsets,
    slice_batches,
)
from tableferry.llm.crowds import ShingleSetsFn
from tableferry.llm.joins import join_skewed


def regroup_by_rare_shingles(
    members: DataFrame, texts: DataFrame, shingle_fn: ShingleSetsFn, threshold: Fraction
) -> DataFrame:
    """Reassign members to candidate groups by prefix filtering.

    Any two matching members from different components share a group in which at least one has `asks` set, meaning
    that one of the group's shingles is in its short prefix. A shingle's `leader` is the smallest `doc_id` with `asks`
    set for it. Shingles with the same leader form one group, so a pair is not compared once per shared shingle.

    Args:
        members: Distinct rows with `doc_id` and `component`.
        texts: The `text` and `fingerprint` of each `doc_id`. An id may have several texts.
        shingle_fn: Function that converts texts to shingle sets.
        threshold: Minimum similarity for a match.

    Returns:
        The member columns plus `leader` and `asks`, one row per member and group. Members with no candidate match
        are omitted.
    """
    documents = texts.join(members.select("doc_id", "component").distinct(), "doc_id")
    prefixes = stage(
        _shared_prefix_shingles(_explode_shingles(documents, shingle_fn), threshold)
    )
    leader_id = F.min(when(col("asks"), col("doc_id")))
    spans_components = F.min("component") < F.max("component")
    leaders = stage(
        prefixes.groupBy("shingle")
        .agg(when(spans_components, leader_id).alias("leader"))
        .dropna()
    )
    assignments = (
        join_skewed(prefixes, leaders, "shingle")
        .groupBy("leader", "doc_id")
        .agg(bool_or("asks").alias("asks"))
    )
    return members.join(assignments, "doc_id")


def _explode_shingles(documents: DataFrame, shingle_fn: ShingleSetsFn) -> DataFrame:
    """Return one row per text and `shingle`, with the set `size`. `variant` distinguishes texts with the same id."""
    input_df = documents.select(
        "doc_id", "component", xxhash64("fingerprint").alias("variant"), "text"
    )
    schema = "doc_id bigint, component bigint, variant bigint, shingles array<bigint>"

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            shingle_sets = shingle_fn(batch["text"])
            list_array = to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                lengths_to_offsets(np.array([len(s) for s in shingle_sets])),
            )
            yield batch.drop_columns("text").append_column("shingles", list_array)

    shingled_df = stage(
        input_df.mapInArrow(shingle_batches, schema).withColumn(
            "size", F.size("shingles").cast("bigint")
        )
    )
    return shingled_df.withColumn("shingle", explode("shingles")).drop("shingles")


def _shared_prefix_shingles(shingles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the long-prefix shingles that also occur in another text. `asks` flags those in the short prefix."""
    counts = stage(
        shingles.groupBy("shingle")
        .agg(count("*").alias("owners"))
        .where(col("owners") > 1)
    )
    frequency_window = Window.partitionBy("doc_id", "variant").orderBy(
        desc("owners"), "shingle"
    )
    # `most` is an upper bound on the overlap of two texts whose first common shingle is this one.
    ranked = join_skewed(shingles, counts, "shingle").withColumn(
        "most", row_number().over(frequency_window)
    )
    max_overlap = col("most").cast("bigint")
    size = col("size")
    numerator = threshold.numerator
    denominator = threshold.denominator
    in_short_prefix = (
        max_overlap * (denominator + numerator) >= 2 * numerator * size
    ).alias("asks")
    return ranked.where(max_overlap * denominator >= numerator * size).select(
        "shingle", "doc_id", "component", in_short_prefix
    )
