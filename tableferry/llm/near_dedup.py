"""Near-duplicate detection by Jaccard similarity of word shingle sets.

1. Documents with identical shingle sets are deduplicated first. Only the smallest ID per set is processed further.
2. Documents that share an LSH band of their HyperMinHash sketches are candidates. Buckets with the same smallest
   document ID (the leader) are merged into one group, so a pair is not compared again for every band.
3. Groups are compared in tiles of bounded size: first by sketch, then on the full sets. A tile emits only the edges
   that merge two components, never all matching pairs.
4. A group too large for one tile is first compared within random blocks, which is enough to connect a large cluster of
   near duplicates. Documents still outside the main component that could match are then compared with the whole group.
5. If both a component and the rest of its group are large, a similarity bound prunes the pairs (see `crowds`).
6. A group that still has very many components is first repartitioned by its rarest shingles (see `rare_shingles`).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    isnotnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tableferry.execution import broadcast_if_small, stage
from tableferry.llm import crowds, hyperminhash, rare_shingles
from tableferry.llm.batches import SLICE_BYTES, flatten_bytes, map_texts, slice_batches
from tableferry.llm.components import connected_components, map_to_component
from tableferry.llm.joins import (
    explode_salts,
    join_skewed,
    deterministic_salt,
    with_group_minimum,
)

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
# Target weight of one side of a tile. A document's weight is its shingle count plus `_DOCUMENT_WEIGHT`.
BLOCK_WEIGHT = 1_000_000

_DOCUMENT_WEIGHT = 1000
_RANDOM_BLOCKS_PER_BLOCK = 10
# Sorting a text's shingles by rarity shuffles about as much data as replicating the text to this many blocks.
_REGROUP_REPLICATION_THRESHOLD = 8
# A pair is verified unless its estimated similarity is more than this many standard deviations below the threshold.
_ESTIMATE_MARGIN = 5.5


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest ID in the connected component) and `kept` per row.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least `threshold`, and `kept`
    marks the smallest ID in each component. A text that is null or has no words matches nothing. A row with a null ID
    has no component and is kept. Every edge is verified; the false negative rate of LSH banding is at most about 1 in
    100,000 at the threshold, and far lower above it. `block_weight` controls task size and does not affect the result.
    """
    matcher = SimilarityMatcher(
        shingle_words, Fraction(str(threshold)).limit_denominator(10**6)
    )
    sketches = stage(matcher.sketches(docs))
    eligible = sketches.where(isnotnull("doc_id") & (col("n_shingles") > 0))
    representatives = eligible.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), first("registers")
    )
    bands = stage(
        representatives.drop("fingerprint").mapInArrow(
            matcher.bands, "doc_id bigint, band bigint"
        )
    )
    members = stage(
        with_group_minimum(bands, ["band"], col("doc_id"), "leader")
        .drop("band")
        .distinct()
    )
    components = _find_group_components(docs, members, matcher, block_weight)

    fingerprints = eligible.select("doc_id", "fingerprint")
    canonical_ids = with_group_minimum(
        fingerprints, ["fingerprint"], col("doc_id"), "original"
    ).distinct()
    rows = sketches.drop("registers").join(
        canonical_ids, ["doc_id", "fingerprint"], "left"
    )
    rows = stage(
        rows.select(
            "doc_id", "n_shingles", coalesce("original", "doc_id").alias("component_id")
        )
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return map_to_component(rows, "component_id", components).withColumn(
        "kept", is_canonical
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as `kept`, preserving all columns."""
    duplicates = find_near_duplicates(docs, shingle_words, threshold).where(
        ~col("kept")
    )
    return docs.join(duplicates.select("doc_id"), "doc_id", "left_anti")


@dataclass(frozen=True)
class SimilarityMatcher:
    """Near-duplicate matching parameters and the executor-side operations that apply them."""

    shingle_words: int
    threshold: Fraction

    def sketches(
        self, docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)
    ) -> DataFrame:
        """Compute the size, 128-bit fingerprint and sketch of each text's shingle set."""

        def compute_sketches(texts: pa.Array) -> list[pa.Array]:
            shingle_sets = self.sets(texts)
            fingerprints = [
                xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
            ]
            registers = [
                hyperminhash.compute_sketch(shingles).tobytes()
                for shingles in shingle_sets
            ]
            return [
                pa.array(map(len, shingle_sets), pa.int64()),
                pa.array(fingerprints),
                pa.array(registers),
            ]

        return map_texts(
            docs,
            compute_sketches,
            "n_shingles bigint, fingerprint binary, registers binary",
            keep,
        )

    def bands(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Expand batches of IDs and sketches into one row per document and LSH band."""
        band_width = hyperminhash.choose_band_width(float(self.threshold))
        for batch in slice_batches(batches, 1, SLICE_BYTES):
            keys = hyperminhash.compute_band_keys(
                _to_register_matrix(batch.column(1)), band_width
            )
            doc_ids = batch.column(0).to_numpy().astype(np.int64)
            yield pa.record_batch(
                {"doc_id": np.repeat(doc_ids, keys.shape[1]), "band": keys.ravel()}
            )

    def shingle_owners(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """For each batch slice, yield every shingle with its document frequency and one `doc_id` that contains it."""
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            shingle_sets = self.sets(batch["text"])
            shingles, indices, counts = np.unique(
                np.concatenate(shingle_sets), return_index=True, return_counts=True
            )
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), list(map(len, shingle_sets))
            )[indices]
            yield pa.record_batch(
                {"shingle": shingles.view(np.int64), "doc_id": doc_ids, "n": counts}
            )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Compare probe rows (`asks` is true) with all others and return just the edges needed to merge components."""
        tile = tile.sort_by([("asks", "descending")])
        labels = tile["component"].to_numpy().copy()
        sizes = tile["n_shingles"].to_numpy()
        pair_mask = self._plausible_pairs(tile, labels, sizes)
        is_candidate = pair_mask.any(axis=0)
        is_candidate[: len(pair_mask)] |= pair_mask.any(axis=1)
        edges = {"a": [], "b": []}
        if is_candidate.any():
            bitsets = _shared_shingle_bitsets(
                self.sets(tile["text"].filter(is_candidate))
            )
            bitset_rows = np.cumsum(is_candidate) - 1
        for row in np.flatnonzero(pair_mask.any(axis=1)):
            others = np.flatnonzero(pair_mask[row] & (labels != labels[row]))
            overlap = np.bitwise_count(
                bitsets[bitset_rows[others]] & bitsets[bitset_rows[row]]
            ).sum(axis=1, dtype=np.int64)
            matched_labels = set(
                labels[
                    others[self.reaches(overlap, sizes[row] + sizes[others] - overlap)]
                ].tolist()
            )
            if matched_labels:
                edges["a"] += [labels[row]] * len(matched_labels)
                edges["b"] += matched_labels
                labels[np.isin(labels, list(matched_labels))] = labels[row]
        return pa.table(
            {endpoint: pa.array(nodes, pa.int64()) for endpoint, nodes in edges.items()}
        )

    def reaches(
        self, part: np.ndarray | Column, total: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return whether `part / total` is at least the threshold, using integer arithmetic."""
        return part * self.threshold.denominator >= total * self.threshold.numerator

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        return [
            hyperminhash.hash_shingles(text, self.shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]

    def _plausible_pairs(
        self, tile: pa.Table, labels: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        sketches = _to_register_matrix(tile["registers"].combine_chunks())
        threshold = float(self.threshold)
        pair_mask = np.zeros((tile["asks"].to_numpy().sum(), len(tile)), bool)
        for row in range(min(len(pair_mask), len(tile) - 1)):
            is_eligible = (
                (labels != labels[row])
                & self.reaches(sizes, sizes[row])
                & self.reaches(sizes[row], sizes)
            )
            others = row + 1 + np.flatnonzero(is_eligible[row + 1 :])
            estimates, n_buckets = hyperminhash.estimate_jaccard(
                sketches[row], sizes[row], sketches[others], sizes[others]
            )
            std_devs = np.sqrt(threshold * (1 - threshold) / n_buckets)
            pair_mask[row, others] = (
                estimates >= threshold - _ESTIMATE_MARGIN * std_devs
            )
        return pair_mask


def _find_group_components(
    docs: DataFrame, members: DataFrame, matcher: SimilarityMatcher, block_weight: int
) -> DataFrame:
    """Compute connected components over all matches within the candidate groups, given as `(leader, doc_id)` rows."""
    candidate_ids = broadcast_if_small(stage(members.select("doc_id").distinct()))
    texts = docs.select(col("doc_id").cast("bigint"), "text").join(
        candidate_ids, "doc_id", "left_semi"
    )
    candidates = stage(matcher.sketches(texts.distinct(), ("doc_id", "text")))

    def find_edges(assignments: DataFrame, *tile_key: str) -> DataFrame:
        tiles = (
            assignments.select(*tile_key, "doc_id", "component", "asks")
            .join(candidates, "doc_id")
            .groupBy(*tile_key)
        )
        return tiles.applyInArrow(
            lambda tile: matcher.link_tile(tile), "a bigint, b bigint"
        )

    weights = candidates.select(
        "doc_id", (col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    )
    weighted = members.join(weights, "doc_id").withColumn("component", col("doc_id"))
    n_blocks = ceil(F.sum("weight") * _RANDOM_BLOCKS_PER_BLOCK / block_weight).alias(
        "blocks"
    )
    sized = stage(
        join_skewed(weighted, stage(weighted.groupBy("leader").agg(n_blocks)), "leader")
    )
    # Assign each document to two random blocks so that components also connect across blocks.
    salts = array_distinct(
        array(
            *(
                deterministic_salt("blocks", "leader", "doc_id", lit(seed))
                for seed in range(2)
            )
        )
    )
    assignments = sized.select(
        "*", explode(salts).alias("block"), lit(True).alias("asks")
    )
    components = connected_components(find_edges(assignments, "leader", "block"))

    multi_block = stage(
        map_to_component(
            sized.where(col("blocks") > 1).drop("blocks"), "component", components
        )
    )
    if multi_block.isEmpty():
        return components
    pending = stage(
        _prune_by_private_shingles(multi_block, candidates, matcher)
    ).withColumn("asks", lit(True))
    pending = _regroup_expensive_groups(pending, candidates, matcher, block_weight)
    edge_dfs = []
    hot_groups = stage(crowds.find_hot_groups(pending, block_weight))
    if not hot_groups.isEmpty():
        texts = candidates.select("doc_id", "text", "n_shingles")
        assignments = crowds.seats_around_crowds(
            pending, hot_groups, texts, matcher.sets, matcher.threshold, block_weight
        )
        pending = join_skewed(pending, hot_groups, hot_groups.columns, "anti")
        edge_dfs = [find_edges(assignments, *crowds.TILE_KEY)]
    edge_dfs.append(
        find_edges(
            _seats_for_strays(pending, block_weight), "leader", "stray_block", "block"
        )
    )
    new_edges = stage(reduce(DataFrame.union, edge_dfs))
    return (
        components
        if new_edges.isEmpty()
        else connected_components(new_edges.union(components))
    )


def _prune_by_private_shingles(
    members: DataFrame, candidates: DataFrame, matcher: SimilarityMatcher
) -> DataFrame:
    """Count the shingles unique to each member (`private`) and drop members with too many to reach the threshold."""
    member_docs = candidates.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    partial_counts = member_docs.select("doc_id", "text").mapInArrow(
        matcher.shingle_owners, "shingle bigint, doc_id bigint, n bigint"
    )
    doc_freqs = partial_counts.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.sum("n").alias("n")
    )
    private_counts = (
        doc_freqs.where(col("n") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("private"))
    )
    with_counts = members.join(private_counts, "doc_id", "left").fillna({"private": 0})
    n_shingles = col("weight") - _DOCUMENT_WEIGHT
    return with_counts.where(matcher.reaches(n_shingles - col("private"), n_shingles))


def _regroup_expensive_groups(
    members: DataFrame,
    candidates: DataFrame,
    matcher: SimilarityMatcher,
    block_weight: int,
) -> DataFrame:
    """Repartition groups with a high replication factor by rare shingles, if that lowers the estimated shuffle cost."""

    def estimate_costs(df: DataFrame) -> DataFrame:
        # A group is replicated once per large component, and once per block of its remaining probe rows.
        replication = ceil(F.sum(least("asking", lit(block_weight))) / block_weight)
        cost = replication.cast("double") * F.sum("weight")
        return (
            _parts(df)
            .groupBy("leader")
            .agg(replication.alias("trips"), cost.alias("cost"))
        )

    def sum_costs(groups: DataFrame) -> float:
        return groups.agg(F.sum("cost")).first()[0] or 0.0

    expensive_groups = stage(
        estimate_costs(members).where(col("trips") > _REGROUP_REPLICATION_THRESHOLD)
    )
    if expensive_groups.isEmpty():
        return members
    to_regroup = stage(
        join_skewed(members, expensive_groups, "leader", "semi")
        .drop("leader", "asks")
        .distinct()
    )
    regrouped = stage(
        rare_shingles.regroup_by_rare_shingles(
            to_regroup, candidates, matcher.sets, matcher.threshold
        )
    )
    if sum_costs(estimate_costs(regrouped)) >= sum_costs(expensive_groups):
        return members
    # Hash the key so that a new group does not collide with an existing group that has the same leader.
    rekeyed = regrouped.withColumn("leader", xxhash64("leader"))
    # The new groups cover all edges among these documents, so only the other documents need to probe in the old groups.
    covered = to_regroup.select("doc_id", lit(False).alias("asks")).distinct()
    remaining = (
        join_skewed(members, expensive_groups, "leader", "anti")
        .drop("asks")
        .join(covered, "doc_id", "left")
    )
    return stage(remaining.fillna({"asks": True}).unionByName(rekeyed))


def _parts(members: DataFrame) -> DataFrame:
    """Sum the weight of all members (`weight`) and of probe rows (`asking`) per group and component."""
    probe_weight = F.sum(when(col("asks"), col("weight")).otherwise(0)).alias("asking")
    return members.groupBy("leader", "component").agg(
        F.sum("weight").alias("weight"), probe_weight
    )


def _seats_for_strays(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign rows to tiles so that each group's probe side is compared with all of its members.

    The probe side is the rows outside the heaviest component, or the rows with `asks` set if their total weight is
    lower. Every new edge has an endpoint in each of these sets, so either one is sufficient.
    """
    heaviest = F.max(struct("weight", "component"))
    total_weight = F.sum("weight")
    probe_weight = F.sum("asking")
    outside_weight = total_weight - heaviest["weight"]
    groups = (
        _parts(members)
        .groupBy("leader")
        .agg(
            when(outside_weight <= probe_weight, heaviest["component"]).alias("main"),
            ceil(least(outside_weight, probe_weight) / block_weight).alias(
                "stray_blocks"
            ),
            ceil(total_weight / block_weight).alias("blocks"),
        )
    )
    unresolved = join_skewed(
        members, stage(groups.where(col("stray_blocks") > 0)), "leader"
    )
    is_probe = coalesce(col("component") != col("main"), "asks")
    probe_side = unresolved.where(is_probe).withColumn("block", explode_salts("blocks"))
    probe_side = probe_side.withColumns(
        {"stray_block": deterministic_salt("stray_blocks", "doc_id"), "asks": lit(True)}
    )
    build_side = unresolved.withColumn("stray_block", explode_salts("stray_blocks"))
    return probe_side.unionByName(
        build_side.withColumns(
            {"block": deterministic_salt("blocks", "doc_id"), "asks": lit(False)}
        )
    )


def _to_register_matrix(sketches: pa.Array) -> np.ndarray:
    return flatten_bytes(sketches)[0].view(np.uint16).reshape(-1, hyperminhash.BUCKETS)


def _shared_shingle_bitsets(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Encode each set as a bitset with one bit per shingle that occurs in at least two of the sets."""
    _, shingle_ids, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    rows = np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))[
        is_shared
    ]
    bit_positions = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
    bitsets = np.zeros(
        (len(shingle_sets), np.count_nonzero(counts > 1) // 64 + 1), np.uint64
    )
    np.bitwise_or.at(
        bitsets,
        (rows, bit_positions // 64),
        np.uint64(1) << (bit_positions % 64).astype(np.uint64),
    )
    return bitsets
