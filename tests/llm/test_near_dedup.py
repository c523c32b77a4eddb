"""Test HyperMinHash estimates and connected components, and check near deduplication against an all-pairs reference."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tableferry.execution import create_local_df
from tableferry.llm import crowds, hyperminhash, near_dedup, queries, rare_shingles
from tableferry.llm.components import connected_components
from tableferry.llm.near_dedup import SimilarityMatcher, find_near_duplicates
from tests.llm import models
from tests.llm.support import documents, random_text, with_edge_case_rows
from tests.support import assert_same_rows, collect_sorted_tuples


def edited(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_sketch_pairs(num_pairs, num_shared, num_unique):
    """Yield sketch pairs for random sets with `num_shared` common elements and `num_unique` more in each set."""
    rng = np.random.default_rng(1)
    for _ in range(num_pairs):
        hashes = rng.integers(0, 2**64, num_shared + 2 * num_unique, np.uint64)
        yield np.stack(
            [
                hyperminhash.compute_sketch(np.sort(subset))
                for subset in (hashes[: num_shared + num_unique], hashes[num_unique:])
            ]
        )


@pytest.mark.parametrize(
    ("shared", "own", "tolerance"),
    [(8, 1, 0.005), (300, 150, 0.005), (0, 3000, 0.00006)],
)
def test_jaccard_estimates_are_unbiased_even_for_disjoint_sets(shared, own, tolerance):
    size = shared + own
    pairs = make_sketch_pairs(2000, shared, own)
    estimates = [
        hyperminhash.estimate_jaccard(pair[0], size, pair[1:], np.array([size]))[0]
        for pair in pairs
    ]
    assert np.mean(estimates) == pytest.approx(shared / (size + own), abs=tolerance)


@pytest.mark.parametrize("own", [1, 10, 100])
def test_sets_at_threshold_share_lsh_band_regardless_of_size(own):
    for pair in make_sketch_pairs(300, 8 * own, own):
        assert np.equal(
            *hyperminhash.compute_band_keys(pair, hyperminhash.choose_band_width(0.8))
        ).any()


def test_connected_components_handles_long_chain_star_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(100, 200)),
        (300, 301),
        (301, 300),
    ]
    components_df = connected_components(
        create_local_df(
            spark, [*edges, (5, None), (400, 400)], "a bigint, b bigint"
        ).coalesce(2)
    )
    roots = models.smallest_reachable(edges)
    assert dict(collect_sorted_tuples(components_df)) == {
        node: root for node, root in roots.items() if node != root
    }


def test_handles_threshold_boundary_transitive_matches_short_texts_and_edge_case_rows(
    spark,
):
    words = random_text(1, 200, 10**6).split()
    long_text = random_text(2, 40_000)
    boundary_texts = [
        " ".join(words[:22]),
        " ".join(words[:19]),
        " ".join(words[30:52]),
        " ".join(words[30:48]),
    ]
    chain = [" ".join(words[start : start + 60]) for start in range(60, 100, 4)]
    short_texts = [
        "Two Words",
        "two\twords ",
        "words two",
        "É",
        "é",
        "a a a a",
        "a a a",
        "a a",
    ]
    rows = with_edge_case_rows(
        [
            *boundary_texts,
            *reversed(chain),
            *short_texts,
            long_text,
            edited(long_text, 0, 200),
        ]
    )
    expected = list(models.near_dedup(rows, 3, 0.85))
    assert [row["kept"] for row in expected[:4]] == [True, False, True, True]
    assert_same_rows(find_near_duplicates(documents(spark, rows), 3, 0.85), expected)


def test_finds_all_matches_in_groups_split_across_blocks(spark):
    base_text = random_text(3, 100)
    boilerplate = random_text(4, 60)
    cluster_texts = [edited(base_text, seed, seed % 4) for seed in range(90)]
    # Each variant matches only its original, and random blocking is unlikely to put the two in the same block.
    variants = [
        edited(text, seed, 1) for seed, text in enumerate(cluster_texts[3::4], 1000)
    ]
    boilerplate_texts = [
        f"{boilerplate} {random_text(seed, 12)}" for seed in range(10, 40)
    ]
    rows = list(enumerate([*cluster_texts, *variants, *boilerplate_texts]))
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), block_weight=9000),
        models.near_dedup(rows, 5, 0.8),
    )


def test_prunes_comparisons_between_large_clusters_without_missing_matches(
    spark, monkeypatch
):
    shared_text = random_text(5, 170, 10**6)
    bridge_text = random_text(6, 12, 10**6)
    assignment_dfs = []
    templates = [f"{shared_text} {random_text(seed, 22, 10**6)}" for seed in (7, 8, 9)]
    pages = [
        edited(template, f"{template}{seed}", 1)
        for template in templates
        for seed in range(100)
    ]
    # The only edge between the first two clusters depends on a passage outside both clusters' core shingles.
    rows = list(
        enumerate(
            [
                *pages,
                *(f"{bridge_text} {template}" for template in templates[:2]),
                *templates,
            ]
        )
    )
    expected = list(models.near_dedup(rows, 5, 0.8))
    assert {row["component_id"] for row in expected} == {0, 200}

    original_assign = crowds.seats_around_crowds
    monkeypatch.setattr(
        crowds,
        "seats_around_crowds",
        lambda *args: assignment_dfs.append(original_assign(*args))
        or assignment_dfs[0],
    )
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), block_weight=60_000), expected
    )
    assert (
        assignment_dfs[0].count() < len(rows)
        and assignment_dfs[0].where("NOT asks").count() <= 2
    )


def test_every_matching_pair_shares_rare_shingle_group_with_one_side_as_probe(spark):
    rng = random.Random(0)
    matcher = SimilarityMatcher(1, Fraction(4, 5))
    words = [f"w{i}" for i in range(24)]
    # Some IDs have two texts, and many pairs are exactly at the similarity threshold.
    word_sets = [
        (
            n % 280,
            set(rng.choices(words, [0.75**k for k in range(24)], k=rng.randint(1, 40))),
        )
        for n in range(300)
    ]
    docs_df = documents(
        spark, [(doc_id, " ".join(sorted(word_set))) for doc_id, word_set in word_sets]
    )
    sketches_df = matcher.sketches(
        docs_df.select("doc_id", "text").distinct(), ("doc_id", "text")
    )
    members_df = docs_df.selectExpr("doc_id", "doc_id AS component").distinct()
    regrouped_df = rare_shingles.regroup_by_rare_shingles(
        members_df, sketches_df, matcher.sets, matcher.threshold
    )
    member_groups = defaultdict(set)
    probe_groups = defaultdict(set)
    for doc_id, group_id, is_probe in collect_sorted_tuples(
        regrouped_df.select("doc_id", "leader", "asks")
    ):
        member_groups[doc_id].add(group_id)
        probe_groups[doc_id].update([group_id] * is_probe)
    pairs = [
        (a, b, 5 * len(x & y) - 4 * len(x | y))
        for (a, x), (b, y) in combinations(word_sets, 2)
        if a != b
    ]
    assert sum(margin == 0 for *_, margin in pairs) > 100
    assert all(
        probe_groups[a] & member_groups[b] or probe_groups[b] & member_groups[a]
        for a, b, margin in pairs
        if margin >= 0
    )


def test_avoids_all_pairs_comparison_of_small_components_sharing_template(
    spark, monkeypatch
):
    template = random_text(11, 170, 10**6)
    assignment_dfs = []
    pages = [f"{template} {random_text(seed, 26, 10**6)}" for seed in range(100, 190)]
    # The last text is the template alone. It matches every page, although no two pages match each other.
    rows = list(enumerate([*pages, *(f"{page} again" for page in pages), template]))
    original_assign = near_dedup._seats_for_strays
    monkeypatch.setattr(
        near_dedup,
        "_seats_for_strays",
        lambda *args: assignment_dfs.append(original_assign(*args))
        or assignment_dfs[0],
    )
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), block_weight=4000),
        models.near_dedup(rows, 5, 0.8),
    )
    assert assignment_dfs[0].count() < 6 * len(rows)


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference(spark, sample_dir, sample_docs):
    assert_same_rows(
        queries.near_dedup(spark, sample_dir), models.near_dedup(sample_docs, 3, 0.85)
    )
