"""Tests for the Voronoi top-k join against a brute-force reference."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count_if

from tableferry.execution import create_local_df
from tableferry.llm import queries
from tableferry.llm.top_k import (
    TILE_KEY,
    limit_duplicate_vectors,
    quantize,
    assign_to_tiles,
    top_k_join,
)
from tableferry.llm.voronoi import (
    VoronoiCells,
    SphereProjection,
    find_nearest_pivots,
    fit_kmeans_pivots,
)
from tests.llm import models
from tests.llm.support import with_clashing_columns
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_rows,
    collect_sorted_tuples,
)


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "vec_id bigint, vector array<bigint>").coalesce(2)
    )


def test_pruning_with_small_tiles_is_exact_on_clustered_and_skewed_data(spark):
    rng = np.random.default_rng(0)
    points = rng.integers(-1000, 1000, (12, 4))[
        rng.integers(12, size=600)
    ] + rng.integers(-9, 9, (600, 4))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    query_vectors = {vec_id: vectors[vec_id] for vec_id in range(0, 600, 4)}
    result_df = top_k_join(
        make_vectors_df(spark, query_vectors.items()),
        make_vectors_df(spark, vectors.items()),
        5,
        tile_queries=10,
        tile_rows=70,
    )
    assert_same_rows(result_df, models.top_k(query_vectors, vectors, 5))


def test_duplicate_vectors_are_searched_once_with_results_for_each_id(spark):
    # Without deduplication, this self-join would compare ten billion pairs.
    duplicates_df = spark.range(100_000).selectExpr(
        "id AS vec_id", "array(3L, if(id = 99999, 5L, 4L)) AS vector"
    )
    counts_df = (
        top_k_join(duplicates_df, duplicates_df, 2)
        .groupBy("rank", "vec_id", "score")
        .count()
    )
    assert collect_sorted_tuples(counts_df) == [
        (1, 0, 29, 1),
        (1, 99999, 29, 99999),
        (2, 0, 25, 99998),
        (2, 1, 25, 1),
        (2, 1, 29, 1),
    ]
    assert (
        "WindowGroupLimit"
        in get_physical_plan(limit_duplicate_vectors(duplicates_df, 3)).split(
            "Exchange"
        )[1]
    )


@pytest.mark.parametrize("component", [128, -(2**15) - 1])
def test_handles_query_needing_wider_integer_type_than_data(spark, component):
    query_vectors = {9: [component, 1]}
    vectors = {1: [127, -128], 2: [-128, 127], 3: [0, 1]}
    result_df = top_k_join(
        make_vectors_df(spark, query_vectors.items()),
        make_vectors_df(spark, vectors.items()),
        2,
    )
    assert_same_rows(result_df, models.top_k(query_vectors, vectors, 2))


def test_distant_cell_is_pruned_unless_near_cells_have_too_few_vectors():
    def compute_lower_bounds(nearest_distances):
        cells = VoronoiCells(
            np.array([[1.0, 0.0], [-1.0, 0.0]]),
            np.array([0.1, 0.1]),
            np.array([nearest_distances, nearest_distances]),
        )
        return cells.floors(
            cells.pivots[:1], 0, cells.ceilings(cells.pivots[:1], 0, np.zeros((0, 2)))
        )

    near_bound, far_bound = compute_lower_bounds([0.0, 0.1])
    assert near_bound < 0 and far_bound > 0.1
    assert compute_lower_bounds([0.0, 0.1, np.inf])[1] < 0


def test_hyperplane_bound_prunes_cell_with_large_radius():
    cells = VoronoiCells(
        np.array([[0.0, 0.0], [1.0, 0.0]]), np.array([0.1, 5.0]), np.zeros((2, 1))
    )
    query = np.array([[0.1, 0.0]])
    assert cells.floors(query, 0, np.array([0.39]))[1] == np.inf
    assert cells.floors(query, 0, np.array([0.41]))[1] == pytest.approx(0.49)


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 4),
    st.integers(1, 60),
    st.integers(1, 6),
    st.sampled_from([1, 3, 1000]),
)
def test_bounds_retain_all_top_k_vectors_including_ties(
    seed, dim, num_vectors, k, max_abs
):
    rng = np.random.default_rng(seed)
    data_vectors = rng.integers(-max_abs, max_abs + 1, (num_vectors, dim))
    query_vectors = rng.integers(-max_abs, max_abs + 1, (8, dim))
    projection = SphereProjection(
        dim, np.linalg.norm(data_vectors, axis=1).max() or 1.0
    )
    points = projection.lift_data(data_vectors)
    query_points = projection.lift_queries(query_vectors)
    pivots = fit_kmeans_pivots(points, math.isqrt(num_vectors))
    cell_ids, distances = find_nearest_pivots(points, pivots)
    distances_by_cell = [
        np.sort(distances[cell_ids == cell]) for cell in range(len(pivots))
    ]
    radii = [dists.max(initial=-np.inf) for dists in distances_by_cell]
    nearest_distances = [[*dists, *[np.inf] * k][:k] for dists in distances_by_cell]
    cells = VoronoiCells(pivots, np.array(radii), np.array(nearest_distances))
    for scores, query, query_cell in zip(
        query_vectors @ data_vectors.T,
        query_points[:, None],
        find_nearest_pivots(query_points, pivots)[0],
        strict=True,
    ):
        lower_bounds = cells.floors(
            query,
            query_cell,
            cells.ceilings(query, query_cell, points[cell_ids == query_cell]),
        )
        assert (distances >= lower_bounds[cell_ids])[
            scores >= np.sort(scores)[-k:][0]
        ].all()


def test_pruning_limits_replication_of_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 32))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    points = (
        centres[rng.integers(40, size=20_000)] + rng.normal(0, 20, (20_000, 32))
    ).astype(int)
    vectors_df = create_local_df(
        spark, enumerate(points.tolist()), "vec_id bigint, vector array<bigint>"
    )
    assignments_df = assign_to_tiles(
        vectors_df.where("vec_id % 20 = 0"), vectors_df, 21, tile_queries=50
    )
    tile_counts_df = assignments_df.groupBy(*TILE_KEY).agg(
        count_if("asks").alias("asking"),
        count_if(~assignments_df.asks).alias("offered"),
    )
    num_groups, num_replicas, num_pairs = tile_counts_df.selectExpr(
        "count(DISTINCT group)", "sum(offered)", "sum(asking * offered)"
    ).first()
    assert (
        num_groups >= 20
        and num_replicas < 0.15 * num_groups * 20_000
        and num_pairs < 0.15 * 1000 * 20_000
    )


def test_preserves_rows_with_duplicate_ids(spark):
    vectors_df = make_vectors_df(
        spark, [(0, [1, 0]), (1, [2, 0]), (1, [2, 0]), (2, [0, 1]), (2, [3, 3])]
    )
    assert collect_sorted_tuples(
        top_k_join(vectors_df.where("vec_id = 0"), vectors_df, 3)
    ) == [(0, 1, 2, 3), (0, 2, 1, 2), (0, 3, 1, 2)]
    actual = collect_sorted_tuples(
        top_k_join(vectors_df.where("vec_id > 0"), vectors_df, 2)
    )
    assert actual == [
        *[(1, 1, 2, 6)] * 2,
        *[(1, 2, 1, 4)] * 2,
        (2, 1, 1, 6),
        (2, 1, 2, 3),
        (2, 2, 0, 0),
        (2, 2, 1, 6),
    ]


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    vectors = {
        -1: [0, 0, 0],
        2: [],
        3: [5],
        4: [1, -2, 3],
        5: [1, -2, 3],
        6: [2**30 + 1, 0, 1],
        7: [2**30 + 3, 1, 1],
    }
    vectors_df = make_vectors_df(
        spark, [*vectors.items(), (8, None), (9, [1, None, 1]), (None, [9, 9, 9])]
    )
    assert_same_rows(
        top_k_join(vectors_df, vectors_df, 20), models.top_k(vectors, vectors, 20)
    )


def test_empty_tables(spark):
    vectors_df = make_vectors_df(spark, [(1, [1]), (2, [2])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_k_join(vectors_df, empty_df, 3).isEmpty()
        and top_k_join(empty_df, vectors_df, 3).isEmpty()
    )


def test_quantize_rounds_down_and_drops_invalid_embeddings(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, None),
        (3, [None]),
        (4, [math.nan]),
        (5, [1.0, -math.inf]),
        (6, []),
    ]
    embeddings_df = create_local_df(
        spark, rows, "vec_id bigint, embedding array<float>"
    )
    assert collect_sorted_tuples(quantize(embeddings_df, 64)) == [
        (1, [32, -1]),
        (6, []),
    ]


def test_top_k_search_query_matches_reference_on_all_embeddings(spark, sample_dir):
    rows = read_rows(sample_dir, "embeddings")
    vectors = {
        row["vec_id"]: [math.floor(64 * x) for x in row["embedding"]] for row in rows
    }
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0
    }
    assert_same_rows(
        queries.top_k_search(spark, sample_dir),
        models.top_k(query_vectors, vectors, 20),
    )
