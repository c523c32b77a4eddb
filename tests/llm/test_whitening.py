"""Tests for rank-one updates and whitening against NumPy's dense eigendecomposition. All vectors are synthetic."""

import math
from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.execution import create_local_df
from tableferry.llm import queries
from tableferry.llm import spectrum as updates
from tableferry.llm.spectrum import Spectrum, rank_one_update
from tableferry.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.support import with_clashing_columns
from tests.support import collect_dicts, get_physical_plan, read_rows

INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [None] * 6,
    [math.nan] * 6,
    [1.0] * 5 + [-math.inf],
    [1.0] * 7,
]
MAGNITUDES = st.sampled_from(
    [0.0, 1e-300, 1e-17, 1e-14, 1e-8, 1.0, 1 + 1e-15, 1 + 1e-13, 1 + 1e-7, 2.0, 1e9]
)


def embeddings(spark, vectors, partitions=5):
    df = create_local_df(
        spark, enumerate(vectors), "vec_id bigint, embedding array<double>"
    )
    return with_clashing_columns(df.repartition(partitions))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(MAGNITUDES, MAGNITUDES, st.sampled_from([-1, 1])),
        min_size=1,
        max_size=9,
    )
)
def test_rank_one_update_is_accurate_with_clustered_eigenvalues_and_tiny_loadings(
    entries,
):
    eigenvalues = np.sort([eigenvalue for eigenvalue, _, _ in entries])
    update_vector = np.array([sign * magnitude for _, magnitude, sign in entries])
    matrix = np.diag(eigenvalues) + np.outer(update_vector, update_vector)
    identity = np.eye(len(eigenvalues))
    updated_eigenvalues, eigenvectors = rank_one_update(
        eigenvalues, identity, update_vector
    )
    assert np.abs(eigenvectors.T @ eigenvectors - identity).max() < 1e-13
    assert (
        np.abs(eigenvectors * updated_eigenvalues @ eigenvectors.T - matrix).max()
        <= 1e-13 * matrix.max()
    )
    assert (np.diff(updated_eigenvalues) >= 0).all()


@pytest.mark.parametrize("block", [1, 7, 500])
def test_block_updates_and_merges_match_full_spectrum(block):
    rows = (
        np.random.default_rng(0).normal(size=(500, 12)) * np.geomspace(1, 1e-3, 12)
        + 1e6
    )
    empty = Spectrum.empty(12)
    partitions = [
        np.split(partition, range(block, len(partition), block))
        for partition in np.split(rows, [3, 200])
    ]
    spectrum = reduce(
        Spectrum.merged,
        [
            empty,
            *(reduce(Spectrum.with_rows, partition, empty) for partition in partitions),
            empty,
        ],
    )
    assert spectrum.count == 500
    assert spectrum.values / 500 == pytest.approx(
        np.linalg.eigvalsh(np.cov((rows - 1e6).T, bias=True)), rel=1e-6
    )


@pytest.mark.parametrize("block", [1, 40])
def test_update_count_is_independent_of_block_count(monkeypatch, block):
    rows = (
        np.random.default_rng(0).normal(size=(3000, 12))
        + np.linspace(1e6, 1e6 + 9, 3000)[:, None]
    )
    calls = []
    monkeypatch.setattr(
        updates,
        "rank_one_update",
        lambda *args: calls.append(1) or rank_one_update(*args),
    )
    spectrum = Spectrum.empty(12).with_blocks(np.split(rows, 3000 // block))
    assert spectrum.count == 3000 and len(calls) == 3 * 13
    assert spectrum.values / 3000 == pytest.approx(
        np.linalg.eigvalsh(np.cov((rows - 1e6).T, bias=True)), rel=1e-7
    )


def test_whitens_vectors_with_large_mean_using_tree_aggregation(spark):
    rng = np.random.default_rng(1)
    base_vectors = np.round(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 50)
    base_vectors[:100] = base_vectors[0]
    embeddings_df = embeddings(
        spark, [*(base_vectors + 1e12).tolist(), *INVALID_VECTORS], partitions=9
    )
    model = fit_whitening(embeddings_df, 4, fan_in=2)
    variances, eigenvectors = (
        array[..., :1:-1] for array in np.linalg.eigh(np.cov(base_vectors.T, bias=True))
    )
    assert model.count == 300
    assert model.explained == pytest.approx(
        variances / base_vectors.var(axis=0).sum(), rel=1e-10
    )

    whitened_df = whiten(embeddings_df, model, keep=embeddings_df.columns)
    actual = [row["whitened"] for row in collect_dicts(whitened_df.orderBy("vec_id"))]
    expected = (
        (base_vectors - base_vectors.mean(axis=0))
        @ (eigenvectors * np.sign((eigenvectors * model.components).sum(axis=0)))
        / variances**0.5
    )
    assert np.abs(np.array(actual[:300]) - expected).max() < 1e-9
    assert actual[300:] == [None] * len(INVALID_VECTORS)
    assert (
        identity_error(whitened_df, model)
        < 1e-10
        < identity_error(whitened_df.where("vec_id >= 100"), model)
    )


def test_subspace_refinement_returns_accurate_eigenpairs(spark):
    rows = np.random.default_rng(2).normal(size=(200, 30)) * np.arange(1, 31)
    model = fit_whitening(embeddings(spark, rows.tolist()), 3)
    assert np.cov(rows.T, bias=True) @ model.components == pytest.approx(
        model.components * model.variances, abs=1e-9
    )


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([None, [math.nan, 1.0]], 0),
        ([[0.1, 7.0]] * 9, 0),
        ([[0.1 * step, 0.3 * step, 5.0] for step in range(9)], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
    ids=["no rows", "nothing usable", "copies", "a line", "equal eigenvalues"],
)
def test_drops_zero_variance_components(spark, vectors, components):
    embeddings_df = embeddings(spark, vectors, partitions=2)
    model = fit_whitening(embeddings_df)
    assert len(model.variances) == components
    assert len(collect_dicts(whiten(embeddings_df, model))) == len(vectors)
    assert identity_error(whiten(embeddings_df, model), model) < 1e-12


def test_whitening_query_processes_all_vectors_without_shuffle(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    quantized = np.floor(64 * np.array([row["embedding"] for row in rows])).astype(
        np.int64
    )
    variances, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(np.cov(quantized.T, bias=True))
    )
    result_df = queries.embedding_whitening(spark, sample_dir)
    table = result_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: table[name].to_numpy().reshape(len(rows), 32)
        for name in table.column_names
    }
    expected = (
        (quantized - quantized.mean(axis=0))
        @ eigenvectors[:, :32]
        / variances[:32] ** 0.5
    )
    assert (
        np.abs(
            actual["whitened"]
            - expected * np.sign((actual["whitened"] * expected).sum(axis=0))
        ).max()
        < 1e-9
    )
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(rows)
    ).all()
    assert (
        actual["deviation"].T
        == ((len(rows) * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert actual["explained"][0] == pytest.approx(variances[:32] / variances.sum())
    assert actual[
        "identity_error"
    ].max() < 1e-12 and "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    ("vectors", "deviations"),
    [
        ([], []),
        ([[0.0], [1.0], [1e30], [None], None], [4096, 4096]),
        ([[0.0], [1e12]], [None, None]),
    ],
)
def test_whitening_query_handles_empty_input_invalid_vectors_and_overflow(
    spark, tmp_path, vectors, deviations
):
    embeddings(spark, vectors, partitions=1).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert [
        row["deviation"]
        for row in collect_dicts(queries.embedding_whitening(spark, str(tmp_path)))
    ] == deviations
