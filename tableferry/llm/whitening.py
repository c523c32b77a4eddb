"""PCA whitening for embeddings: centre them, rotate onto the principal components, and scale to unit variance.

1. Each partition aggregates its vectors into a `Spectrum` using centred rank-one updates.
2. The spectra are tree-reduced, also with rank-one updates: `FAN_IN` at a time, or pairwise when they are large.
3. A second pass projects all vectors onto the leading eigenvectors. The eigenpairs of that small covariance matrix
   (the Ritz pairs) are free of the rounding error that the updates accumulated within that subspace.

Vectors are never shuffled. Each task holds one block of vectors and a few square matrices in memory.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, max_by, size, struct

from tableferry.execution import stage
from tableferry.llm.batches import to_list_array
from tableferry.llm.spectrum import Spectrum
from tableferry.specs import quoted

FAN_IN = 16

_BLOCK_ENTRIES = 1 << 21
# At or above this dimension, one merge takes longer than an extra level in the reduction tree.
_PAIRWISE_DIMENSIONS = 192
# Extra eigenvectors included in the refinement, in case close eigenvalues change order.
_GUARD_VECTORS = 8
# A variance below this fraction of the largest is indistinguishable from rounding error.
_NOISE_FLOOR = 1e-13
_SPECTRUM_SCHEMA = "part int, count bigint, mean array<double>, values array<double>, vectors array<array<double>>"


class WhiteningModel(NamedTuple):
    """A fitted whitening transform.

    Attributes:
        count: Number of vectors the model was fitted on.
        centre: Their mean, subject to floating-point rounding.
        drift: The rounding residual of the mean, which matters for vectors far from the origin.
        variances: Leading eigenvalues of the population covariance (divisor `count`), in descending order.
        components: The matching unit eigenvectors as columns, signed so that the largest-magnitude entry is positive.
        total_variance: Trace of the covariance matrix.
    """

    count: int
    centre: np.ndarray
    drift: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of the given vectors."""
        return (
            (vectors - self.centre - self.drift)
            @ self.components
            / np.sqrt(self.variances)
        )


def infer_vector_dimension(df: DataFrame, column: str = "embedding") -> int:
    """Return the most common length of the non-empty vectors, preferring the largest on ties, or 0 if there are none."""
    length_counts_df = (
        df.groupBy(size(column).alias("length")).count().where(col("length") > 0)
    )
    return (
        length_counts_df.agg(max_by("length", struct("count", "length"))).first()[0]
        or 0
    )


def fit_whitening(
    df: DataFrame,
    num_components: int | None = None,
    column: str = "embedding",
    fan_in: int | None = None,
) -> WhiteningModel:
    """Fit a whitening model on all valid vectors, keeping the top `num_components` components (all by default).

    A vector is skipped if it is null, contains a null or non-finite entry, or differs in length from
    `infer_vector_dimension`. Duplicate rows each count. Zero-variance directions cannot be scaled and are dropped, so
    there are fewer components than vectors, and none for an empty table. Repeated eigenvalues get an arbitrary
    orthonormal basis of their eigenspace.
    """
    dimensions = infer_vector_dimension(df, column)
    fan_in = fan_in or (FAN_IN if dimensions < _PAIRWISE_DIMENSIONS else 2)
    spectrum = _compute_spectrum(df.select(column), dimensions, fan_in)
    max_components = dimensions if num_components is None else num_components
    basis = spectrum.vectors[:, ::-1][:, : max_components + _GUARD_VECTORS]
    if not spectrum.count:
        return WhiteningModel(
            0, spectrum.mean, spectrum.mean, np.zeros(0), basis[:, :0], 0.0
        )

    mean_residual, projected_covariance, total_variance = _compute_moments(
        df.select(column), spectrum.mean, basis
    )
    variances, rotation = np.linalg.eigh(projected_covariance)
    top_indices = np.flatnonzero(variances > _NOISE_FLOOR * abs(variances[-1]))[::-1][
        :max_components
    ]
    components = basis @ rotation[:, top_indices]
    components *= np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(len(top_indices))]
    )
    return WhiteningModel(
        spectrum.count,
        spectrum.mean,
        mean_residual,
        variances[top_indices],
        components,
        total_variance,
    )


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    column: str = "embedding",
    keep: Sequence[str] = ("vec_id",),
) -> DataFrame:
    """Return the `keep` columns and a `whitened` vector, which is null where the input is invalid for the model."""

    @arrow_udf("array<double>")
    def whiten_udf(list_array: pa.Array) -> pa.Array:
        is_valid, vectors = _lists_to_matrix(list_array, len(model.centre))
        results = to_list_array(
            model.apply(vectors).ravel(),
            np.arange(len(vectors) + 1) * len(model.variances),
        )
        return results.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    passthrough_columns = (quoted(name) for name in keep if name.lower() != "whitened")
    return df.select(*passthrough_columns, whiten_udf(column).alias("whitened"))


def identity_error(whitened_df: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the `whitened` column's covariance and the identity matrix."""
    identity = np.eye(len(model.variances))
    if not len(identity):
        return 0.0
    _, covariance, _ = _compute_moments(
        whitened_df.select("whitened"), np.zeros(len(identity)), identity
    )
    return float(np.abs(covariance - identity).max())


def _compute_spectrum(df: DataFrame, dimensions: int, fan_in: int) -> Spectrum:
    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(dimensions).with_blocks(_blocks(batches, dimensions))
        if spectrum.count:
            yield from _spectrum_to_arrow(
                TaskContext.get().partitionId(), spectrum
            ).to_batches()

    def merge_spectra(table: pa.Table) -> pa.Table:
        return _spectrum_to_arrow(
            table["part"][0].as_py() // fan_in,
            reduce(Spectrum.merged, _spectra_from_arrow(table.sort_by("part"))),
        )

    if not dimensions:
        return Spectrum.empty(0)
    spectra_df = stage(df.mapInArrow(aggregate_partition, _SPECTRUM_SCHEMA))
    max_partition_id = spectra_df.agg(F.max("part")).first()[0]
    while max_partition_id:
        max_partition_id //= fan_in
        repartitioned_df = spectra_df.withColumn(
            "parent", floor(col("part") / fan_in)
        ).repartition(max_partition_id + 1, "parent")
        spectra_df = repartitioned_df.groupBy("parent").applyInArrow(
            merge_spectra, _SPECTRUM_SCHEMA
        )
    return next(_spectra_from_arrow(spectra_df.toArrow()), Spectrum.empty(dimensions))


def _compute_moments(
    df: DataFrame, centre: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the vectors' mean minus `centre`, their covariance projected onto `basis`, and their total variance."""
    dimensions, basis_size = basis.shape
    num_sums = 2 + dimensions + basis_size**2

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(num_sums)
        for block in _blocks(batches, dimensions):
            centred = block - centre
            projected = centred @ basis
            sums += np.concatenate(
                [
                    [len(centred), (centred**2).sum()],
                    centred.sum(axis=0),
                    (projected.T @ projected).ravel(),
                ]
            )
        yield pa.record_batch({"place": np.arange(num_sums), "total": sums})

    totals_df = (
        df.mapInArrow(compute_partial_sums, "place bigint, total double")
        .groupBy("place")
        .agg(F.sum("total"))
    )
    totals = totals_df.toArrow().sort_by("place").column(1).to_numpy()
    (mean_squared_norm,), mean_residual, second_moments = np.split(
        totals[1:] / max(totals[0], 1), [1, 1 + dimensions]
    )
    return (
        mean_residual,
        second_moments.reshape(basis_size, basis_size)
        - np.outer(mean_residual @ basis, mean_residual @ basis),
        float(mean_squared_norm - mean_residual @ mean_residual),
    )


def _blocks(batches: Iterable[pa.RecordBatch], dimensions: int) -> Iterator[np.ndarray]:
    buffer, num_entries = [], 0
    for batch in batches:
        buffer.append(_lists_to_matrix(batch.column(0), dimensions)[1])
        num_entries += buffer[-1].size
        if num_entries >= _BLOCK_ENTRIES:
            block = np.concatenate(buffer)
            buffer = []
            num_entries = 0
            yield block
    if num_entries:
        yield np.concatenate(buffer)


def _lists_to_matrix(
    list_array: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask for the lists and a matrix with one row per valid vector."""
    is_valid = list_array.value_lengths().fill_null(-1).to_numpy() == dimensions
    flat_values = list_array.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    matrix = flat_values.astype(np.float64).reshape(is_valid.sum(), dimensions)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[np.flatnonzero(is_valid)] = is_finite
    return is_valid, matrix[is_finite]


def _spectrum_to_arrow(partition_id: int, spectrum: Spectrum) -> pa.Table:
    fields = {
        name: [np.asarray(value).tolist()] for name, value in spectrum._asdict().items()
    }
    return pa.table({"part": pa.array([partition_id], pa.int32()), **fields})


def _spectra_from_arrow(table: pa.Table) -> Iterator[Spectrum]:
    for count, *arrays in zip(*table.select(Spectrum._fields).columns, strict=True):
        yield Spectrum(count.as_py(), *(np.array(array.as_py()) for array in arrays))
