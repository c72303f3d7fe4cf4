"""PCA whitening: project embeddings onto their top principal components, scaled to unit variance.

The covariance matrix is never materialized. In each pass, every task centres its vectors X and sums
Xᵀ(XQ) for the current basis Q, so task time and memory scale with dimensions times components.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    forall,
    lit,
    size,
    struct,
    when,
)

from strikemart.llm.arrays import (
    binary_array,
    flat_bytes,
    list_array,
    list_lengths,
    lengths_to_offsets,
)
from strikemart.llm.frames import stage
from strikemart.llm.subspace_iteration import leading_eigenpairs
from strikemart.sources.scratch import scratch_scope

# Rounding tolerance for a variance relative to the largest, or a standard deviation to the mean.
_EPSILON = 1e-13


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-empty and has no null, NaN or infinite elements."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite & (size(vector) > 0), lit(False))


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on `count` vectors, with unit-norm `components` as columns.

    `identity_error` is the maximum absolute difference between the whitened covariance and the
    identity matrix. It is measured in one extra pass, which is not counted in `passes`.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float
    passes: int

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance

    def fits(self, vector: Column | str) -> Column:
        return is_valid_vector(vector) & (size(vector) == len(self.mean))


class _StagedVectors:
    """Valid vectors of the most common length, staged on shared storage for repeated passes."""

    def __init__(self, rows: DataFrame, vector: str):
        def pack_doubles(vectors: pa.Array) -> pa.Array:
            return binary_array(
                vectors.flatten().to_numpy(), lengths_to_offsets(list_lengths(vectors))
            )

        packed = arrow_udf(pack_doubles, "binary")(col(vector).cast("array<double>"))
        valid_df = rows.filter(is_valid_vector(vector))
        staged_df = stage(
            valid_df.select(size(vector).alias("size"), packed.alias("x"))
        )
        most_common = (
            staged_df.groupBy("size")
            .count()
            .agg(F.max(struct("count", "size")))
            .first()[0]
        )
        self.count, self.dimensions = most_common or (0, 0)
        self._rows = staged_df.filter(col("size") == self.dimensions).select("x")

    def mean_of(self, sum_batch: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Compute a flattened mean in one pass. `sum_batch` sums a term over a matrix's rows."""
        dimensions = self.dimensions

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            doubles = (flat_bytes(batch["x"])[0].view(np.float64) for batch in batches)
            total = np.ravel(
                sum(sum_batch(values.reshape(-1, dimensions)) for values in doubles)
            )
            yield pa.record_batch(
                [np.arange(len(total)), total.astype(float)], ["cell", "value"]
            )

        parallelism = self._rows.sparkSession.sparkContext.defaultParallelism
        partials_df = self._rows.mapInArrow(sum_partition, "cell long, value double")
        totals = (
            partials_df.groupBy("cell")
            .agg(F.sum("value").alias("value"))
            .coalesce(parallelism)
            .toArrow()
        )
        return totals.sort_by("cell")["value"].to_numpy() / self.count


@scratch_scope()
def fit_whitening(
    rows: DataFrame, components: int, vector: str = "embedding"
) -> WhiteningModel:
    """Fit up to `components` principal components, using the centred population covariance.

    Uses all vectors that pass `is_valid_vector` and have the most common length (the larger on a
    tie). Rows are not deduplicated. Zero-variance directions cannot be whitened and are dropped,
    so identical vectors, a single vector or empty input yield no components. Tied eigenvalues get
    an arbitrary orthonormal basis. Each component's largest-magnitude element is made positive.
    """
    vectors = _StagedVectors(rows, vector)
    if not vectors.count:
        return WhiteningModel(
            0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0, 0.0, 0
        )
    approx_mean = vectors.mean_of(lambda x: x.sum(axis=0))
    correction, mean_squares = vectors.mean_of(
        lambda x: _first_moments(x - approx_mean)
    ).reshape(2, -1)
    mean = approx_mean + correction
    total_variance = float((mean_squares - correction**2).sum())

    def apply_covariance(basis: np.ndarray) -> np.ndarray:
        return vectors.mean_of(lambda x: _gram_product(x - mean, basis)).reshape(
            basis.shape
        )

    eigenpairs = leading_eigenpairs(apply_covariance, vectors.dimensions, components)
    above_tolerance = eigenpairs.values > max(
        _EPSILON * eigenpairs.values[0], (_EPSILON * np.abs(mean).max()) ** 2
    )
    variances = eigenpairs.values[above_tolerance]
    axes = eigenpairs.vectors[:, above_tolerance]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))])
    error = _identity_error(vectors, mean, axes / np.sqrt(variances))
    return WhiteningModel(
        vectors.count, mean, axes, variances, total_variance, error, eigenpairs.passes
    )


def whiten(
    rows: DataFrame, model: WhiteningModel, vector: str = "embedding"
) -> DataFrame:
    """Add `whitened`, with one element per component, or null for invalid or wrong-length vectors.

    Needs no shuffle. An existing `whitened` column is overwritten; other columns are preserved.
    """
    mean = model.mean
    projection = model.components / np.sqrt(model.variances)

    def whiten_vectors(vectors: pa.Array) -> pa.Array:
        not_null = np.asarray(vectors.is_valid())
        matrix = vectors.flatten().to_numpy().reshape(not_null.sum(), len(mean))
        whitened = list_array(
            ((matrix - mean) @ projection).ravel(), not_null * projection.shape[1]
        )
        return pa.ListArray.from_arrays(
            whitened.offsets, whitened.values, mask=vectors.is_null()
        )

    valid_vector = when(model.fits(vector), col(vector).cast("array<double>"))
    return rows.withColumn(
        "whitened", arrow_udf(whiten_vectors, "array<double>")(valid_vector)
    )


def _first_moments(centred: np.ndarray) -> np.ndarray:
    return np.stack([centred.sum(axis=0), (centred * centred).sum(axis=0)])


def _gram_product(centred: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return centred.T @ (centred @ basis)


def _identity_error(
    vectors: _StagedVectors, mean: np.ndarray, projection: np.ndarray
) -> float:
    def compute_whitened_gram(x: np.ndarray) -> np.ndarray:
        whitened = (x - mean) @ projection
        return whitened.T @ whitened

    identity = np.eye(projection.shape[1]).ravel()
    return (
        float(np.abs(vectors.mean_of(compute_whitened_gram) - identity).max())
        if projection.size
        else 0.0
    )
