"""Matrix-free Chebyshev subspace iteration for the leading eigenpairs of a covariance matrix.

A Chebyshev polynomial of the covariance is bounded by 1 on the unwanted eigenvalues and grows
fastest outside that interval. Each iteration applies the polynomial to the basis using the
three-term recurrence, re-orthonormalizes with QR, and extracts estimates with Rayleigh-Ritz.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]

_FIRST_DEGREE, _USUAL_DEGREE = 3, 12
# Maximum number of low outlier eigenvalues (e.g. from a constant dimension) used as filter roots.
_MAX_OUTLIERS = 3
# Cap the amplification per iteration so that QR can still recover the weakest directions.
_MAX_GROWTH = 1e8


class Eigenpairs(NamedTuple):
    """Descending eigenvalues, unit eigenvectors as columns, and residual norms `|Vq - eq|`."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray
    passes: int


class ConvergenceError(ArithmeticError):
    """The residuals did not fall below the tolerance within the maximum number of passes."""


class _CovarianceOperator:
    """Counts passes and runs Lanczos on one extra column per pass to bound the spectrum."""

    def __init__(self, product: Product, probe: np.ndarray):
        self._product = product
        self._probe = probe / np.linalg.norm(probe)
        self._krylov = self._images = np.empty((len(probe), 0))
        self.passes = 0

    def __matmul__(self, block: np.ndarray) -> np.ndarray:
        self.passes += 1
        image = self._product(np.column_stack([block, self._probe]))
        if self.passes <= len(self._probe):
            self._krylov = np.column_stack([self._krylov, self._probe])
            self._images = np.column_stack([self._images, image[:, -1]])
            self._probe = np.linalg.qr(np.column_stack([self._krylov, image[:, -1]]))[
                0
            ][:, -1]
        return image[:, :-1]

    def low_end(self, cutoff: float) -> tuple[float, np.ndarray]:
        """Return the estimated lower bound of the spectrum and the outliers excluded from it.

        On a flat spectrum, a tight bound saves most of the passes.
        """
        if self.passes <= _FIRST_DEGREE:
            return 0.0, np.empty(0)
        values, _, _, residuals = _rayleigh_ritz(self._krylov, self._images)
        is_converged_low = (values < cutoff / 2) & (residuals < 1e-7 * cutoff)
        bound_index = np.flatnonzero(~is_converged_low).max(initial=0)
        outliers = values[bound_index + 1 :][
            -np.diff(values[bound_index:]) > 1e-6 * cutoff
        ]
        if len(outliers) > _MAX_OUTLIERS:
            bound_index, outliers = -1, outliers[:0]
        return max(values[bound_index] - residuals[bound_index], 0.0), outliers


def leading_eigenpairs(
    product: Product,
    dimensions: int,
    count: int,
    tolerance: float = 1e-13,
    max_passes: int = 1000,
    seed: int = 0,
) -> Eigenpairs:
    """Compute the top `count` eigenpairs to within `tolerance` times the largest eigenvalue.

    Each residual bounds the distance to a true eigenvalue. The basis is oversampled by 50% to
    widen the spectral gap between the requested eigenvalues and those that the filter damps.
    """
    rng = np.random.default_rng(seed)
    covariance = _CovarianceOperator(product, rng.standard_normal(dimensions))
    block_size = min(dimensions, count + max(count // 2, 8))
    block = rng.standard_normal((dimensions, block_size))
    while covariance.passes < max_passes:
        basis = np.linalg.qr(block)[0]
        values, vectors, images, residuals = _rayleigh_ritz(basis, covariance @ basis)
        abs_tolerance = tolerance * abs(values[0])
        if (max_residual := residuals[:count].max()) <= abs_tolerance:
            leading = values[:count], vectors[:, :count], residuals[:count]
            return Eigenpairs(*leading, covariance.passes)

        # Lock converged eigenvectors and deflate them from the active block.
        num_locked = int(np.argmax(residuals > abs_tolerance / 10))
        lower_bound, outliers = covariance.low_end(values[-1])
        centre, radius = _damped_interval(
            values, residuals, count, lower_bound, abs_tolerance
        )
        distances = np.abs(np.r_[outliers, values[num_locked:count]] - centre) / radius
        growth = np.arccosh(np.maximum(distances, 1.001))
        required_degree = np.ceil(
            np.log(10 * max_residual / abs_tolerance) / growth[-1]
        )
        passes_used = covariance.passes
        max_degree = (
            max(_USUAL_DEGREE, passes_used // 2) if passes_used > 1 else _FIRST_DEGREE
        )
        degree = int(
            max(
                min(required_degree, np.log(_MAX_GROWTH) // growth.max(), max_degree), 1
            )
        )
        locked = vectors[:, :num_locked]
        active = (vectors[:, num_locked:], images[:, num_locked:])
        filtered = _apply_chebyshev_filter(
            covariance, *active, locked, centre, radius, degree
        )
        for outlier in outliers:
            filtered = covariance @ filtered - outlier * filtered
        block = np.column_stack([locked, filtered])
    raise ConvergenceError(
        f"residuals are still above {tolerance} after {max_passes} passes"
    )


def _rayleigh_ritz(basis: np.ndarray, images: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the Ritz values, vectors, their images and residual norms, by descending value."""
    projected = basis.T @ images
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    values = values[::-1]
    vectors = basis @ rotation[:, ::-1]
    images = images @ rotation[:, ::-1]
    return values, vectors, images, np.linalg.norm(images - vectors * values, axis=0)


def _damped_interval(
    values: np.ndarray,
    residuals: np.ndarray,
    count: int,
    lower_bound: float,
    min_radius: float,
) -> tuple[float, float]:
    """Return the centre and radius of the unwanted spectrum, up to the smallest Ritz value.

    If that value ties with a requested eigenvalue, the interval ends below both. Otherwise the
    filter would amplify neither.
    """
    lower_bound = max(min(lower_bound, values[-1] - residuals[-1]), 0.0)
    cutoff = min(values[-1], lower_bound + 0.95 * (values[:count][-1] - lower_bound))
    radius = max((cutoff - lower_bound) / 2, min_radius)
    return lower_bound + radius, radius


def _apply_chebyshev_filter(
    covariance: _CovarianceOperator,
    block: np.ndarray,
    image: np.ndarray,
    locked: np.ndarray,
    centre: float,
    radius: float,
    degree: int,
) -> np.ndarray:
    """Apply the Chebyshev polynomial to `block`, reusing its `image` to save the first pass."""

    def shift_and_deflate(vectors: np.ndarray, images: np.ndarray) -> np.ndarray:
        shifted = (images - centre * vectors) / radius
        return shifted - locked @ (locked.T @ shifted)

    previous = block
    current = shift_and_deflate(block, image)
    for _ in range(degree - 1):
        previous, current = (
            current,
            2 * shift_and_deflate(current, covariance @ current) - previous,
        )
    return current
