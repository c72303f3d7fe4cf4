"""Beta distribution quantiles, for which Spark has no built-in function."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from strikemart.llm.arrays import struct_array

_GRID = np.linspace(0, 1, 513)
_BATCH_ROWS = 256


def beta_interval(alpha: Column, beta: Column, tail_prob: float) -> Column:
    """Return the equal-tailed interval (`low`, `high`) with `tail_prob` in each tail.

    Both shape parameters must be positive and non-null.
    """

    @arrow_udf("low double, high double")
    def beta_bounds(alphas: pa.Array, betas: pa.Array) -> pa.Array:
        a, b = alphas.to_numpy(), betas.to_numpy()
        return struct_array(
            low=beta_quantile(a, b, tail_prob), high=1 - beta_quantile(b, a, tail_prob)
        )

    return beta_bounds(alpha, beta)


def beta_quantile(alpha: np.ndarray, beta: np.ndarray, prob: float) -> np.ndarray:
    """Compute each distribution's `prob` quantile, accurate to about four decimal places."""
    quantiles = np.empty(len(alpha))
    for start in range(0, len(alpha), _BATCH_ROWS):
        chunk = slice(start, start + _BATCH_ROWS)
        quantiles[chunk] = _integrated_quantile(alpha[chunk], beta[chunk], prob)
    return quantiles


def _integrated_quantile(
    alpha: np.ndarray, beta: np.ndarray, prob: float
) -> np.ndarray:
    """Compute quantiles by integrating the density over log odds, where it is smooth and unimodal.

    A single grid, dense at the mode and coarser in the tails, works for parameters of any size.
    """
    mode = np.log(alpha / beta)
    stddev = np.sqrt(1 / alpha + 1 / beta)
    scale = np.minimum(stddev, 1)
    left, right = (
        np.arcsinh((6 * stddev + 20 / shape) / scale) for shape in (alpha, beta)
    )
    grid = (left + right) * _GRID[:, None] - left
    log_odds = mode + scale * np.sinh(grid)
    log_density = -alpha * np.logaddexp(0, -log_odds) - beta * np.logaddexp(0, log_odds)
    density = np.exp(log_density - log_density.max(axis=0)) * np.cosh(grid)
    # Apply the trapezoidal rule with a derivative correction at the upper endpoint.
    cdf = density.cumsum(axis=0) - density / 2 - np.gradient(density, axis=0) / 12
    cdf /= cdf[-1]

    # Treat the density as linear within the grid interval that contains the quantile.
    bracket = (cdf < prob).sum(axis=0) + [[-1], [0]]
    (s0, s1), (d0, d1), (p0, p1) = (
        np.take_along_axis(x, bracket, 0) for x in (grid, density, cdf)
    )
    fraction = (prob - p0) / (p1 - p0)
    position = s0 + (s1 - s0) * fraction * (d0 + d1) / (
        d0 + np.sqrt(d0**2 + fraction * (d1**2 - d0**2))
    )
    return np.exp(-np.logaddexp(0, -mode - scale * np.sinh(position)))
