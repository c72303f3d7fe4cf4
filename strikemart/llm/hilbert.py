"""Locality-preserving vector keys from Hilbert curves over shifted random projections."""

from dataclasses import dataclass

import numpy as np

# Each curve covers a grid with AXES dimensions and 2 ** CELL_BITS cells per axis.
AXES, CELL_BITS = 12, 5
# In standard deviations. Larger shifts would leave most vectors on one side of each axis.
MAX_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert indices of grid cells, given as one row per axis (Skilling, 2004)."""
    axes = cells.copy()
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            # Invert the first axis's low bits if this bit is set; otherwise swap with this axis's.
            invert_mask = (axis >> bit & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask

    # Interleave the bits to get the key's Gray code, then decode it.
    keys = np.zeros(axes.shape[1:], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> bit & 1)
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys


@dataclass(frozen=True)
class ShiftedCurves:
    """A set of vector orderings for maximum inner product search (MIPS).

    Indexed vectors are scaled into the unit ball and augmented with an extra component to reach
    unit norm; that component is zero for queries. This reduces MIPS to nearest neighbor search.
    """

    max_norm: float
    directions: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_norm: float, n_curves: int, seed: int
    ) -> "ShiftedCurves":
        """Draw random axes for each curve and standardize them on a sample of indexed vectors."""
        rng = np.random.default_rng(seed)
        dim = sample.shape[1] + 1
        directions = np.linalg.qr(rng.normal(size=(n_curves, max(dim, AXES), AXES)))[0][
            :, :dim
        ]
        directions = directions.transpose(2, 0, 1)
        projected = (
            directions
            @ _augment_vectors(sample, max_norm, np.zeros(len(sample), bool)).T
        )
        std = projected.std(axis=2, keepdims=True) + 1e-12
        shifts = rng.uniform(-MAX_SHIFT, MAX_SHIFT, std.shape)
        mean = projected.mean(axis=2, keepdims=True)
        return cls(max_norm, directions / std, shifts - mean / std)

    def __len__(self) -> int:
        return self.directions.shape[1]

    def __getitem__(self, index: slice) -> "ShiftedCurves":
        return ShiftedCurves(
            self.max_norm, self.directions[:, index], self.shifts[:, index]
        )

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys of `vectors`, with one row per curve."""
        projected = (
            self.directions @ _augment_vectors(vectors, self.max_norm, is_query).T
            + self.shifts
        )
        # Approximate the normal CDF so that vectors are spread evenly over each axis's cells.
        cells = (1 + np.tanh(0.85 * projected)) * (1 << CELL_BITS - 1)
        return hilbert_keys(
            np.minimum(cells, (1 << CELL_BITS) - 1).astype(np.uint8), CELL_BITS
        )


def _augment_vectors(
    vectors: np.ndarray, max_norm: float, is_query: np.ndarray
) -> np.ndarray:
    scale = np.where(is_query, np.linalg.norm(vectors, axis=1), max_norm)
    scaled = vectors / np.maximum(scale, np.finfo(float).tiny)[:, None]
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )
