"""Keys on several shifted Hilbert curves. Vectors with a large inner product get nearby keys."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Number of projected axes and bits per axis, chosen so that a key fits in a long.
AXES, AXIS_BITS = 10, 6
# Maximum shift of a curve's grid, as a fraction of its side length.
_MAX_SHIFT = 0.25


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, which must be below `2 ** bits`.

    See Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = np.array(cells.T, np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(len(cells), np.int64)
    parity = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= (axis >> level) & 1
            index = (index << 1) | parity
    return index


@dataclass(frozen=True)
class HilbertCurves:
    """Hilbert curves, each with its own shift and a random projection scaled to the data."""

    max_norm: float
    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_norm: float, num_curves: int, seed: int
    ) -> HilbertCurves:
        rng = np.random.default_rng(seed)
        points = _project_to_unit_sphere(sample, max_norm)
        centre = points.mean(axis=0)
        projections = rng.standard_normal((num_curves, points.shape[1], AXES))
        stddevs = ((points - centre) @ projections).std(axis=1, keepdims=True)
        shifts = rng.uniform(0, _MAX_SHIFT, (num_curves, AXES))
        return cls(
            max_norm, centre, projections / np.where(stddevs > 0, stddevs, 1), shifts
        )

    def keys(self, vectors: np.ndarray, as_queries: bool) -> np.ndarray:
        """Return the Hilbert keys, with one row per vector and one column per curve."""
        scale = (
            np.linalg.norm(vectors, axis=1, keepdims=True)
            if as_queries
            else self.max_norm
        )
        points = _project_to_unit_sphere(vectors, scale) - self.centre
        keys = []
        for projection, shift in zip(self.projections, self.shifts):
            # Approximate the normal CDF so that points are spread evenly across the cells.
            cdf = (1 + np.tanh(0.85 * points @ projection)) / 2
            cells = np.floor((cdf * (1 - _MAX_SHIFT) + shift) * (1 << AXIS_BITS))
            keys.append(hilbert_index(cells, AXIS_BITS))
        return np.column_stack(keys)


def _project_to_unit_sphere(
    vectors: np.ndarray, scale: float | np.ndarray
) -> np.ndarray:
    """Scale the vectors and append a dimension that gives them unit norm.

    Queries are scaled by their own norm and other vectors by the maximum norm. This reduces maximum
    inner product search to nearest neighbour search (Neyshabur and Srebro, 2015).
    """
    scaled = vectors / scale
    extra_dim = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))
    return np.column_stack([scaled, extra_dim])
