"""Randomly shifted Hilbert curves over low-dimensional projections of vectors."""

from dataclasses import dataclass

import numpy as np

AXES = 10
BITS = 6


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, which must be below ``2 ** bits``.

    Uses the algorithm from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits are the Gray code of the Hilbert index.
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys


@dataclass(frozen=True)
class Curves:
    """Hilbert orderings in which vectors with a large inner product tend to be close together.

    An extra coordinate maps all candidates onto a sphere, and queries are normalized onto its
    equator, reducing maximum inner product search to nearest neighbor search (Neyshabur and
    Srebro, 2015). Each curve uses its own random projection and random grid shift.
    """

    radius: float
    projections: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, radius: float, count: int) -> "Curves":
        """Fit ``count`` grids to a sample. ``radius`` is the maximum norm over all vectors."""
        rng = np.random.default_rng(0)
        projections = rng.normal(size=(count, sample.shape[1] + 1, AXES))
        projected = _lift_to_unit_sphere(sample, radius) @ projections
        stds = projected.std(axis=1, keepdims=True) + 1e-9
        shifts = rng.uniform(-0.5, 0.5, stds.shape) * stds
        return cls(
            radius, projections, projected.mean(axis=1, keepdims=True) + shifts, stds
        )

    def keys(self, vectors: np.ndarray, as_queries: bool) -> np.ndarray:
        """Return the Hilbert key of each vector on each curve, with one row per curve."""
        radius = lengths(vectors)[:, None] if as_queries else self.radius
        z_scores = (
            _lift_to_unit_sphere(vectors, radius) @ self.projections - self.centres
        ) / self.spreads
        # Approximate the normal CDF so that vectors are distributed about evenly across cells.
        cdf = 0.5 + 0.5 * np.tanh(0.85 * z_scores)
        cells = np.minimum(cdf * 2**BITS, 2**BITS - 1).reshape(-1, AXES)
        return hilbert_keys(cells, BITS).reshape(len(self.projections), -1)


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, even if its square would overflow or underflow."""
    return np.hypot.reduce(vectors, axis=1, initial=0.0)


def _lift_to_unit_sphere(vectors: np.ndarray, radius: np.ndarray | float) -> np.ndarray:
    scaled = vectors / radius
    return np.c_[scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
