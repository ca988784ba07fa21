"""Shifted Hilbert curves over random projections of unit vectors.

Points that are close on a curve are close in space, but nearby points can straddle a cell boundary and end up far
apart on the curve. Each curve uses a different shift and projection, so such points are likely to be close on at least
one. See Liao, Lopez and Leutenegger, "High Dimensional Similarity Search with Space Filling Curves".
"""

import numpy as np

AXES, BITS = 15, 4

# Maximum shift, as a fraction of the side length of the points' bounding cube.
_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell. ``cells`` has one row per axis, and keys must fit in 63 bits.

    See Skilling, "Programming the Hilbert Curve".
    """
    axes = cells.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (invert_mask ^ low_mask)
            axis ^= swap_mask
            axes[0] ^= swap_mask | invert_mask
    keys = np.zeros(cells.shape[1:], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys <<= 1
            keys |= axis >> level & 1
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys


class Curves:
    """Hilbert curves with random shifts and projections biased towards a unit-vector sample's high-variance axes."""

    def __init__(self, sample: np.ndarray, count: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self._mean = sample.mean(axis=0)
        self._centred = centred = sample - self._mean
        num_axes = min(AXES, sample.shape[1])
        self._projections = np.linalg.qr(
            centred.T @ rng.normal(size=(count, len(sample), num_axes))
        ).Q
        self._projections /= (centred @ self._projections).std(
            axis=1, keepdims=True
        ) + 1e-9
        self._shifts = rng.uniform(0, _SHIFT, (count, 1, num_axes))

    def probe_directions(self, count: int, seed: int = 1) -> np.ndarray:
        """Return ``count`` rows: the zero vector, unit vectors along which the sample varies, then their negations."""
        directions = (
            np.random.default_rng(seed).normal(size=(count // 2, len(self._centred)))
            @ self._centred
        )
        directions /= np.linalg.norm(directions, axis=1, keepdims=True) + 1e-9
        return np.vstack([np.zeros_like(self._mean), directions, -directions])[:count]

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys, indexed by [curve, vector]."""
        # Approximate the normal CDF, so that Gaussian coordinates become nearly uniform on [0, 1].
        uniform_coords = (
            1 + np.tanh(0.85 * (vectors - self._mean) @ self._projections)
        ) / 2
        cells = (uniform_coords + self._shifts) / (1 + _SHIFT) * (1 << BITS)
        return hilbert_keys(np.moveaxis(cells.astype(np.uint8), -1, 0), BITS)
