"""Hilbert curve sort keys for randomly projected and shifted unit vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_AXES, _BITS_PER_AXIS = 16, 8
# Maximum grid shift as a fraction of the data range. Neighbours split by one grid can share a cell in another.
_MAX_SHIFT = 0.5


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates (at most 8 bits each) as big-endian bytes.

    Vectorized implementation of Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = np.array(cells.T, np.uint8, order="C")
    for level in range(bits - 1, 0, -1):
        lower_bits = np.uint8((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * lower_bits
            swap_mask = (axes[0] ^ axis) & (lower_bits ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.concatenate([axes >> level & 1 for level in reversed(range(bits))])
    return np.ascontiguousarray(
        np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T
    )


@dataclass(frozen=True)
class Curve:
    """A Hilbert ordering defined by orthogonal projection directions and a grid shift along each."""

    directions: np.ndarray
    shift: np.ndarray

    @classmethod
    def random(cls, dimension: int, seed: int) -> Curve:
        rng = np.random.default_rng(seed)
        directions = np.linalg.qr(
            rng.standard_normal((dimension, min(dimension, _AXES)))
        )[0]
        return cls(directions, rng.uniform(0, _MAX_SHIFT, directions.shape[1]))

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return Hilbert keys for `points`, which should have mean near 0 and variance near 1 in each dimension."""
        normalized = (
            1 + np.tanh(0.8 * np.einsum("nd,da->na", points, self.directions))
        ) / 2
        cells = (normalized + self.shift) / (1 + _MAX_SHIFT) * (1 << _BITS_PER_AXIS)
        return hilbert_keys(cells.astype(np.uint8), _BITS_PER_AXIS)
