"""Int8 scalar quantization of vectors, with guaranteed bounds on the distances between the original vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Each code is a header (quantization step size and reconstruction error) followed by the int8 components.
_HEADER_DTYPE = np.dtype([("step", "<f4"), ("error", "<f4")])
_MAX_STEPS = np.iinfo(np.int8).max
# Upper bound on the floating-point error in a distance between vectors with norms of a few units.
_ROUNDING_TOLERANCE = 1e-6


def encode(vectors: np.ndarray) -> pa.Array:
    """Quantize each row to a binary code. The error grows with the vector's norm, so centre the vectors first."""
    codes = np.zeros(len(vectors), _layout(vectors.shape[1]))
    codes["step"] = np.maximum(
        np.abs(vectors).max(axis=1) / _MAX_STEPS, _ROUNDING_TOLERANCE
    )
    codes["steps"] = np.rint(vectors / codes["step"][:, None])
    codes["error"] = (
        np.linalg.norm(vectors - _dequantize(codes), axis=1) + _ROUNDING_TOLERANCE
    )
    return pa.array([code.tobytes() for code in codes], pa.binary())


class DecodedVectors:
    """Vectors dequantized from one or more codes, each within its reconstruction error of the original."""

    def __init__(self, encoded: pa.Array | pa.ChunkedArray) -> None:
        rows = encoded.to_numpy(zero_copy_only=False)
        codes = np.frombuffer(
            b"".join(rows), _layout(len(rows[0]) - _HEADER_DTYPE.itemsize)
        )
        self.points = _dequantize(codes)
        self.errors = codes["error"].astype(np.float64)
        self.squared_lengths = np.square(self.points).sum(axis=1)

    def distance_bounds(self, other: DecodedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the pairwise distances between the original vectors of the two sets."""
        squared_distances = (
            self.squared_lengths[:, None]
            + other.squared_lengths
            - 2 * self.points @ other.points.T
        )
        distances = np.sqrt(np.maximum(squared_distances, 0))
        errors = self.errors[:, None] + other.errors
        return distances - errors, distances + errors


def _layout(dimension: int) -> np.dtype:
    return np.dtype([*_HEADER_DTYPE.descr, ("steps", np.int8, (dimension,))])


def _dequantize(codes: np.ndarray) -> np.ndarray:
    return codes["steps"] * codes["step"].astype(np.float64)[:, None]
