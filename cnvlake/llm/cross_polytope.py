"""Cross-polytope hashing (Andoni et al. 2015, "Practical and Optimal LSH for Angular Distance")."""

import numpy as np

_ROTATIONS = 3
_MIN_DIMENSIONS = 64


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(d log d). d must be a power of two."""
    size, stride = len(columns), 1
    result = np.array(columns, order="C")
    while stride < size:
        upper, lower = result.reshape(size // (2 * stride), 2, -1).swapaxes(0, 1)
        upper[:], lower[:] = upper + lower, upper - lower
        stride *= 2
    return result * size**-0.5


class CrossPolytopeTables:
    """LSH tables with at least `min_buckets` buckets each, for vectors of dimension `width`.

    Each hash rotates a unit vector using three rounds of random sign flips and a Hadamard transform, then
    returns the nearest signed axis. A table concatenates as many hashes as its size requires; if there are
    several, the last may use only a subset of the axes. Adding more tables does not change the earlier ones.
    """

    def __init__(self, width: int, min_buckets: int, tables: int, seed: int = 0):
        self._size = max(1 << (width - 1).bit_length(), _MIN_DIMENSIONS)
        bits_per_hash = self._size.bit_length()
        total_bits = max((min_buckets - 1).bit_length(), bits_per_hash)
        num_full_hashes, remaining_bits = divmod(total_bits, bits_per_hash)
        self._axes = [self._size] * num_full_hashes + (
            [1 << remaining_bits - 1] if remaining_bits else []
        )
        shape = (tables, len(self._axes), _ROTATIONS, self._size, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)
        self.tables = tables
        self.buckets = 1 << total_bits

    def cells(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the top `probes` bucket ids per table for each non-zero vector. Ids are unique across tables.

        The vector's own bucket scores highest. The others are scored by how close their axes are to the vector.
        """
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((self._size, len(vectors)), np.float32)
        unit_vectors[: vectors.shape[1]] = scaled.T / np.linalg.norm(scaled, axis=1)
        return np.hstack(
            [
                table * self.buckets + self._probe(unit_vectors, table, probes)
                for table in range(self.tables)
            ]
        )

    def _probe(self, unit_vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
        num_vectors = unit_vectors.shape[1]
        buckets = np.zeros((num_vectors, 1), np.int64)
        scores = np.zeros((num_vectors, 1), np.float32)
        for num_axes, rotation_signs in zip(self._axes, self._signs[table]):
            rotated = unit_vectors
            for signs in rotation_signs:
                rotated = hadamard(rotated * signs)
            vertices, projections = _top_k(
                np.hstack([rotated[:num_axes].T, -rotated[:num_axes].T]), probes
            )
            top_idx, scores = _top_k(
                (scores[:, :, None] + projections[:, None, :]).reshape(num_vectors, -1),
                probes,
            )
            bucket_idx, vertex_idx = np.divmod(top_idx, vertices.shape[1])
            buckets = np.take_along_axis(
                buckets, bucket_idx, 1
            ) * 2 * num_axes + np.take_along_axis(vertices, vertex_idx, 1)
        return buckets


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    cutoff = max(values.shape[1] - k, 0)
    indices = (
        values.argmax(axis=1)[:, None]
        if k == 1
        else np.argpartition(values, cutoff, axis=1)[:, cutoff:]
    )
    return indices, np.take_along_axis(values, indices, 1)
