"""Double-precision operations on batches of non-zero vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SIGN_BITS = 63


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, each scaled by a power of two so that squaring cannot overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def group_by_length(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by length and yield each group's indices and scaled matrix."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield indices, to_scaled_matrix(vectors.take(indices))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def pairwise_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the cosine similarity between each row of ``left`` and each row of ``right``."""
    similarities = left @ right.T
    similarities /= np.outer(
        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    )
    return similarities


def random_hyperplane_hashes(
    matrix: np.ndarray, seed: int, hash_index: int
) -> np.ndarray:
    """Hash each row to its sign bits against ``SIGN_BITS`` random hyperplanes, set by ``seed`` and ``hash_index``."""
    hyperplanes = np.random.default_rng([seed, hash_index]).standard_normal(
        (matrix.shape[1], SIGN_BITS)
    )
    return (matrix @ hyperplanes > 0) @ (1 << np.arange(SIGN_BITS))
