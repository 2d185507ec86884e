"""Moving array columns between Arrow batches and numpy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A rows-by-values view of equally long, non-null arrays. Null values become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = (
            vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()
        )
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """One array per row of ``matrix``."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_ragged(owners: np.ndarray, values: np.ndarray, rows: int) -> pa.Array:
    """One array per row from 0 to ``rows``, holding the values it owns. ``owners`` must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(rows + 1)).astype(np.int32), values
    )


def gather(
    values: np.ndarray, positions: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """``values.take`` for positions known to be in range. Skipping the bounds check makes it three times as fast."""
    return values.take(positions, axis, mode="wrap")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """The probability that belongs to the log-odds."""
    return 1.0 / (1.0 + np.exp(np.minimum(-log_odds, 700.0)))


def rowwise_product(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``rows @ weights``, with the same bits for equal rows wherever they stand in the batch.

    BLAS treats the rows at the edge of a batch differently, which would break ties between copies.
    """
    return np.einsum(
        "ij,kj->ik", np.ascontiguousarray(rows), np.ascontiguousarray(weights.T)
    )
