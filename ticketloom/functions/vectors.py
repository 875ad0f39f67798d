"""Helpers for converting vectors between Arrow batches and NumPy matrices inside Spark tasks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


class SparseRows(NamedTuple):
    """A sparse matrix of `height` rows in coordinate (COO) format, with entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    @classmethod
    def from_arrow(cls, vectors: pa.StructArray) -> SparseRows:
        """Build a matrix from MLlib sparse vectors unwrapped to struct(indices, values)."""
        indices = vectors.field("indices")
        values = vectors.field("values")
        coo_arrays = (
            indices.value_parent_indices(),
            indices.flatten(),
            values.flatten(),
        )
        return cls(*(array.to_numpy() for array in coo_arrays), len(vectors))

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, one column at a time to limit memory use on long texts."""
        product = np.empty((self.height, dense.shape[1]), order="F")
        for col_idx, column in enumerate(dense.T):
            terms = column[self.columns] * self.values
            product[:, col_idx] = np.bincount(self.rows, terms, self.height)
        return product


def pack_vector(vector: Column | str) -> Column:
    """Serialize a numeric array column to binary as float32 values.

    Spark hashes, compares and transfers a binary value in bulk, but processes an array element by
    element. Packing pays off for vectors that are grouped, shuffled or read many times.
    """

    @F.arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        # Adding zero normalizes -0.0 to 0.0, so equal vectors have identical bytes.
        matrix = to_matrix(vectors, np.float32) + np.float32(0)
        row_type = pa.binary(matrix.itemsize * matrix.shape[1])
        rows = pa.Array.from_buffers(
            row_type, len(matrix), [None, pa.py_buffer(matrix)]
        )
        return rows.cast(pa.binary())

    return pack(vector)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert equal-length list or packed binary vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if len(vectors) == 0:
        return np.empty((0, 0), dtype)
    if vectors.null_count:
        raise ValueError("A vector is null.")
    width = len(vectors[0].as_py())
    if pa.types.is_list(vectors.type):
        values = (
            vectors.cast(pa.list_(vectors.type.value_type, width)).flatten().to_numpy()
        )
    else:
        rows = vectors.cast(pa.binary(width))
        data = rows.buffers()[1].slice(rows.offset * width, len(rows) * width)
        values = np.frombuffer(data, np.float32)
    return values.reshape(len(vectors), -1).astype(dtype, copy=False)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.sqrt(squared_norms(matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between the rows of two matrices."""
    distances = left @ (-2 * right.T)
    distances += squared_norms(left)[:, None]
    distances += squared_norms(right)
    return np.maximum(distances, 0, out=distances)


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's top k finite scores, best first, lowest index on ties."""
    remaining = scores.copy()
    rows = np.arange(len(scores))
    top_indices = np.empty((len(scores), min(k, scores.shape[1])), np.int64)
    for rank in range(top_indices.shape[1]):
        top_indices[:, rank] = remaining.argmax(axis=1)
        remaining[rows, top_indices[:, rank]] = -np.inf
    return top_indices
