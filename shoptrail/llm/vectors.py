"""Helpers for validating embedding columns and converting them to NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.llm.batches import flatten_list_array


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and all its components are finite numbers."""
    all_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int, dtype: type) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``dim`` columns."""
    components, lengths = flatten_list_array(vectors)
    matrix = np.zeros((len(lengths), dim), dtype)
    matrix[np.arange(dim) < lengths[:, None]] = components
    return matrix


def as_unit_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return a float64 matrix of L2-normalized vectors. The vectors must be non-zero."""
    matrix = as_matrix(vectors, dim, np.float64)
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
