"""Embedding vector helpers: column expressions and conversions between Arrow batches and NumPy matrices."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSIONS = 384

# Number of vectors a task processes at a time, chosen so its matrices fit in the CPU cache.
BLOCK_ROWS = 1024


def max_abs(vector: Column | str) -> Column:
    """Return the maximum absolute value in the vector."""
    return F.greatest(F.array_max(vector), -F.array_min(vector))


def is_valid_vector(vector: Column | str, dimensions: int = DIMENSIONS) -> Column:
    """Check that a vector has the expected length, contains only finite values and is not all zeros."""
    # array_contains returns null rather than false when the array contains a null, so this rejects NaNs and nulls.
    no_missing_values = ~F.array_contains(vector, F.lit(math.nan).cast("float"))
    return (
        (F.size(vector) == dimensions)
        & no_missing_values
        & ~max_abs(vector).isin(0.0, math.inf)
    )


def cosine(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two equal-length vector columns, or 0 if either vector is zero."""

    @F.arrow_udf("double")
    def row_cosine(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        return pa.array(
            np.einsum("ij,ij->i", unit_matrix(left_vectors), unit_matrix(right_vectors))
        )

    return row_cosine(left, right)


def iter_blocks[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Rows],
) -> Iterator[Rows]:
    """Yield non-empty slices of at most `BLOCK_ROWS` rows from Arrow batches."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            yield batch.slice(start, BLOCK_ROWS)


def mark_group_starts(*columns: pa.Array) -> np.ndarray:
    """Return a boolean mask of the first row in each group. The key columns must be sorted and non-null."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
            zero_copy_only=False
        )
    return is_start


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length vectors to a float64 matrix with one row per vector."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow array of vectors."""
    num_rows, dimensions = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * dimensions, matrix.ravel()
    )


def normalize(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in place, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    matrix /= np.where(norms > 0, norms, 1)[:, None]
    return matrix


def unit_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert Arrow vectors to a matrix of L2-normalized rows, whose dot products are cosine similarities."""
    return normalize(to_matrix(vectors))
