"""Convert embedding columns to matrices and compute their principal axes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit

from milepost.llm.arrays import list_sizes


def is_finite(vector_col: str) -> Column:
    """Return whether the vector is non-null and has no null, infinite or NaN components."""
    return coalesce(forall(vector_col, lambda x: F.abs(x) < float("inf")), lit(False))


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to zero-padded float64 rows, preserving direction but not magnitude.

    Each row is scaled by a power of two, which adds no rounding error and keeps its squares within
    floating-point range.
    """
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < list_sizes(vectors)[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. All rows must be nonzero."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_principal_axes(vectors: DataFrame, dim: int) -> np.ndarray:
    """Return an orthonormal basis whose leading columns capture most of the unit vectors' energy.

    The moments are not centred, so rotating vectors into this basis preserves cosine similarity.
    """

    def sum_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_matrix = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = normalize_rows(to_scaled_matrix(batch["embedding"], dim))
            gram_matrix += unit_vectors.T @ unit_vectors
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(gram_matrix),
                "moment": gram_matrix[gram_matrix != 0],
            }
        )

    partial_sums = vectors.select("embedding").mapInArrow(
        sum_second_moments, "cell long, moment double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    moments = np.zeros((dim, dim))
    moments.flat[totals["cell"].to_numpy()] = totals["moment"].to_numpy()
    return np.ascontiguousarray(np.linalg.eigh(moments).eigenvectors[:, ::-1])
