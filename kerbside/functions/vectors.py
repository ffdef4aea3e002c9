"""Dense feature vectors, stored as fixed-length arrays of doubles."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.shipping import register_module_by_value

register_module_by_value(__name__)

_NOT_FINITE_MESSAGE = (
    "feature vectors must hold finite numbers only; impute or drop incomplete rows"
)


def assemble_vector(columns: Sequence[str | Column]) -> Column:
    """Assemble numeric ``columns`` into a single vector."""
    return F.array(*columns).cast("array<double>")


def unpack_vector(vector: str, names: Sequence[str]) -> list[Column]:
    """Split a vector into named columns; the inverse of :func:`assemble_vector`."""
    return [F.col(vector)[i].alias(name) for i, name in enumerate(names)]


def dot(vector: Column, coefficients: Sequence[float]) -> Column:
    """Compute the dot product of a vector and constant coefficients."""
    return sum(
        (vector[i] * coefficient for i, coefficient in enumerate(coefficients)),
        F.lit(0.0),
    )


def interpolate(start: Column, end: Column, fraction: Column) -> Column:
    """Linearly interpolate from ``start`` to ``end`` by ``fraction``."""
    return F.zip_with(start, end, lambda x, y: x + fraction * (y - x))


def map_indicators(
    vector: Column, continuous: int, change: Callable[[Column], Column]
) -> Column:
    """Apply ``change`` to all but the first ``continuous`` components of the vector."""
    return F.transform(
        vector, lambda x, i: F.when(i < continuous, x).otherwise(change(x))
    )


def require_no_nulls(vector: Column) -> Column:
    """Return the vector, raising an error on null elements that MLlib would silently read as 0."""
    return F.when(
        F.exists(vector, F.isnull), F.raise_error(_NOT_FINITE_MESSAGE)
    ).otherwise(vector)


def as_mllib_vector(vector: Column) -> Column:
    """Convert the array to an MLlib dense vector."""
    return array_to_vector(require_no_nulls(vector))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of vectors to a NumPy matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    if not np.isfinite(matrix).all():
        raise ValueError(_NOT_FINITE_MESSAGE)
    return matrix


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow array of vectors; the inverse of :func:`as_matrix`."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )
