"""Vectors from array columns as integer matrices.

Each component x counts as floor(256 * x), at most 2**24 either way, so that
sums of squares stay exact in 64 bits. Vectors may differ in length: shorter
ones count as ending in zeros.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

SCALE, LIMIT = 256.0, float(1 << 24)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def longest(vectors: DataFrame, column: str) -> int:
    """Length of the longest vector, at least 1."""
    return vectors.agg(F.max(F.size(column))).first()[0] or 1


def integer_matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a list column without nulls, one a row, as 64-bit integers."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = np.asarray(column.flatten().cast(pa.float64()))
    lengths = np.asarray(pc.list_value_length(column), np.int64)
    numbers = np.clip(np.floor(SCALE * values), -LIMIT, LIMIT).astype(np.int64)
    if len(numbers) == len(lengths) * width and (lengths == width).all():
        return numbers.reshape(-1, width)
    matrix = np.zeros((len(lengths), width), np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    matrix[row, np.arange(len(numbers)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = numbers
    return matrix
