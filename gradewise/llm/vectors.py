"""Reading columns of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, key: str, vector: str, *more: str) -> DataFrame:
    """``key``, ``vector`` and the columns of ``more`` for rows with a usable vector.

    Left out are rows without a key, and vectors that are null, hold nothing but zeros, or hold a
    null or a value that is not finite. Of rows that share a key one is used. Vectors may differ
    in length; only those of equal length can be compared.
    """
    values = F.col(vector)
    return table.select(key, vector, *more).where(
        F.col(key).isNotNull() & values.isNotNull()
        & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(values, lambda x: x != 0)).dropDuplicates([key])


def matrix(column: pa.Array | pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    """A column of equally long vectors as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(kind)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0), kind)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)
