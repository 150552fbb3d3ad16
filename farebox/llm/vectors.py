"""Shared handling of embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def usable(vector: str) -> Column:
    """Vectors that have a direction: not null, not zero, all components finite."""
    limit = F.lit(float("inf"))
    return (F.col(vector).isNotNull() &
            F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit)) &
            F.exists(vector, lambda x: x != 0))


def one_row_per_vector(df: DataFrame, id_col: str, *columns: str) -> DataFrame:
    """One row per id, the same one in every run."""
    return df.groupBy(id_col).agg(F.min(F.struct(*columns)).alias("row")).select(id_col, "row.*")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of equally long lists as doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True) if len(rows) else rows
