"""Vectors between Spark columns and whole-number matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector is there and all of its components are numbers."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & good


def whole_numbers(column: pa.Array | pa.ChunkedArray, scale: int, length: int) -> np.ndarray:
    """One row per vector with the floor of ``scale`` times each component, as doubles; shorter vectors end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy()
    values = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if (sizes == length).all():
        return values.reshape(len(column), length)
    out = np.zeros((len(column), length))
    out[np.arange(length) < sizes[:, None]] = values
    return out
