"""Vector columns: which vectors can be used, and how they become whole numbers in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: str | Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))  # NaN is above infinity
    return F.coalesce(finite, F.lit(False))


def longest(vectors: DataFrame, column: str) -> int:
    """Number of entries of the longest vector; shorter ones count as ending in zeros."""
    return vectors.agg(F.max(F.size(column))).first()[0] or 0


def as_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """One row of ``width`` entries per list, filled up with zeros."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(lists), width)
    out = np.zeros((len(lists), width), dtype=values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out
