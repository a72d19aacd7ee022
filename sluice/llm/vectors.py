"""Vector columns as integer matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scaled components beyond this, far outside any embedding, count as this: products and sums then fit 64 bits.
LARGEST = 1 << 26


def usable(table: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is there and has finite components only."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col(column).isNotNull() & finite)


def width(table: DataFrame, column: str) -> int:
    """The length of the longest vector, 0 for an empty table."""
    return table.agg(F.max(F.size(column))).first()[0] or 0


def scaled(vectors: pa.Array, scale: int, columns: int) -> np.ndarray:
    """One row of ``columns`` integers per vector: each component times ``scale``, rounded down.

    Shorter vectors end in zeros.
    """
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64)
    if len(whole) == len(vectors) * columns:
        return whole.reshape(len(vectors), columns)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(vectors)), sizes)
    place = np.arange(len(whole)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(vectors), columns), np.int64)
    out[row, place] = whole
    return out
