"""Columns of vectors as Spark conditions and numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_vector(column: str) -> Column:
    """True for vectors that have components, all of them present and finite."""
    sound = F.forall(F.col(column).cast("array<double>"),
                     lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(column) > 0) & sound, F.lit(False))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row per vector; all vectors have the same length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
