"""Embedding vectors as numpy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector is there, is not empty and has only finite components."""
    real = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, real), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column; all have the same length."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)
