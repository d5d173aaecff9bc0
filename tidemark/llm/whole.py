"""Vectors as whole numbers, for operators whose results must be exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.vectors import usable


def alike(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The rows whose ``embedding`` can be computed with, and its length.

    Null and empty vectors and those with null or non-finite components go.
    Of several lengths the most common one counts, then the greater; rows of
    another length go too.  An empty table has length 0."""
    good = vectors.filter(usable(F.col("embedding")))
    lengths = good.groupBy(F.size("embedding").alias("length")).count()
    top = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length = top["length"] if top else 0
    return good.filter(F.size("embedding") == length), length


def whole_numbers(column: pa.ListArray, length: int, scale: int, limit: int) -> np.ndarray:
    """floor(scale * x) of every component, one row per vector.

    Components beyond ``limit`` would overflow later sums and are an error."""
    x = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).reshape(-1, length)
    if x.size and np.abs(x).max() > limit:
        raise ValueError(f"a component is beyond {limit / scale:g}, too large for exact sums")
    return x.astype(np.int64)
