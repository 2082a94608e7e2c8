"""Which embeddings can be compared, and bounded samples of them."""

from __future__ import annotations

from statistics import mode

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null or zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` with doubles, only rows that can be compared."""
    doubles = F.col("embedding").cast("array<double>")
    return vectors.select("vec_id", doubles.alias("embedding")).where(is_usable(F.col("embedding")))


def sample_vectors(vectors: DataFrame, rows: int) -> np.ndarray:
    """Of the ``rows`` vectors with the smallest hash of vec_id those of the most common length."""
    found = [r["embedding"] for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).collect()]
    length = mode(map(len, found)) if found else 0
    return np.array([v for v in found if len(v) == length], float).reshape(-1, max(length, 1))
