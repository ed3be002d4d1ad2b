"""Embedding vectors as exact integers, packed into blocks for numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Larger components are set to this bound, so that sums of products stay within 64 bits.
LARGEST = 1 << 26


def is_whole(vector: str) -> Column:
    """True for a vector without null, NaN or infinite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def integer_vectors(df: DataFrame, scale: int, vector: str = "embedding", multiple: int = 1) -> tuple[DataFrame, int]:
    """Whole vectors as ``components``, floor(scale * x) each, and their common length.

    Shorter vectors are filled up with zeros, and the length is rounded up to a
    ``multiple``. Rows whose vector is not whole are left out.
    """
    kept = df.where(is_whole(vector))
    longest = kept.agg(F.max(F.size(vector))).first()[0] or 0
    width = max(-(-longest // multiple), 1) * multiple
    bounded = lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST))
    missing = F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size(vector))
    return kept.withColumn("components", F.concat(F.transform(vector, bounded), missing)).drop(vector), width


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of equally long integer lists as one row per list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def unpacked(value: bytes, width: int | None = None) -> np.ndarray:
    """The int64 array, or matrix of ``width`` columns, that ``tobytes`` packed."""
    found = np.frombuffer(value, dtype=np.int64)
    return found if width is None else found.reshape(-1, width)
