"""Embedding vectors as whole numbers, on which sums are exact whatever their order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
# Entries of a larger size count as this: sums of squares then fit in 64 bits.
LARGEST_ENTRY = 32_768


def usable_vectors(vectors: DataFrame, vector_column: str) -> tuple[DataFrame, int]:
    """The rows whose vector can be used, and the vectors' length.

    A vector must have entries and hold neither nulls nor infinite or undefined entries. One that is
    shorter than the longest lacks entries, so it cannot be used either.
    """
    vector = F.col(vector_column)
    sound = F.forall(vector, lambda entry: F.coalesce(F.abs(entry) < float("inf"), F.lit(False)))
    rows = vectors.filter((F.size(vector) > 0) & sound)
    length = rows.agg(F.max(F.size(vector))).first()[0] or 0
    return rows.filter(F.size(vector) == length), length


def whole_numbers(column: pa.Array, length: int) -> np.ndarray:
    """The vectors of one batch as rows of floor(1024 x)."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), length)
    return np.floor(SCALE * np.clip(entries, -LARGEST_ENTRY, LARGEST_ENTRY)).astype(np.int64)
