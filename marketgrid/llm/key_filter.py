"""A set of 64-bit keys in a bit table of fixed size that every task can hold.

It knows every key it was made of and takes a few others for known, the more the larger the
set is. So it can keep rows out of a shuffle, but never decides alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 25
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SCHEMA = "bits binary"


def _places(keys: np.ndarray) -> np.ndarray:
    mixed = keys.view(np.uint64) ^ (keys.view(np.uint64) >> np.uint64(32))
    return (mixed * _FACTOR >> np.uint64(64 - BITS)).astype(np.int64)


def _set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bits = np.zeros(1 << (BITS - 3), np.uint8)
    for batch in batches:
        places = _places(batch.column(0).to_numpy())
        np.bitwise_or.at(bits, places >> 3, np.left_shift(1, places & 7).astype(np.uint8))
    yield pa.RecordBatch.from_pydict({"bits": pa.array([bits.tobytes()])})


def _join_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bits = np.zeros(1 << (BITS - 3), np.uint8)
    for batch in batches:
        for row in batch.column(0):
            bits |= np.frombuffer(row.as_py(), np.uint8)
    yield pa.RecordBatch.from_pydict({"bits": pa.array([bits.tobytes()])})


class KeyFilter:
    """The keys of a one-column table of 64-bit integers."""

    def __init__(self, keys: DataFrame):
        # One table per task, joined in one that holds two of them at a time.
        tables = keys.coalesce(4).mapInArrow(_set_bits, _SCHEMA).coalesce(1).mapInArrow(_join_bits, _SCHEMA)
        self.bits = keys.sparkSession.sparkContext.broadcast(bytes(tables.first().bits))

    def knows(self, keys: np.ndarray) -> np.ndarray:
        places = _places(keys)
        bits = np.frombuffer(self.bits.value, np.uint8)
        return (bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)

    def column(self, key):
        """Whether the filter knows the column ``key``, which has no nulls."""

        def known(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.array(self.knows(batch.to_numpy(zero_copy_only=False)))

        return F.arrow_udf(known, "boolean")(key)
