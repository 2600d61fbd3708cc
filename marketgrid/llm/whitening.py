"""Embeddings turned and scaled so that their leading components are uncorrelated with variance one.

Cross-products are counted exactly, bit by bit. Each dimension of a block of rows is shifted
to start at zero and cut into bit planes, 64 rows to a word. The cross-product of two
dimensions is then the number of bits that a plane of one and a plane of the other have in
common, times the two planes' powers of two, over all pairs of planes. Whole numbers stay
whole until the covariance is centred, so no rounding depends on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrid.llm.tables import stored
from marketgrid.llm.vectors import usable_vectors, whole_numbers

# Added to every entry, so that entries of common embeddings are positive.
OFFSET = 100_000
COMPONENTS = 8
BLOCK_ROWS = 4096
EXACT = pa.decimal128(38, 0)


def _planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Bit planes (dimension, bit, word) of rows of numbers from 0."""
    shifts = np.arange(bits)[None, :, None]
    planes = np.packbits((values.T[:, None, :] >> shifts & 1).astype(np.uint8), axis=2)
    return np.pad(planes, ((0, 0), (0, 0), (0, -planes.shape[2] % 8))).view(np.uint64)


def _block_products(rows: np.ndarray) -> np.ndarray:
    """The sums of x_i x_j over the rows, for i up to j; the other half stays zero."""
    least = rows.min(axis=0)
    shifted = rows - least
    bits = max(1, int(shifted.max()).bit_length())
    if len(rows).bit_length() + 2 * bits > 62:
        # Very uneven entries: sums of fewer rows fit in 64 bits.
        half = len(rows) // 2
        return _block_products(rows[:half]) + _block_products(rows[half:])
    planes = _planes(shifted, bits)
    powers = 1 << np.arange(bits, dtype=np.int64)
    width = rows.shape[1]
    products = np.zeros((width, width), np.int64)
    for i in range(width):
        common = np.bitwise_count(planes[i, None, :, None, :] & planes[i:, None, :, :])
        products[i, i:] = powers @ common.sum(axis=3, dtype=np.int64) @ powers
    # From shifted entries back to x, in numbers without a limit.
    sums, least = shifted.sum(axis=0).astype(object), least.astype(object)
    undone = np.outer(sums, least) + np.outer(least, sums) + len(rows) * np.outer(least, least)
    return products.astype(object) + np.triu(undone)


def cross_products(rows: np.ndarray) -> np.ndarray:
    """The exact sums of x_i x_j over rows of whole numbers, for i up to j."""
    return sum((_block_products(rows[at:at + BLOCK_ROWS]) for at in range(0, len(rows), BLOCK_ROWS)),
               np.zeros((rows.shape[1],) * 2, object))


def _scatter(length: int):
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length + 1, length + 1), object)
        for batch in batches:
            rows = whole_numbers(batch.column(0), length) + OFFSET
            # Products with a last dimension of ones are the sums and the number of rows.
            total += cross_products(np.column_stack([rows, np.ones(len(rows), np.int64)]))
        first, second = np.triu_indices(length + 1)
        yield pa.RecordBatch.from_pydict({"i": first.astype(np.int32), "j": second.astype(np.int32),
                                          "total": pa.array(total[first, second].tolist(), EXACT)})

    return scatter


@dataclass(frozen=True)
class Whitening:
    """What turns vectors into uncorrelated components, learned from ``count`` vectors.

    ``sums`` are exact; ``axes`` has one column per component, ``variances`` and ``shares`` (of
    the total variance) one entry.
    """

    count: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    shares: np.ndarray

    def apply(self, rows: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """The components of rows of whole numbers, and the exact sum of (count x - sum)^2 of each row."""
        sums = np.array(self.sums, object)
        means, rest = sums // self.count, sums % self.count
        near = rows - means.astype(np.int64)
        whitened = (near - (rest / self.count).astype(float)) @ (self.axes / np.sqrt(self.variances))
        fits = self.count * int(np.abs(near).max(initial=0)) * rows.shape[1] < 2**62
        squares, mixed = (near ** 2).sum(axis=1), near.astype(np.int64 if fits else object) @ rest.astype(np.int64 if fits else object)
        deviations = self.count ** 2 * squares.astype(object) - 2 * self.count * mixed.astype(object) + int((rest ** 2).sum())
        return whitened, deviations.tolist()


def fit_whitening(rows: DataFrame, length: int, vector_column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn from every row; nothing can be learned from an empty table or from equal vectors.

    A task sends one number for each pair of dimensions, whatever its number of rows. There are
    fewer than ``components`` where the vectors vary in fewer directions.
    """
    if not length:
        return None
    found = (rows.select(vector_column).mapInArrow(_scatter(length), "i int, j int, total decimal(38,0)")
             .groupBy("i", "j").agg(F.sum("total").alias("total")).collect())
    total = {(row.i, row.j): int(row.total) for row in found}
    count, sums = total[length, length], [total[i, length] for i in range(length)]
    covariance = np.empty((length, length))
    for i, j in combinations_with_replacement(range(length), 2):
        covariance[i, j] = covariance[j, i] = (count * total[i, j] - sums[i] * sums[j]) / count ** 2
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > np.trace(covariance) * length * np.finfo(float).eps]
    if not len(order):
        return None
    return Whitening(count, sums, axes[:, order], variances[order], variances[order] / np.trace(covariance))


def _identity_error(whitened: DataFrame, components: int) -> float:
    """The largest difference between the covariance of the whitened vectors and the identity."""
    pairs = list(combinations_with_replacement(range(components), 2))
    found = whitened.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs, strict=True))


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """One row per usable vector and component: vec_id, component (from 1, by falling variance),
    n (vectors learned from), deviation (exact, see ``Whitening.apply``), whitened, explained (the
    component's share of all variance) and identity_error (how far the covariance of all whitened
    vectors is from the identity at most).

    Rows without a usable vector are dropped (see ``usable_vectors``) and repeated rows all count.
    An empty table, or one of equal vectors, gives no rows; further columns are ignored.
    """
    rows, length = usable_vectors(vectors, vector_column)
    model = fit_whitening(rows, length, vector_column, components)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            whitened, deviations = model.apply(whole_numbers(batch, length) + OFFSET)
            yield pa.StructArray.from_arrays([pa.array(deviations, EXACT), pa.array(list(whitened), pa.list_(pa.float64()))],
                                             ["deviation", "whitened"])

    found = F.arrow_udf(apply, "struct<deviation:decimal(38,0),whitened:array<double>>")(vector_column)
    turned = rows.limit(0) if model is None else rows
    turned = stored(turned.select(F.col(id_column).alias("vec_id"), found.alias("found")).select("vec_id", "found.*"), "whitened")
    if model is None:
        count, shares, error = 0, [], 0.0
    else:
        count, shares, error = model.count, model.shares.tolist(), _identity_error(turned, len(model.shares))
    return turned.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(count).cast("bigint").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, shares or [0.0]))[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))
