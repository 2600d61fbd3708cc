"""Embeddings compressed to one byte per part: the nearest entry of that part's codebook.

Nearest entries are found by equal-average search. The squared gap between two vectors' sums,
over their length, is never more than their squared distance. So entries are kept in order
of their sums, and the search moves outward from a part's own sum until the gap alone
exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrid.llm.tables import stored
from marketgrid.llm.vectors import usable_vectors, whole_numbers

PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Parts with close sums that are searched for together, and entries looked at in one step.
BLOCK = 256
STEP = 64


class EqualAverageSearch:
    """The nearest of some entries, given as rows of whole numbers; of equally near ones, the first."""

    def __init__(self, entries: np.ndarray):
        sums = entries.sum(axis=1)
        self.order = np.argsort(sums, kind="stable")
        self.entries, self.sums = entries[self.order], sums[self.order]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``parts`` the nearest entry's place and its squared distance."""
        length = max(1, parts.shape[1])
        largest = max((int(np.abs(rows).max(initial=0)) for rows in (parts, self.entries)), default=0)
        # Floating-point products are much faster, and exact as long as no sum needs over 53 bits.
        kind = float if 4 * length * largest ** 2 < 2**53 else np.int64
        rows, entries = parts.astype(kind), self.entries.astype(kind)
        own, sizes = (rows ** 2).sum(axis=1), (entries ** 2).sum(axis=1)
        sums = parts.sum(axis=1)
        by_sum = np.argsort(sums, kind="stable")
        places, distances = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
        for at in range(0, len(parts), BLOCK):
            block = by_sum[at:at + BLOCK]
            low = high = int(np.searchsorted(self.sums, sums[block[len(block) // 2]]))
            best = np.full(len(block), np.iinfo(np.int64).max, kind)
            place = np.full(len(block), len(self.order))
            while low > 0 or high < len(self.order):
                steps = []
                if low > 0 and (low == high or self._in_reach(sums[block] - self.sums[low - 1], best, length)):
                    steps.append((max(0, low - STEP), low))
                if high < len(self.order) and (low == high or self._in_reach(self.sums[high] - sums[block], best, length)):
                    steps.append((high, min(len(self.order), high + STEP)))
                if not steps:
                    break
                for first, last in steps:
                    some = first + np.argsort(self.order[first:last])
                    found = own[block, None] - 2 * (rows[block] @ entries[some].T) + sizes[some]
                    column = found.argmin(axis=1)
                    distance, index = found[np.arange(len(block)), column], self.order[some[column]]
                    nearer = (distance < best) | (distance == best) & (index < place)
                    best, place = np.where(nearer, distance, best), np.where(nearer, index, place)
                    low, high = min(low, first), max(high, last)
            places[block], distances[block] = place, best
        return places, distances

    @staticmethod
    def _in_reach(gaps: np.ndarray, best: np.ndarray, length: int) -> bool:
        """Whether an entry at these gaps, or one beyond it, can still be as near as the best of any part."""
        return bool(((gaps <= 0) | (gaps.astype(float) ** 2 <= best.astype(float) * length * (1 + 1e-9))).any())


@dataclass(frozen=True)
class Codebooks:
    """The entries of each part; ``length`` is that of whole vectors."""

    length: int
    parts: list[np.ndarray]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The code of each vector, one column per part, and its squared distance from what the code stands for."""
        pieces = np.array_split(vectors, len(self.parts), axis=1)
        found = [EqualAverageSearch(entries).nearest(piece) for entries, piece in zip(self.parts, pieces, strict=True)]
        return np.column_stack([places for places, _ in found]), sum(distances for _, distances in found)

    def sha256(self) -> str:
        """A digest of all entries' numbers, by part, entry and place, with commas between them."""
        return hashlib.sha256(",".join(str(x) for part in self.parts for x in part.ravel()).encode()).hexdigest()


def _first_codebooks(rows: DataFrame, length: int, parts: int, id_column: str, vector_column: str) -> Codebooks:
    first = rows.orderBy(id_column, vector_column).limit(ENTRIES).select(vector_column).toArrow().column(0)
    vectors = whole_numbers(first.combine_chunks(), length)
    return Codebooks(length, np.array_split(vectors, parts, axis=1))


def _sums(books: Codebooks):
    """Per part and entry, the number and the sum of the pieces that lie nearest to it in one task."""
    widths = [entries.shape[1] for entries in books.parts]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(entries), np.int64) for entries in books.parts]
        sums = [np.zeros(entries.shape, np.int64) for entries in books.parts]
        for batch in batches:
            vectors = whole_numbers(batch.column(0), books.length)
            codes, _ = books.nearest(vectors)
            for part, piece in enumerate(np.array_split(vectors, len(books.parts), axis=1)):
                np.add.at(sums[part], codes[:, part], piece)
                counts[part] += np.bincount(codes[:, part], minlength=len(counts[part]))
        for part, count in enumerate(counts):
            used = np.flatnonzero(count)
            columns = {"part": np.full(len(used), part, np.int32), "entry": used.astype(np.int32), "n": count[used]}
            # Parts may differ in length by one; a missing last place is zero.
            columns |= {f"s{place}": sums[part][used, place] if place < widths[part] else np.zeros(len(used), np.int64)
                        for place in range(max(widths))}
            yield pa.RecordBatch.from_pydict(columns)

    return add


def _improved(rows: DataFrame, books: Codebooks, vector_column: str) -> Codebooks:
    """Each entry replaced by the mean, rounded down, of the pieces nearest to it."""
    places = [f"s{place}" for place in range(max(entries.shape[1] for entries in books.parts))]
    schema = ", ".join(["part int", "entry int", "n bigint", *(f"{place} bigint" for place in places)])
    found = (rows.select(vector_column).mapInArrow(_sums(books), schema)
             .groupBy("part", "entry").agg(*[F.sum(column).alias(column) for column in ("n", *places)]).collect())
    parts = [entries.copy() for entries in books.parts]
    for part, entry, count, *sums in found:
        parts[part][entry] = np.array(sums[:parts[part].shape[1]]) // count
    return Codebooks(books.length, parts)


def train_codebooks(vectors: DataFrame, parts: int = PARTS, rounds: int = ROUNDS, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> tuple[DataFrame, Codebooks]:
    """The usable rows of ``vectors`` and codebooks learned from all of them.

    Codebooks start as the vectors with the smallest ids. In each round every task sends one
    row for each entry it used, so what reaches the driver does not grow with the table.
    """
    rows, length = usable_vectors(vectors, vector_column)
    books = _first_codebooks(rows, length, parts, id_column, vector_column)
    for _ in range(rounds if len(books.parts[0]) else 0):
        books = _improved(rows, books, vector_column)
    return rows, books


def encode(rows: DataFrame, books: Codebooks, id_column: str = "vec_id", vector_column: str = "embedding",
           label_column: str = "label") -> DataFrame:
    """Usable rows as vec_id, label, code (two hex digits per part), error and label_error.

    ``error`` is the squared distance between a vector and what its code stands for, and
    ``label_error`` its sum over the rows of equal label; rows without a label are one group.
    """

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            codes, errors = books.nearest(whole_numbers(batch, books.length))
            digits = codes.astype(np.uint8).tobytes().hex()
            width = 2 * len(books.parts)
            yield pa.StructArray.from_arrays(
                [pa.array([digits[at:at + width] for at in range(0, len(digits), width)], pa.string()), pa.array(errors)],
                ["code", "error"])

    found = F.arrow_udf(find, "struct<code:string,error:bigint>")(vector_column)
    coded = stored(rows.select(F.col(id_column).alias("vec_id"), F.col(label_column).alias("label"), found.alias("found"))
                   .select("vec_id", "label", "found.*"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")


def compress(vectors: DataFrame, parts: int = PARTS, rounds: int = ROUNDS, id_column: str = "vec_id",
             vector_column: str = "embedding", label_column: str = "label") -> tuple[DataFrame, Codebooks]:
    """The codes of all usable vectors, as :func:`encode` gives them, and the codebooks they refer to.

    Rows without a usable vector are dropped (see ``usable_vectors``). Repeated rows each keep
    their code; with fewer vectors than entries the codebooks are smaller; an empty table gives
    no rows and empty codebooks; further columns are ignored.
    """
    rows, books = train_codebooks(vectors, parts, rounds, id_column, vector_column)
    return encode(rows, books, id_column, vector_column, label_column), books
