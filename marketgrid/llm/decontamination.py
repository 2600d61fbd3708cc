"""Documents that hold text of a benchmark, found by greedy string tiling.

Windows of five words shared by a document and a test item seed their comparison. The
longest matching passage is marked in both, then the longest of what is left, until no
match of five words remains. The marked share of the item's words tells how much of it the
document gives away, in whatever order the passages stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrid.llm.tables import row_key, stored
from marketgrid.llm.words import NOT_WORD_CHARACTERS, rolling_hashes, word_hashes

MATCH_WORDS = 5
COVERAGE = 0.6
# Seeds of all test items as one bit each; 8 MB whatever the size of the benchmark.
FILTER_BITS = 26


def text_seeds(text: str | None, match_words: int) -> tuple[np.ndarray, int]:
    """Rolling hash of each window of words, case and punctuation aside, and the number of words."""
    words = word_hashes((text or "").lower().encode(), NOT_WORD_CHARACTERS)
    return rolling_hashes(words, match_words).view(np.int64), len(words)


def _slots(seeds: np.ndarray) -> np.ndarray:
    return (seeds.view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _seed_rows(match_words: int, known=None):
    """Rows (key, place, seed, n_words) of texts; with ``known`` only the seeds it may hold."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if known is None else np.frombuffer(known.value, np.uint8)
        for batch in batches:
            keys, places, seeds, counts = [], [], [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found, n_words = text_seeds(text.as_py(), match_words)
                place = np.arange(len(found))
                if bits is not None and len(found):
                    slots = _slots(found)
                    place = np.flatnonzero(bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1)
                keys.append(np.full(len(place), key))
                places.append(place)
                seeds.append(found[place])
                counts.append(np.full(len(place), n_words))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(column).astype(np.int64)) for column in (keys, places, seeds, counts)],
                    ["key", "place", "seed", "n_words"])

    return rows


def _filter_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for batch in batches:
        slots = _slots(batch.column(0).to_numpy())
        np.bitwise_or.at(bits, slots >> 3, np.left_shift(1, slots & 7).astype(np.uint8))
    yield pa.RecordBatch.from_arrays([pa.array([bits.tobytes()])], ["bits"])


def tiled_words(in_item: list[int], in_text: list[int], match_words: int) -> int:
    """Words of the item that greedy string tiling marks, from the places of shared seeds.

    A match of ``n`` words is a run of ``n - match_words + 1`` seeds that advance together.
    """
    pairs = set(zip(in_item, in_text, strict=True))
    matches = []
    for i, j in pairs:
        if (i - 1, j - 1) not in pairs:
            length = 1
            while (i + length, j + length) in pairs:
                length += 1
            matches.append((-(length + match_words - 1), i, j))
    heapify(matches)
    item_marked, text_marked = set(), set()
    while matches:
        size, i, j = heappop(matches)
        # What longer matches have taken splits this one; its free parts compete on their own.
        free, start = [], None
        for k in range(-size + 1):
            taken = k == -size or i + k in item_marked or j + k in text_marked
            if taken and start is not None:
                free.append((start, k - start))
                start = None
            elif not taken and start is None:
                start = k
        if free == [(0, -size)]:
            item_marked.update(range(i, i - size))
            text_marked.update(range(j, j - size))
        else:
            for start, length in free:
                if length >= match_words:
                    heappush(matches, (-length, i + start, j + start))
    return len(item_marked)


def find_leaks(documents: DataFrame, benchmark: DataFrame, match_words: int = MATCH_WORDS, coverage: float = COVERAGE,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pairs of a document and a test item it gives away: key, item_id, coverage.

    ``key`` is the document's ``row_key``. ``benchmark`` has the columns item_id and text;
    of items with equal text the smallest item_id stands for all. Items of fewer than
    ``match_words`` words match nothing, nor do null or empty texts.
    """
    spark = documents.sparkSession
    items = (benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
             .withColumn("item", F.xxhash64("text")))
    schema = "key bigint, place bigint, seed bigint, n_words bigint"
    wanted = stored(items.select("item", "text").mapInArrow(_seed_rows(match_words), schema), "benchmark-seeds")
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in wanted.select("seed").coalesce(8).mapInArrow(_filter_bits, "bits binary").toLocalIterator():
        bits |= np.frombuffer(row.bits, np.uint8)
    known = spark.sparkContext.broadcast(bits.tobytes())
    texts = documents.select(row_key(id_column, text_column).alias("key"), F.col(text_column).alias("text"))
    seeds = texts.mapInArrow(_seed_rows(match_words, known), schema)
    shared = seeds.select("key", "seed", F.col("place").alias("in_text")).join(
        wanted.select("seed", F.col("key").alias("item"), F.col("place").alias("in_item"), "n_words"), "seed")

    @F.arrow_udf("double")
    def covered(in_item: pa.Array, in_text: pa.Array, n_words: pa.Array) -> pa.Array:
        return pa.array([tiled_words(i, j, match_words) / n for i, j, n in zip(
            in_item.to_pylist(), in_text.to_pylist(), n_words.to_pylist(), strict=True)], pa.float64())

    # Fewer seeds than this cannot cover the share asked for.
    pairs = (shared.groupBy("key", "item", "n_words")
             .agg(F.collect_list("in_item").alias("in_item"), F.collect_list("in_text").alias("in_text"))
             .filter(F.size("in_item") * match_words >= coverage * F.col("n_words")))
    return (pairs.select("key", "item", covered("in_item", "in_text", "n_words").alias("coverage"))
            .filter(F.col("coverage") >= coverage).join(items.select("item", "item_id"), "item")
            .select("key", "item_id", "coverage"))


def judge_contamination(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                        text_column: str = "text", **limits) -> DataFrame:
    """One row per document: doc_id, contaminated, n_items, item_id and coverage of the item
    it gives away most (of equals the smallest; null if none).

    A null text gives away nothing. Repeated rows each keep their row; an empty table, or an
    empty benchmark, finds no leak; further columns are ignored.
    """
    leaks = find_leaks(documents, benchmark, id_column=id_column, text_column=text_column, **limits)
    best = F.max_by(F.struct("item_id", "coverage"), F.struct("coverage", -F.col("item_id")))
    worst = stored(leaks.groupBy("key").agg(F.count("*").alias("n_items"), best.alias("best")), "benchmark-leaks")
    rows = documents.select(F.col(id_column).alias("doc_id"), row_key(id_column, text_column).alias("key"))
    return rows.join(worst, "key", "left").select(
        "doc_id", F.col("n_items").isNotNull().alias("contaminated"), F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id", "best.coverage")


def without_leaks(documents: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents that give away no test item, as they are."""
    leaks = stored(find_leaks(documents, benchmark, **settings).select("key").distinct(), "benchmark-leaks")
    text, doc_id = settings.get("text_column", "text"), settings.get("id_column", "doc_id")
    return documents.join(leaks, row_key(doc_id, text) == leaks.key, "left_anti")
