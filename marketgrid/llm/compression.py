"""Quality rules from zstandard compression ratios.

Text that repeats itself compresses far better than other text of its length, and noise
far worse. Each document's ratio (bytes over compressed bytes) and the ratios of its
fixed-size chunks are held against limits for their length. The limits come from the
corpus: Tukey fences around the middle half of the distinct texts that pass the base rules,
per length band for whole texts, and over all their chunks for chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrid.llm.tables import stored
from marketgrid.llm.words import SPACES, rolling_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
WHITE = bytes(np.flatnonzero(SPACES).astype(np.uint8))
WINDOW_WORDS = 8
LEVEL = 3
CHUNK_BYTES = 4096

# Length bands are half octaves: ratios rise with the length of a text, and a band should
# span little of that rise.
BANDS_PER_OCTAVE = 2
# Distance of the fences from the quartiles in interquartile ranges, and the least such
# range as a share of the median: short of it, a band of near-equal texts would reject
# everything beside them.
FENCE = 2.0
LEAST_SPREAD = 0.05

MEASURES = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
            "n_bytes:bigint,ratio:double,chunk_ratios:array<double>>")


def _repeated_words(words: np.ndarray) -> int:
    """Words inside windows of eight words that occur at least twice."""
    windows = rolling_hashes(words, WINDOW_WORDS)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    change = np.zeros(len(words) + 1, np.int64)
    change[starts] += 1
    change[starts + WINDOW_WORDS] -= 1
    return int(np.count_nonzero(np.cumsum(change) > 0))


def _measures(text: str, pack: zstandard.ZstdCompressor, chunk_bytes: int) -> tuple:
    data = text.encode()
    words = word_hashes(data)
    lines = [line for line in data.split(b"\n") if line.strip(WHITE)]
    ratios = []
    if len(data) >= chunk_bytes:
        # The last chunk ends with the text and may overlap the one before.
        starts = [*range(0, len(data) - chunk_bytes, chunk_bytes), len(data) - chunk_bytes]
        ratios = [chunk_bytes / len(pack.compress(data[at:at + chunk_bytes])) for at in starts]
    return (len(words), len(text) - sum(map(text.count, WHITE.decode())), sum(data.count(s) for s in SYMBOLS),
            len(lines) - len(set(lines)), _repeated_words(words), len(data), len(data) / len(pack.compress(data)),
            ratios)


def _measure(chunk_bytes: int):
    @F.arrow_udf(MEASURES)
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pack = zstandard.ZstdCompressor(level=LEVEL)
        kind = pa.struct([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                          ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("n_bytes", pa.int64()),
                          ("ratio", pa.float64()), ("chunk_ratios", pa.list_(pa.float64()))])
        for texts in batches:
            rows = [_measures(text.as_py() or "", pack, chunk_bytes) for text in texts]
            columns = list(zip(*rows, strict=True)) or [()] * kind.num_fields
            yield pa.StructArray.from_arrays(
                [pa.array(values, field.type) for values, field in zip(columns, kind, strict=True)], fields=list(kind))

    return measure


def _band(n_bytes: Column) -> Column:
    return F.floor(F.log2(F.greatest(n_bytes, F.lit(1))) * BANDS_PER_OCTAVE).cast("int")


def _limits(ratio: str) -> Column:
    """The lowest and highest accepted ratio, from the quartiles of a column."""
    q1, median, q3 = (F.percentile_approx(ratio, share, 1000) for share in (0.25, 0.5, 0.75))
    spread = FENCE * F.greatest(q3 - q1, LEAST_SPREAD * median)
    return F.struct((q1 - spread).alias("lowest"), (q3 + spread).alias("highest"))


def judge_compression(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per document: its counts, ratios, and whether the quality rules keep it.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (fewer than 20 words, or over 30 % of the words in repeated windows of
    eight), kept, n_bytes, ratio, chunk_low, chunk_high. ``kept`` is false where the base
    rules fail, the ratio lies outside the limits of the document's length, or a chunk's
    ratio lies outside those of the chunk length. The last chunk ends with the text; texts
    shorter than a chunk have no chunk ratios. Texts that fail the base rules, and further
    copies of a text, have no say in the limits.

    A null text counts as empty and fails the base rules. Repeated rows each keep their
    row; an empty table gives no rows; further columns are ignored.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = stored(documents.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_key"),
                                       _measure(chunk_bytes)(text_column).alias("m"))
                      .select("doc_id", "text_key", "m.*").withColumn("base_failed", failed)
                      .withColumn("band", _band(F.col("n_bytes")))
                      .withColumn("chunk_low", F.array_min("chunk_ratios"))
                      .withColumn("chunk_high", F.array_max("chunk_ratios")), "compression-measures")
    sound = measured.filter("not base_failed").select("text_key", "band", "ratio", "chunk_ratios").distinct()
    chunks = sound.select(F.explode("chunk_ratios").alias("ratio"))
    limits = sound.groupBy("band").agg(_limits("ratio").alias("whole"))
    # One row per band, of which 64-bit lengths allow 128.
    judged = (measured.join(F.broadcast(limits), "band", "left")
              .join(F.broadcast(chunks.agg(_limits("ratio").alias("chunk")))))
    within = (F.col("ratio").between(F.col("whole.lowest"), F.col("whole.highest"))
              & F.coalesce(F.col("chunk_low") >= F.col("chunk.lowest"), F.lit(True))
              & F.coalesce(F.col("chunk_high") <= F.col("chunk.highest"), F.lit(True)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"),
                         "n_bytes", "ratio", "chunk_low", "chunk_high")
