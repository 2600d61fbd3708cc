"""Batches of documents of similar length with the least padding.

Every document in a batch is padded to the longest of its bucket. Dynamic programming over
the histogram of all token counts, rounded up, places the bucket limits: they are optimal for
the rounded lengths. Batches then fill up to a budget of padded tokens per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketgrid.llm.tables import stored
from marketgrid.llm.tokens import tokenizer_text, word_encoder
from marketgrid.llm.words import in_steps

BUCKETS = 16
TOKEN_BUDGET = 65_536
# Lengths are rounded up to a multiple of 8, and from 1024 to 128 steps per doubling: the
# histogram has a few thousand entries at most, whatever the corpus.
FINEST, STEPS = 8, 128
SLICE_ROWS = 50_000


def token_counts(documents: DataFrame, tokenizer: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """doc_id and n_tokens, the ids of the whole text and one end id; a null text has one."""
    definition = tokenizer_text(tokenizer)

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = word_encoder(definition)
        for texts in batches:
            counts = [encoder.count_all(some) + 1 for some in in_steps(text.as_py() or "" for text in texts)]
            yield pa.array(np.concatenate([np.empty(0, np.int64), *counts]))
        encoder.forget()

    return documents.select(F.col(id_column).alias("doc_id"), count(text_column).alias("n_tokens"))


def rounded_length(n_tokens):
    """The length rounded up to the histogram's steps."""
    octave = F.floor(F.log2(F.greatest(n_tokens, F.lit(1)).cast("double")))
    step = F.greatest(F.lit(FINEST), F.pow(F.lit(2.0), octave) / STEPS).cast("bigint")
    return F.greatest(F.ceil(n_tokens / step) * step, F.lit(FINEST)).cast("bigint")


def bucket_limits(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """The at most ``buckets`` limits, among ascending ``lengths``, that pad least."""
    size = len(lengths)
    rows = np.concatenate(([0], np.cumsum(counts))).astype(float)
    # best[j]: padded tokens of the first j lengths; what is not padding is the same for any choice.
    best = np.concatenate(([0.0], np.full(size, np.inf)))
    choices = []
    for _ in range(min(buckets, size)):
        after, chosen = best.copy(), np.full(size + 1, -1)
        for j in range(1, size + 1):
            padded = best[:j] + lengths[j - 1] * (rows[j] - rows[:j])
            i = int(np.argmin(padded))
            if padded[i] < after[j]:
                after[j], chosen[j] = padded[i], i
        choices.append(chosen)
        best = after
    limits, j = [], size
    for chosen in reversed(choices):
        if j and chosen[j] >= 0:
            limits.append(int(lengths[j - 1]))
            j = int(chosen[j])
    return limits[::-1]


def pack(counted: DataFrame, buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET) -> DataFrame:
    """One row per row of ``counted`` (doc_id, n_tokens): where it goes.

    Columns: doc_id, n_tokens, bucket, padded_length (that of the bucket's longest document,
    at least 1), batch (number within the bucket) and place (within the batch). The bucket
    limits pad least for lengths rounded up by ``rounded_length``. A batch holds as many documents as fit the budget at the
    bucket's length; a longer document has a batch of its own and stays whole. Null and
    repeated doc_ids each keep their row; a null n_tokens counts as 0; an empty table gives
    no rows; further columns are ignored.
    """
    rows = stored(counted.select("doc_id", F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"))
                  .withColumn("length", rounded_length(F.col("n_tokens"))), "packing-lengths")
    histogram = sorted(map(tuple, rows.groupBy("length").agg(F.count("*"), F.max("n_tokens")).collect()))
    lengths, counts, longest = ((np.array(column, np.int64) for column in zip(*histogram, strict=True))
                                if histogram else ([], [], []))
    limits = bucket_limits(lengths, counts, buckets)
    filled = [int(counts[np.searchsorted(lengths, low, "right"):np.searchsorted(lengths, high, "right")].sum())
              for low, high in zip([0, *limits], limits, strict=False)] or [0]
    limit_list = F.array(*map(F.lit, limits or [FINEST]))
    bucket = F.size(F.filter(limit_list, lambda limit: limit < F.col("length")))
    # A full bucket is numbered in slices side by side, each after the rows of those before it.
    slices = F.element_at(F.array(*[F.lit(-(-n // SLICE_ROWS) or 1) for n in filled]), F.col("bucket") + 1)
    dealt = (rows.withColumn("bucket", bucket)
             .withColumn("slice", F.pmod(F.xxhash64("doc_id", "n_tokens"), slices)))
    sizes = dealt.groupBy("bucket", "slice").count()
    before = Window.partitionBy("bucket").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    numbered = dealt.withColumn("n", F.row_number().over(
        Window.partitionBy("bucket", "slice").orderBy("doc_id", "n_tokens")) - 1)
    # A limit is a length that occurs, so the longest document of that length is the bucket's.
    padded_lengths = [max(1, int(longest[np.searchsorted(lengths, limit)])) for limit in limits] or [FINEST]
    padded = F.element_at(F.array(*map(F.lit, padded_lengths)), F.col("bucket") + 1).cast("bigint")
    capacity = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / padded)).cast("bigint")
    number = F.col("start") + F.col("n")
    return numbered.join(starts, ["bucket", "slice"]).select(
        "doc_id", "n_tokens", "bucket", padded.alias("padded_length"),
        F.floor(number / capacity).cast("bigint").alias("batch"), (number % capacity).alias("place"))
