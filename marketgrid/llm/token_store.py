"""Documents as one long array of token ids, cut into shards, with Elias-Fano boundaries.

Shard table, one row per shard, in order of (part, shard):

======== ====== ==============================================================
part     int    range of doc_ids the shard belongs to, ascending
shard    int    number within the part
n_nulls  int    leading documents whose doc_id is null
first_id long   smallest doc_id, from which the others are counted
last_id  long   largest doc_id
width    int    bytes per id: 2 or 4
ids      binary ids of all documents in a row, little-endian
docs     struct Elias-Fano list of doc_id - first_id
ends     struct Elias-Fano list of each document's end in ids
======== ====== ==============================================================

Shards are rows of a Parquet table, so writing them follows Spark's commit protocol: a
task that is run again leaves no second copy, and any storage Spark reaches will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketgrid.llm.elias_fano import EliasFano
from marketgrid.llm.tables import partitions, stored
from marketgrid.llm.tokens import tokenizer_text, word_encoder
from marketgrid.llm.words import in_steps

SHARD_IDS = 4_000_000
_LIST = pa.struct([("count", pa.int64()), ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()),
                   ("select", pa.binary())])
_SHARD = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("n_nulls", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()),
                    ("width", pa.int32()), ("n_ids", pa.int64()), ("ids", pa.binary()), ("docs", _LIST),
                    ("ends", _LIST)])
_LIST_SQL = "struct<count:bigint,low_bits:int,low:binary,high:binary,select:binary>"
SHARD_SQL = ("part int, shard int, n_nulls bigint, first_id bigint, last_id bigint, width int, n_ids bigint, ids binary, "
             f"docs {_LIST_SQL}, ends {_LIST_SQL}")


class _Shard:
    """Documents gathered for the next row."""

    def __init__(self):
        self.doc_ids: list[int | None] = []
        self.parts: list[np.ndarray] = []
        self.ends: list[int] = []
        self.size = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.parts.append(ids)
        self.size += len(ids)
        self.ends.append(self.size)

    def row(self, part: int, shard: int) -> pa.RecordBatch:
        known = [doc_id for doc_id in self.doc_ids if doc_id is not None]
        first, last = (known[0], known[-1]) if known else (None, None)
        ids = np.concatenate(self.parts)
        # Python integers: the distance of two 64-bit ids can exceed 63 bits.
        docs = EliasFano.of(np.array([doc_id - first for doc_id in known], np.uint64))
        row = {"part": part, "shard": shard, "n_nulls": len(self.doc_ids) - len(known), "first_id": first,
               "last_id": last, "width": ids.itemsize, "n_ids": self.size, "ids": ids.tobytes(), "docs": vars(docs),
               "ends": vars(EliasFano.of(np.array(self.ends)))}
        return pa.RecordBatch.from_pylist([row], schema=_SHARD)


def _encode(definition: str, end_id: int, width: int):
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = word_encoder(definition)
        for texts in batches:
            rows = []
            for some in in_steps(text.as_py() or "" for text in texts):
                ids, lengths = encoder.encode_all(some)
                ends = np.cumsum(lengths)
                # Each document's end id goes behind its last one.
                data = np.insert(ids.astype(f"<u{width}"), ends, end_id).tobytes()
                offsets = width * np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))
                rows += [data[first:last] for first, last in pairwise(offsets.tolist())]
            yield pa.array(rows, pa.binary())
        encoder.forget()

    return F.arrow_udf(encode, "binary")


def _gather(width: int):
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, shard = TaskContext.get().partitionId(), 0, _Shard()
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                shard.add(doc_id, np.frombuffer(ids.as_buffer(), f"<u{width}"))
                if shard.size >= SHARD_IDS:
                    yield shard.row(part, number)
                    number, shard = number + 1, _Shard()
        if shard.size:
            yield shard.row(part, number)

    return gather


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int = 1,
                 id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text and write the shard table to the new folder ``path``.

    ``tokenizer`` is the path of a tokenizers definition that drops white space and joins
    no characters across it. Documents are ordered by doc_id, nulls first, and each ends
    with ``end_id``. A null text is empty and has only the end id. Rows that repeat a
    doc_id follow each other in no fixed order; an empty table gives an empty store;
    further columns are ignored.
    """
    definition = tokenizer_text(tokenizer)
    width = 2 if max(end_id, Tokenizer.from_str(definition).get_vocab_size() - 1) < 65536 else 4
    # Texts stay where they are; their ids, a third as large, are put in order.
    encoded = stored(documents.select(F.col(id_column).cast("bigint").alias("doc_id"),
                                      _encode(definition, end_id, width)(text_column).alias("ids"))
                     .withColumn("row", F.monotonically_increasing_id()), "token-ids")
    # The row number deals documents with one doc_id, or none, to several tasks.
    (encoded.repartitionByRange(partitions(documents.sparkSession), "doc_id", "row").sortWithinPartitions("doc_id", "row")
     .mapInArrow(_gather(width), SHARD_SQL).write.parquet(path))


def shard_documents(row: dict) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """The documents of one shard: doc_id, start within the shard, ids."""
    ids = np.frombuffer(row["ids"], f"<u{row['width']}")
    ends = EliasFano(**row["ends"]).all().astype(np.int64)
    known = ((row["first_id"] or 0) + int(offset) for offset in EliasFano(**row["docs"]).all())
    start = 0
    for place, end in enumerate(ends.tolist()):
        yield (None if place < row["n_nulls"] else next(known)), start, ids[start:end]
        start = end


def _read(with_ids: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = list(shard_documents(row))
                columns = {"part": pa.array([row["part"]] * len(found), pa.int32()),
                           "shard": pa.array([row["shard"]] * len(found), pa.int32()),
                           "doc_id": pa.array([doc_id for doc_id, _, _ in found], pa.int64()),
                           "place": pa.array([start for _, start, _ in found], pa.int64()),
                           "n_tokens": pa.array([len(ids) for _, _, ids in found], pa.int64()),
                           "ids_crc32": pa.array([zlib.crc32(ids.astype("<u4").tobytes()) for _, _, ids in found],
                                                 pa.int64())}
                if with_ids:
                    columns["ids"] = pa.array([ids.astype(np.int64) for _, _, ids in found], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict(columns)

    return read


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, ids_crc32 and, if asked for, ids.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the checksum of
    the ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SQL).parquet(path)
    schema = "part int, shard int, doc_id bigint, place bigint, n_tokens bigint, ids_crc32 bigint"
    rows = shards.mapInArrow(_read(with_ids), schema + ", ids array<bigint>" * with_ids)
    # One small row per shard of about four million ids.
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("part", "shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    return rows.join(bases, ["part", "shard"]).select(
        "doc_id", (F.col("base") + F.col("place")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)


def _pick(wanted: list[int]):
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                docs, ends = EliasFano(**row["docs"]), EliasFano(**row["ends"])
                found: dict[str, list] = {"doc_id": [], "ids": []}
                for doc_id in wanted:
                    place = docs.first_not_below(doc_id - row["first_id"]) if row["first_id"] <= doc_id <= row["last_id"] else docs.count
                    while place < docs.count and docs[place] == doc_id - row["first_id"]:
                        at = place + row["n_nulls"]
                        first, end = (ends[at - 1] if at else 0), ends[at]
                        found["doc_id"].append(doc_id)
                        found["ids"].append(np.frombuffer(row["ids"], f"<u{row['width']}", end - first, first * row["width"]).astype(np.int64))
                        place += 1
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(found["doc_id"], pa.int64()),
                                                  "ids": pa.array(found["ids"], pa.list_(pa.int64()))})

    return pick


def fetch_tokens(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The token ids of a few documents: doc_id and ids, a row for each stored document with such an id.

    Only shards whose range holds an id are read, and within them single boundaries are looked up.
    """
    wanted = sorted(set(doc_ids))
    inside = F.exists(F.array(*map(F.lit, wanted)).cast("array<bigint>"), lambda doc_id: doc_id.between(F.col("first_id"), F.col("last_id")))
    shards = spark.read.schema(SHARD_SQL).parquet(path)
    # A plain range as well, which reaches the files' own statistics.
    if wanted:
        shards = shards.filter((F.col("first_id") <= wanted[-1]) & (F.col("last_id") >= wanted[0]))
    return shards.filter(inside).mapInArrow(_pick(wanted), "doc_id bigint, ids array<bigint>")
