"""Text that occurs twice anywhere in a corpus, found by merging Burrows-Wheeler transforms.

Equal strings of ``length`` bytes hold the same gram of least hash, half as long, at the same
place. Documents are therefore cut into overlapping pieces, one per place of least hash. Equal
pieces are counted where they are cut, and the distinct pieces with equal such grams meet in
one task. There the pieces form shards. Each shard has
its Burrows-Wheeler transform over symbols of half of ``length``, or a fifth of an odd one;
the transforms are merged by refining their interleave, one symbol deeper each round,
without sorting the suffixes of all shards again. At a depth of ``length`` bytes, suffixes
that no round has told apart are the repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrid.llm.tables import partitions, row_key, stored

LENGTH = 200
SHARD_BYTES = 500_000
MERGED_BYTES = 2_000_000
# Keys with more distinct pieces than this are settled string by string instead of in one task.
FULL_KEY = 20_000
FILTER_BITS = 27
_FACTORS = np.random.default_rng(7).integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes from each place, by joining windows of half the width."""
    hashes = (data.astype(np.uint64) + np.uint64(1)) * _FACTORS[0]
    hashes ^= hashes >> np.uint64(31)
    span, level = 1, 1
    while span < width:
        step = min(span, width - span)
        hashes = hashes[:-step] * _FACTORS[level] + (hashes[step:] ^ (hashes[step:] >> np.uint64(29))) * _FACTORS[level + 1]
        span, level = span + step, level + 1
    return (hashes ^ (hashes >> np.uint64(32))) * _FACTORS[0]


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def pieces(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pieces of one text: key, first start and number of starts of strings of ``length`` bytes."""
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    gram = length // 2
    grams = _window_hashes(np.frombuffer(data, np.uint8), gram)
    # The place in the low bits tells equal hashes apart: the first in the window counts.
    ranked = (grams & ~np.uint64(0xFFFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
    place = _sliding_least(ranked, length - gram + 1) & np.uint64(0xFFFFFFFF)
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    return grams[place[first].astype(np.int64)].view(np.int64), first, np.diff(np.append(first, len(place)))


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * _FACTORS[5] >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _key_rows(length: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pieces((text.as_py() or "").encode(), length)[0] for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found or [np.empty(0, np.int64)]))], ["key"])

    return keys


def _set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for batch in batches:
        slots = _slots(batch.column(0).to_numpy())
        np.bitwise_or.at(bits, slots >> 3, np.left_shift(1, slots & 7).astype(np.uint8))
    yield pa.RecordBatch.from_arrays([pa.array([bits.tobytes()])], ["bits"])


def _key_filter(keys: DataFrame):
    """Keys as bits of a table of fixed size, sent to every task; it may let others pass."""
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in keys.coalesce(4).mapInArrow(_set_bits, "bits binary").toLocalIterator():
        bits |= np.frombuffer(row.bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bits.tobytes())


def _in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = _slots(keys)
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def _piece_rows(length: int, repeated):
    """Every place of a piece whose key occurs twice. The first of equal pieces in a batch has
    their bytes and number."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = np.frombuffer(repeated.value, np.uint8)
        for batch in batches:
            held: dict[tuple[int, int], int] = {}
            key, digest, doc, start, copies, piece = [], [], [], [], [], []
            for owner, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = (text.as_py() or "").encode()
                keys, first, count = pieces(data, length)
                if not len(keys):
                    continue
                wanted = _in_filter(twice, keys)
                first, end = first[wanted], (first + count)[wanted] + length - 1
                for name, begin, until in zip(keys[wanted].tolist(), first.tolist(), end.tolist(), strict=True):
                    part = data[begin:until]
                    mark = xxhash.xxh3_64_intdigest(part)
                    at = held.setdefault((name, mark), len(key))
                    piece.append(part if at == len(key) else None)
                    copies.append(0)
                    copies[at] += 1
                    key.append(name)
                    digest.append(mark)
                    start.append(begin)
                doc += [owner] * (len(key) - len(doc))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key, pa.int64()), pa.array(np.array(digest, np.uint64).view(np.int64)), pa.array(doc, pa.int64()),
                 pa.array(start, pa.int64()), pa.array(copies, pa.int64()), pa.array(piece, pa.binary())],
                ["key", "digest", "doc", "start", "copies", "piece"])

    return rows


def _string_rows(length: int):
    """The hash of each string of ``length`` bytes in a piece."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, piece in enumerate(batch.column("piece")):
                hashes = _window_hashes(np.frombuffer(piece.as_py(), np.uint8), length).view(np.int64)
                same = [pa.repeat(batch.column(name)[at], len(hashes)) for name in ("key", "digest", "copies")]
                yield pa.RecordBatch.from_arrays([*same, pa.array(np.arange(len(hashes))), pa.array(hashes)],
                                                 ["key", "digest", "copies", "first", "string"])

    return rows


def _stable_order(keys: np.ndarray) -> np.ndarray:
    """The stable sorting order of non-negative integers; with the place in the low bits where
    it fits, as plain sorting is far faster than sorting places."""
    shift = len(keys).bit_length()
    if not len(keys) or int(keys.max()).bit_length() + shift > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << shift | np.arange(len(keys))) & ((1 << shift) - 1)


def _ranks(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The rank of each key among the distinct keys, given a sorting order."""
    ordered = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1])))
    return ranks


class Shard:
    """Strings with the Burrows-Wheeler transform of their suffixes, in symbols of ``width`` bytes.

    A suffix goes on ``width`` bytes further; one too short for that is final. ``order`` has
    the suffixes sorted, ``before`` the symbol in front of each (-1: none), ``final`` the
    symbols of the final suffixes in order.
    """

    def __init__(self, symbols: np.ndarray, following: np.ndarray):
        size = len(symbols)
        rank = _ranks(symbols, _stable_order(symbols))
        ahead = following
        while (ahead < size).any():
            # Ranks of twice the depth; past its end a suffix sorts before all that go on.
            nxt = np.concatenate((rank, [-1]))[ahead] + 1
            rank = rank * (int(nxt.max()) + 1) + nxt
            rank = _ranks(rank, _stable_order(rank))
            ahead = np.concatenate((ahead, [size]))[ahead]
        self.order = _stable_order(rank)
        preceding = np.full(size + 1, -1)
        preceding[following] = np.arange(size)
        preceding = preceding[:size][self.order]
        self.before = np.where(preceding >= 0, symbols[preceding], -1)
        self.final = np.sort(symbols[following == size])


def merge(shards: list[Shard], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The interleave of the shards' suffixes by their first ``depth`` symbols.

    Returns the shard of each merged suffix, and where a new common prefix of ``depth``
    symbols begins. Each round reads the transforms in the order found so far and deals the
    suffixes in front to their symbols; order within a symbol is kept.
    """
    # Sources of 16 bits, as their stable sorting takes linear time.
    source = np.repeat(np.arange(len(shards), dtype=np.uint16), [len(shard.order) for shard in shards])
    group = np.zeros(len(source), np.int64)
    finals = np.concatenate([shard.final for shard in shards])
    final_source = np.repeat(np.arange(len(shards), dtype=np.uint16), [len(shard.final) for shard in shards])
    transforms = np.concatenate([shard.before for shard in shards])
    begins = np.ones(len(source), bool)
    before = np.empty(len(source), np.int64)
    for level in range(depth):
        before[np.argsort(source, kind="stable")] = transforms
        read = before >= 0
        symbols = np.concatenate((finals, before[read]))
        # A final suffix has one symbol: from the second round on it is like no other.
        ended = -1 - np.arange(len(finals)) if level else np.zeros(len(finals), np.int64)
        prefix = np.concatenate((ended, group[read] if level else np.zeros(int(read.sum()), np.int64)))
        order = _stable_order(symbols)
        symbols, prefix = symbols[order], prefix[order]
        source = np.concatenate((final_source, source[read]))[order]
        begins = np.concatenate(([True], (symbols[1:] != symbols[:-1]) | (prefix[1:] != prefix[:-1])))
        group = np.cumsum(begins)
    return source, begins


def repeated_starts(strings: list[bytes], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each distinct string, at which places a ``length``-byte string starts that occurs twice
    among all strings, each counted ``copies`` times."""
    depth = 5 if length % 2 else 2
    width = length // depth
    sizes = np.array([len(string) for string in strings])
    data = np.frombuffer(b"".join(strings), np.uint8)
    hashes = _window_hashes(data, width)
    begin = np.cumsum(sizes) - sizes
    usable = sizes - width + 1
    owner = np.repeat(np.arange(len(strings)), usable)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(usable) - usable, usable)
    hashes = hashes[begin[owner] + place]
    symbols = _ranks(hashes, np.argsort(hashes))
    shard_of = (begin // SHARD_BYTES)[owner]
    shards, members = [], []
    for number in np.unique(shard_of):
        member = np.flatnonzero(shard_of == number)
        goes_on = place[member] + width < usable[owner[member]]
        shards.append(Shard(symbols[member], np.where(goes_on, np.arange(len(member)) + width, len(member))))
        members.append(member)
    source, begins = merge(shards, depth)
    suffix = np.empty(len(source), np.int64)
    suffix[np.argsort(source, kind="stable")] = np.concatenate(
        [member[shard.order] for shard, member in zip(shards, members, strict=True)])
    first = np.flatnonzero(begins)
    times = np.add.reduceat(copies[owner[suffix]], first)
    twice = np.sort(suffix[np.repeat(times >= 2, np.diff(np.append(first, len(suffix))))])
    twice = twice[place[twice] + length <= sizes[owner[twice]]]
    return np.split(place[twice], np.searchsorted(owner[twice], np.arange(1, len(strings))))


def _find_repeats(length: int):
    """Where the pieces of a key, sorted by key and digest, hold strings that occur twice."""

    def settle(rows: list[list]) -> pa.RecordBatch:
        found = []
        if rows:
            copies = np.array([row[2] for row in rows])
            for row, starts in zip(rows, repeated_starts([row[3] for row in rows], copies, length), strict=True):
                if len(starts):
                    cut = np.flatnonzero(np.diff(starts) > 1)
                    found += [(row[0], row[1], first, last + length) for first, last in zip(
                        starts[np.append(0, cut + 1)].tolist(), starts[np.append(cut, len(starts) - 1)].tolist(), strict=True)]
        columns = zip(*found, strict=True) if found else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns],
                                          ["key", "digest", "first", "end"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list] = []
        size = 0
        for batch in batches:
            for key, digest, copies, piece in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if held and held[-1][:2] == [key, digest]:
                    held[-1][2] += copies
                    continue
                if held and held[-1][0] != key:
                    if held[-1][2] == 1 and (len(held) == 1 or held[-2][0] != held[-1][0]):
                        size -= len(held.pop()[3])  # a piece alone under its key has no equal
                    if size >= MERGED_BYTES:
                        yield settle(held)
                        held, size = [], 0
                held.append([key, digest, copies, piece])
                size += len(piece)
        yield settle(held)

    return find


def repeated_spans(documents: DataFrame, length: int = LENGTH, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Byte ranges covered by strings that occur twice: doc (its ``row_key``) and ascending, disjoint spans."""
    spark = documents.sparkSession
    keys = documents.select(text_column).mapInArrow(_key_rows(length), "key bigint")
    repeated = stored(keys.groupBy("key").count().filter("count > 1").select("key"), "repeat-keys")
    texts = documents.select(row_key(id_column, text_column).alias("doc"), F.col(text_column).alias("text"))
    cut = stored(texts.mapInArrow(_piece_rows(length, _key_filter(repeated)), "key bigint, digest bigint, doc bigint, "
                                  "start bigint, copies bigint, piece binary"), "repeat-pieces")
    distinct = cut.filter("copies > 0").select("key", "digest", "copies", "piece")
    full = stored(distinct.select("key", "digest").distinct().groupBy("key").count().filter(F.col("count") > FULL_KEY)
                  .select("key"), "full-keys")
    # So few keys have so many pieces that each task can hold them all.
    merged = (distinct.join(F.broadcast(full), "key", "left_anti").repartition(partitions(spark), "key")
              .sortWithinPartitions("key", "digest")
              .mapInArrow(_find_repeats(length), "key bigint, digest bigint, first bigint, end bigint"))
    strings = distinct.join(F.broadcast(full), "key", "left_semi").mapInArrow(
        _string_rows(length), "key bigint, digest bigint, copies bigint, first bigint, string bigint")
    twice = strings.groupBy("string").agg(F.sum("copies").alias("n")).filter("n > 1").select("string")
    single = strings.join(twice, "string").select("key", "digest", "first", (F.col("first") + length).alias("end")).distinct()
    found = cut.select("key", "digest", "doc", "start").join(merged.unionByName(single), ["key", "digest"]).select(
        "doc", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("end")).alias("end"))
    joined = F.aggregate(
        F.array_sort(F.collect_set(F.struct("first", "end"))),
        F.array().cast("array<struct<first:bigint,end:bigint>>"),
        lambda spans, span: F.when(
            (F.size(spans) > 0) & (F.element_at(spans, -1)["end"] >= span["first"]),
            F.concat(F.slice(spans, 1, F.greatest(F.size(spans) - 1, F.lit(0))), F.array(F.struct(
                F.element_at(spans, -1)["first"].alias("first"),
                F.greatest(F.element_at(spans, -1)["end"], span["end"]).alias("end")))))
        .otherwise(F.concat(spans, F.array(span))))
    return found.groupBy("doc").agg(joined.alias("spans"))


def cut_repeats(documents: DataFrame, length: int = LENGTH, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, kept (binary) and spans, the removed byte ranges.

    Removes every byte of the UTF-8 text covered by a string of ``length`` bytes that also
    starts elsewhere, in the same or another document; strings are judged on the whole input
    and never cross documents. ``length`` is even or a multiple of five.

    A null text is empty. Repeated rows are documents of their own, so texts of ``length``
    bytes or more in them go. An empty table gives no rows; further columns are ignored.
    """
    spans = stored(repeated_spans(documents, length, id_column, text_column), "repeat-spans")
    data = F.encode(F.coalesce(text_column, F.lit("")), "UTF-8")
    rows = documents.select(F.col(id_column).alias("doc_id"), row_key(id_column, text_column).alias("doc"), data.alias("data"))
    size = F.octet_length("data").cast("bigint")
    joined = rows.join(spans, "doc", "left").withColumn("spans", F.coalesce("spans", F.array().cast(
        "array<struct<first:bigint,end:bigint>>")))
    starts = F.concat(F.array(F.lit(0).cast("bigint")), F.col("spans.end"))
    ends = F.concat(F.col("spans.first"), F.array(size))
    kept = F.zip_with(starts, ends, lambda start, end: F.substring("data", start.cast("int") + 1, (end - start).cast("int")))
    kept = F.when(F.size("spans") == 0, F.col("data")).otherwise(
        F.aggregate(kept, F.lit(b""), lambda whole, part: F.concat(whole, part)))
    return joined.select("doc_id", size.alias("n_bytes"), kept.alias("kept"), "spans")
