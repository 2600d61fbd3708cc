"""Passages that documents share, cut from all but the first by pairwise alignment.

Copied passages often begin and end in the middle of a paragraph. Texts are therefore folded
into lines of about eight words by their own words: a line ends behind the two words whose
hash is the least around. A passage then has the same lines wherever it stands.

A few lines in a row are rare unless they were copied. Their hash leads every document that
has them to the first one that does. Each such pair is aligned: lines that both have once are
the fixed points (patience diff), equal lines around them complete the common blocks. Blocks
are extended word by word at both ends, and those of enough words are deleted from the later
document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrid.llm.key_filter import KeyFilter
from marketgrid.llm.tables import row_key, stored
from marketgrid.llm.words import SPACES, count_words, in_steps, mixed, word_hashes

BLOCK_WORDS = 25
# Successive lines lead to the first document that has them if they hold so many words.
SEED_WORDS = 12
# Among so many successive pairs of words, a line ends at least once; lines are about half as long.
FOLD_PAIRS = 15
SPANS = "array<struct<first:int,end:int>>"
# So many words are aligned at once, and so many bytes of text cut into words.
STEP_WORDS = 100_000
STEP_BYTES = 200_000
# So many texts lose their copied passages at once.
STEP_TEXTS = 256
_BASE = 0x9E3779B97F4A7C15
_TEXT_STEP = np.int64(0x2545F4914F6CDD1D)


class _Powers:
    """Powers of an odd number and of its inverse, modulo 2^64, as many as were ever needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < count:
            self.up, self.down = (np.multiply.accumulate(np.array([1] + [base] * (2 * count), np.uint64))
                                  for base in (_BASE, pow(_BASE, -1, 2**64)))
        return self.up, self.down


_powers = _Powers()


def word_codes(text: str | None) -> np.ndarray:
    """A 32-bit hash of each word."""
    return word_hashes((text or "").encode()).astype(np.uint32).view(np.int32)


class Lines:
    """The lines of one text, or of several in a row, given by its word codes.

    Line ``i`` holds the words from ``starts[i]`` to before ``starts[i + 1]``; ``hashes`` has one
    entry per line. Hashes of any range of words are alike wherever the words stand. ``ends``
    are the ends of the texts, which no line crosses.
    """

    def __init__(self, words: np.ndarray, ends: np.ndarray | None = None):
        codes = words.view(np.uint32).astype(np.uint64)
        self.count = len(codes)
        up, self._down = _powers.to(self.count + 1)
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(codes + np.uint64(1)) * up[:self.count], dtype=np.uint64)))
        self.ends = np.array([self.count]) if ends is None else ends
        begins = np.zeros(self.count + 1, bool)
        begins[self._folds(codes)] = begins[0] = begins[self.ends] = True
        self.starts = np.flatnonzero(begins)
        self.hashes = self.hash(self.starts[:-1], self.starts[1:])

    def _folds(self, codes: np.ndarray) -> np.ndarray:
        """The words behind the pair of least hash in each window of pairs within one text."""
        pairs = mixed(codes[:-1] * np.uint64(3) + codes[1:])
        if len(pairs) < FOLD_PAIRS:
            return np.empty(0, np.int64)
        # The place in the low bits tells equal pairs apart: the first in the window counts.
        least = pairs & ~np.uint64(0xFFFFFFFF) | np.arange(len(pairs), dtype=np.uint64)
        span = 1
        while span < FOLD_PAIRS:
            step = min(span, FOLD_PAIRS - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        # Windows that reach into the next text say nothing about either.
        across = np.zeros(self.count + 1, np.int64)
        across[self.ends] = 1
        across = np.cumsum(across)
        inside = across[:len(least)] == across[FOLD_PAIRS:FOLD_PAIRS + len(least)]
        return (least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64) + 2

    def hash(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[first]) * self._down[first]).view(np.int64)

    def within_text(self, hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The hashes of ranges that begin at ``places``, made different from those of other texts."""
        return hashes + np.searchsorted(self.ends, places, "right") * _TEXT_STEP

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """From each line on, the fewest lines of its text that hold enough words for a seed: first and end line."""
        starts = self.starts[:-1]
        end = np.searchsorted(self.starts, starts + SEED_WORDS)
        text_end = self.ends[np.searchsorted(self.ends, starts, "right").clip(max=len(self.ends) - 1)]
        first = np.flatnonzero(self.starts[end.clip(max=len(starts))] <= text_end)
        first = first[end[first] <= len(starts)]
        return first, end[first]

    def seeds(self) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each stretch, and the word it begins with."""
        first, end = self.stretches()
        return self.hash(self.starts[first], self.starts[end]), self.starts[first]


def _fixed_points(early: list[int], late: list[int]) -> list[tuple[int, int]]:
    """Lines that occur once on either side, as many as stand in the same order."""
    once = ({line: place for place, line in enumerate(lines) if counts[line] == 1}
            for lines in (early, late) for counts in [_counts(lines)])
    in_early, in_late = once
    pairs = sorted((j, in_early[line]) for line, j in in_late.items() if line in in_early)
    # Patience sorting: a pair goes on the first pile whose top is not smaller.
    tops: list[int] = []
    piles: list[int] = []
    below = [-1] * len(pairs)
    for n, (_, i) in enumerate(pairs):
        pile = bisect_left(tops, i)
        below[n] = piles[pile - 1] if pile else -1
        tops[pile:pile + 1], piles[pile:pile + 1] = [i], [n]
    chain, n = [], piles[-1] if piles else -1
    while n >= 0:
        chain.append((pairs[n][1], pairs[n][0]))
        n = below[n]
    return chain[::-1]


def _counts(lines: list[int]) -> dict[int, int]:
    counts: dict[int, int] = {}
    for line in lines:
        counts[line] = counts.get(line, 0) + 1
    return counts


def common_blocks(early: list[int], late: list[int]) -> list[tuple[int, int, int]]:
    """Patience diff: the aligned common blocks as (first line of ``early``, first and end line of ``late``)."""
    aligned: dict[int, int] = {}
    gaps = [(0, len(early), 0, len(late))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and early[i] == late[j]:
            aligned[j] = i
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and early[i_end - 1] == late[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            aligned[j_end] = i_end
        fixed = [(i + a, j + b) for a, b in _fixed_points(early[i:i_end], late[j:j_end])]
        if fixed:
            aligned.update((b, a) for a, b in fixed)
            corners = [(i - 1, j - 1), *fixed, (i_end, j_end)]
            gaps += [(a + 1, c, b + 1, d) for (a, b), (c, d) in zip(corners, corners[1:], strict=False)]
    blocks: list[tuple[int, int, int]] = []
    for j in sorted(aligned):
        if blocks and blocks[-1][2] == j and aligned[j] == aligned[j - 1] + 1:
            blocks[-1] = (*blocks[-1][:2], j + 1)
        else:
            blocks.append((aligned[j], j, j + 1))
    return blocks


def _equal_words(one: np.ndarray, other: np.ndarray) -> int:
    """How many words two lists have in common from their beginning on."""
    size = min(len(one), len(other))
    different = np.flatnonzero(one[:size] != other[:size])
    return int(different[0]) if len(different) else size


def _extended(early: np.ndarray, late: np.ndarray, i: int, j: int, count: int) -> tuple[int, int]:
    """The range of ``late`` around ``count`` words from ``j`` that ``early`` has around ``i``."""
    before = _equal_words(early[:i][::-1], late[:j][::-1])
    after = _equal_words(early[i + count:], late[j + count:])
    return j - before, j + count + after


def copied_words(early: np.ndarray, late: np.ndarray, block_words: int = BLOCK_WORDS) -> list[tuple[int, int]]:
    """Ascending, disjoint word ranges of ``late`` that repeat at least ``block_words`` words of ``early``."""
    return copied_in_pairs([early], [late], block_words)[0]


def copied_in_pairs(early: list[np.ndarray], late: list[np.ndarray], block_words: int = BLOCK_WORDS) -> list[list[tuple[int, int]]]:
    """``copied_words`` of each pair of texts. Lines are worked out and looked up for all pairs at once."""
    found: list[list[tuple[int, int]]] = [[] for _ in late]
    pairs = []
    for pair, (one, other) in enumerate(zip(early, late, strict=True)):
        if not np.array_equal(one, other):
            pairs.append(pair)
        elif len(other) >= block_words:
            found[pair] = [(0, len(other))]
    if pairs:
        different = _copied([early[pair] for pair in pairs], [late[pair] for pair in pairs], block_words)
        for pair, ranges in zip(pairs, different, strict=True):
            found[pair] = ranges
    return found


def _copied(early: list[np.ndarray], late: list[np.ndarray], block_words: int) -> list[list[tuple[int, int]]]:
    a, b = (Lines(np.concatenate(texts), np.cumsum([len(text) for text in texts])) for texts in (early, late))
    a_begins, b_begins = ([0, *lines.ends.tolist()] for lines in (a, b))
    # Lines that only one side has align with nothing.
    a_lines, b_lines = (lines.within_text(lines.hashes, lines.starts[:-1]) for lines in (a, b))
    in_early, in_late = np.flatnonzero(np.isin(a_lines, b_lines)), np.flatnonzero(np.isin(b_lines, a_lines))
    a_places, b_places, b_stops = a.starts[in_early].tolist(), b.starts[in_late].tolist(), b.starts[in_late + 1].tolist()
    a_codes, b_codes = a_lines[in_early].tolist(), b_lines[in_late].tolist()
    a_cuts, b_cuts = np.searchsorted(a_places, a_begins).tolist(), np.searchsorted(b_places, b_begins).tolist()
    copied: list[list[tuple[int, int]]] = []
    covered = np.zeros(b.count + 1, np.int64)
    for pair, (one, other) in enumerate(zip(early, late, strict=True)):
        a_begin, b_begin, a_cut, b_cut = a_begins[pair], b_begins[pair], a_cuts[pair], b_cuts[pair]
        found: list[tuple[int, int]] = []
        for i, j, end in common_blocks(a_codes[a_cut:a_cuts[pair + 1]], b_codes[b_cut:b_cuts[pair + 1]]):
            for step in range(end - j):
                first, last = b_places[b_cut + j + step] - b_begin, b_stops[b_cut + j + step] - b_begin
                if not found or found[-1][1] < last:
                    found.append(_extended(one, other, a_places[a_cut + i + step] - a_begin, first, last - first))
        found = _joined([block for block in found if block[1] - block[0] >= block_words])
        copied.append(found)
        # Too few words for a seed may be left.
        done = len(other) - sum(stop - start for start, stop in found) < SEED_WORDS
        for start, stop in [(0, len(other))] if done else found:
            covered[b_begin + start + 1:b_begin + stop + 1] = 1
    # Stretches that stand in another order, or more than once, are in no alignment.
    covered = np.cumsum(covered)
    first, end = b.stretches()
    starts, stops = b.starts[first], b.starts[end]
    left = np.flatnonzero(covered[stops] - covered[starts] < stops - starts)
    starts, stops = starts[left], stops[left]
    known, places = a.seeds()
    if not len(left) or not len(known):
        return copied
    known, codes = a.within_text(known, places), b.within_text(b.hash(starts, stops), starts)
    order = np.argsort(known, kind="stable")
    at = order[np.searchsorted(known, codes, sorter=order).clip(max=len(order) - 1)]
    met = np.flatnonzero(known[at] == codes)
    pairs = np.searchsorted(b.ends, starts[met], "right")
    reached = [0] * len(late)
    for pair, place, start, stop in zip(pairs.tolist(), places[at[met]].tolist(), starts[met].tolist(), stops[met].tolist(), strict=True):
        start, stop = start - b_begins[pair], stop - b_begins[pair]
        if stop > reached[pair]:
            start, reached[pair] = _extended(early[pair], late[pair], place - a_begins[pair], start, stop - start)
            if reached[pair] - start >= block_words:
                copied[pair].append((start, reached[pair]))
    return [_joined(ranges) for ranges in copied]


def _joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    joined: list[tuple[int, int]] = []
    for first, end in sorted(ranges):
        if joined and joined[-1][1] >= first:
            joined[-1] = (joined[-1][0], max(joined[-1][1], end))
        else:
            joined.append((first, end))
    return joined


def _in_a_row(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The word codes of many texts in a row and where each text ends, some texts at a time."""
    for some in in_steps(((text.as_py() or "").encode() for text in texts), STEP_BYTES):
        yield word_hashes(b"\n".join(some)).astype(np.uint32).view(np.int32), np.cumsum([count_words(data) for data in some])


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(values))


def _seeds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The seeds of each text."""
    for texts in batches:
        found = []
        for codes, ends in _in_a_row(texts):
            seeds, words = Lines(codes, ends).seeds()
            found.append(_lists(seeds, np.searchsorted(words, ends)))
        yield pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int64()))


def _word_codes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        found = [_lists(codes, ends) for codes, ends in _in_a_row(texts)]
        yield pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))


def _texts(words: pa.ListArray) -> list[np.ndarray]:
    codes, offsets = words.values.to_numpy(), words.offsets.to_pylist()
    return [codes[first:end] for first, end in pairwise(offsets)]


def _align(block_words: int):
    def align(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            early, late = map(_texts, batch)
            sizes = np.cumsum([len(one) + len(other) for one, other in zip(early, late, strict=True)])
            steps = [0, *(np.flatnonzero(np.diff(sizes // STEP_WORDS)) + 1).tolist(), len(sizes)]
            found = [[{"first": first, "end": end} for first, end in ranges] for start, stop in pairwise(steps)
                     for ranges in copied_in_pairs(early[start:stop], late[start:stop], block_words)]
            yield pa.array(found, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])))

    return F.arrow_udf(align, SPANS)


def copied_spans(documents: DataFrame, block_words: int = BLOCK_WORDS, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per document that repeats an earlier one: key (its ``row_key``) and the word ranges to delete."""
    # Documents in order of their ids, unknown ids last; rows equal in id and text are one document.
    order = F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"),
                     row_key(id_column, text_column).alias("key"))
    rows = documents.select(order.alias("doc"), F.col(text_column).alias("text"))
    listed = stored(rows.select("doc", F.array_distinct(F.arrow_udf(_seeds, "array<bigint>")("text")).alias("seeds")), "document-seeds")
    seeds = listed.select("doc", F.explode("seeds").alias("seed"))
    # Nearly all seeds occur once. They are counted as bare numbers, and only others go on.
    repeated = KeyFilter(seeds.groupBy("seed").count().filter("count > 1").select("seed"))
    seeds = stored(seeds.filter(repeated.column("seed")), "repeated-seeds")
    first = (seeds.groupBy("seed").agg(F.min("doc").alias("source"), F.max("doc").alias("last"))
             .filter("source != last").select("seed", "source"))
    pairs = stored(seeds.join(first, "seed").filter("doc != source").select("doc", "source").distinct(), "document-pairs")
    # Words are needed of documents in pairs only.
    paired = KeyFilter(pairs.select("doc.key").union(pairs.select("source.key")))
    words = stored(rows.filter(paired.column("doc.key")).distinct().select(
        "doc", F.arrow_udf(_word_codes, "array<int>")("text").alias("words")), "paired-words")
    early = words.withColumnsRenamed({"doc": "source", "words": "early"})
    aligned = pairs.join(early, "source").join(words, "doc").select(
        "doc.key", _align(block_words)("early", "words").alias("spans"))
    return (aligned.filter(F.size("spans") > 0).groupBy("key")
            .agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans")))


def without_words(text: str, ranges: list[tuple[int, int]]) -> tuple[str, int]:
    """``text`` without some ranges of its words, each with the white space behind it, and their number."""
    data = text.encode()
    spaces = SPACES[np.frombuffer(data, np.uint8)]
    starts = np.flatnonzero(~spaces & np.concatenate(([True], spaces[:-1])))
    starts = np.append(starts, len(data))
    kept, at, count = [], 0, 0
    for first, end in _joined(ranges):
        kept.append(data[at:starts[first]])
        at, count = int(starts[end]), count + end - first
    return b"".join([*kept, data[at:]]).decode(), count


def _cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    fields = pa.struct([("text", pa.string()), ("count", pa.int32())])
    for texts, spans in batches:
        found = [pa.array([], fields)]
        for at in range(0, len(texts), STEP_TEXTS):
            some = zip(texts[at:at + STEP_TEXTS].to_pylist(), spans[at:at + STEP_TEXTS].to_pylist(), strict=True)
            cut = [without_words(text, [(span["first"], span["end"]) for span in own]) if own else (text, 0) for text, own in some]
            found.append(pa.array([{"text": text, "count": count} for text, count in cut], fields))
        yield pa.concat_arrays(found)


def cut_copied_lines(documents: DataFrame, block_words: int = BLOCK_WORDS, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """``documents`` with copied passages deleted from all but the first that has them, and
    the column n_cut_words.

    A passage is at least ``block_words`` successive words; white space between words does not
    count. The first document is the one with the smallest doc_id; null ids come last.
    Repeated rows are one document: all of them stay as they are, or lose the same words. A
    document that is nothing but copied passages keeps its row with an empty text. Null and
    empty texts, and an empty table, stay as they are.
    """
    spans = stored(copied_spans(documents, block_words, id_column, text_column), "copied-spans")
    spans = spans.withColumnsRenamed({"key": "_key", "spans": "_spans"})
    documents = documents.drop("n_cut_words")
    key = row_key(id_column, text_column)
    # Only documents that may lose something are shuffled to their ranges.
    loses = KeyFilter(spans.select("_key")).column(key)
    untouched = documents.filter(~loses).withColumn("n_cut_words", F.lit(0))
    touched = documents.filter(loses).join(spans, key == F.col("_key"), "left")
    cut = touched.withColumn("_cut", F.arrow_udf(_cut, "struct<text:string,count:int>")(text_column, "_spans"))
    return untouched.unionByName(cut.withColumn(text_column, F.col("_cut.text")).withColumn("n_cut_words", F.col("_cut.count"))
                                 .drop("_key", "_spans", "_cut"))
