"""Near duplicates by SimHash fingerprints a few bits apart.

Fingerprints are found by the generalised pigeonhole principle: cut the 64 bits into parts
and give part ``i`` a threshold ``t_i`` with the sum of ``t_i + 1`` over the distance
sought; two fingerprints within that distance then differ by at most ``t_i`` bits in some
part. Bits that vary together share a part, so that the parts tell different things. The
thresholds, which may differ and leave parts unused, are those for which dynamic
programming finds the fewest rows and candidates, counted on a sample. Any choice finds
every pair; the sample only decides the cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrid.llm.components import components
from marketgrid.llm.tables import partitions, row_key, stored
from marketgrid.llm.words import SPACES

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BITS = 64
SAMPLE = 2_000
MOST_PARTS = 4
# A row that is shuffled costs about as much as this many comparisons.
ROW_COST = 200
# Fingerprints of one key that are compared with the others in one task.
BLOCK = 4_096


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The bits set in over half of the hashes of a text's shingles, repeats included."""
    joined = b" ".join(text.encode().lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.append(gaps, len(joined))
    count = max(1, len(starts) - shingle_words + 1)
    ends = ends[-count:]
    hashed = np.array([xxhash.xxh64_intdigest(joined[start:end], HASH_SEED)
                       for start, end in zip(starts[:count].tolist(), ends.tolist(), strict=True)], "<u8")
    set_in = sum(np.unpackbits(hashed[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                 .sum(axis=0, dtype=np.int64) for at in range(0, count, 65536))
    return int(np.packbits(2 * set_in > count, bitorder="little").view("<u8")[0])


def fingerprints(text_column: str, shingle_words: int = SHINGLE_WORDS):
    """A column with the fingerprint as a signed 64-bit integer; 0 for texts without words."""

    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.array([fingerprint(text.as_py() or "", shingle_words) for text in texts], np.uint64)
            yield pa.array(found.view(np.int64))

    return F.arrow_udf(of, "bigint")(text_column)


def correlated_parts(sample: np.ndarray, count: int) -> list[int]:
    """``count`` bit masks of near-equal width, each gathering bits that vary together."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    bits -= bits.mean(axis=0)
    spread = np.maximum(np.sqrt((bits ** 2).sum(axis=0)), 1e-9)
    alike = np.abs(bits.T @ bits / spread / spread[:, None])
    free, masks = set(range(BITS)), []
    for part in range(count):
        width = len(free) // (count - part)
        first = max(free, key=lambda bit: (alike[bit, sorted(free)].sum(), -bit))
        chosen = [first]
        free.remove(first)
        while len(chosen) < width:
            best = max(free, key=lambda bit: (alike[bit, chosen].sum(), -bit))
            chosen.append(best)
            free.remove(best)
        masks.append(sum(1 << bit for bit in chosen))
    return masks


def _cost(sample: np.ndarray, mask: int, threshold: int, total: int) -> float:
    """Rows and candidates of probing one part, for ``total`` fingerprints."""
    if threshold < 0:
        return 0.0
    width = mask.bit_count()
    rows = sum(comb(width, flips) for flips in range(threshold + 1))
    cut = sample & np.uint64(mask)
    near = sum(int((np.bitwise_count(cut[i + 1:] ^ cut[i]) <= threshold).sum()) for i in range(len(cut) - 1))
    chance = max(near / max(1, comb(len(cut), 2)), rows / 2.0 ** width)
    return ROW_COST * total * rows + chance * total * total / 2


def allocate(sample: np.ndarray, total: int, distance: int = MAX_DISTANCE) -> list[tuple[int, int]]:
    """The cheapest parts and thresholds, as (mask, threshold), that miss no pair within ``distance``."""
    best: tuple[float, list[tuple[int, int]]] = (np.inf, [])
    for count in range(1, MOST_PARTS + 1):
        # least[n]: cheapest way for the parts so far to have thresholds whose sum, each plus one, is n.
        least: dict[int, tuple[float, list[tuple[int, int]]]] = {0: (0.0, [])}
        for mask in correlated_parts(sample, count):
            costs = [_cost(sample, mask, threshold, total) for threshold in range(-1, min(distance, 2) + 1)]
            after: dict[int, tuple[float, list[tuple[int, int]]]] = {}
            for used, (cost, chosen) in least.items():
                for threshold, more in enumerate(costs, -1):
                    now = min(used + threshold + 1, distance + 1)
                    if now not in after or cost + more < after[now][0]:
                        after[now] = (cost + more, chosen + [(mask, threshold)] * (threshold >= 0))
            least = after
        best = min(best, least.get(distance + 1, best), key=lambda way: way[0])
    return best[1]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _probes(parts: list[tuple[int, int]]):
    """For each fingerprint its own key in every part, and the keys up to the threshold away."""
    keys = []
    for number, (mask, threshold) in enumerate(parts):
        bits = [1 << bit for bit in range(BITS) if mask >> bit & 1]
        for flips in range(threshold + 1):
            keys += [(number, _signed(mask), _signed(sum(chosen)), flips == 0) for chosen in combinations(bits, flips)]
    listed = F.array(*[F.struct(F.lit(number).alias("part"), F.lit(mask).cast("bigint").alias("mask"),
                                F.lit(flip).cast("bigint").alias("flip"), F.lit(home).alias("home"))
                       for number, mask, flip, home in keys])
    return F.explode(F.transform(listed, lambda probe: F.struct(
        probe["part"].alias("part"), probe["home"].alias("home"),
        F.col("fingerprint").bitwiseAND(probe["mask"]).bitwiseXOR(probe["flip"]).alias("key"))))


def _linked(values: np.ndarray, home: np.ndarray, distance: int) -> list[np.ndarray]:
    """Links among one key's fingerprints, as few as connect what is within ``distance``."""
    root = np.arange(len(values))
    links = []
    for i in np.flatnonzero(home):
        near = np.flatnonzero(np.bitwise_count(values ^ values[i]) <= distance)
        joined = np.unique(root[near])
        if len(joined) > 1:
            other = near[np.unique(root[near], return_index=True)[1]]
            links.append(np.column_stack([np.full(len(other), values[i]), values[other]]))
            root[np.isin(root, joined)] = joined[0]
    return links


def _verify(distance: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []

        def links(columns: list[np.ndarray]) -> pa.RecordBatch:
            part, key, block, home, values = columns
            first = np.flatnonzero(np.concatenate(([True], (np.diff(part) != 0) | (np.diff(key) != 0) | (np.diff(block) != 0))))
            sizes = np.diff(np.append(first, len(part)))
            found = [np.empty((0, 2), np.uint64)]
            # Small groups are compared all at once, row by the row some places further on.
            group = np.repeat(np.arange(len(first)), sizes)
            small = sizes <= 8
            for step in range(1, int(sizes[small].max(initial=1))):
                near = ((group[step:] == group[:-step]) & small[group[step:]] & (home[step:] | home[:-step])
                        & (np.bitwise_count(values[step:] ^ values[:-step]) <= distance))
                found.append(np.column_stack([values[:-step][near], values[step:][near]]))
            for start, size in zip(first[~small], sizes[~small], strict=True):
                found += _linked(values[start:start + size], home[start:start + size], distance)
            pairs = np.concatenate(found).view(np.int64)
            pairs = pairs[pairs[:, 0] != pairs[:, 1]]
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            columns = [batch.column(name).to_numpy(zero_copy_only=False) for name in ("part", "key", "block", "home", "fingerprint")]
            columns[4] = columns[4].view(np.uint64)
            same = np.ones(len(columns[0]), bool)
            for column in columns[:3]:
                same &= column == column[-1]
            cut = len(same) - (np.argmin(same[::-1]) if not same.all() else len(same))
            # The last key's rows may go on in the next batch.
            if cut:
                yield links([np.concatenate(parts) for parts in zip(*held, [c[:cut] for c in columns], strict=True)])
                held = []
            elif held and any(held[-1][k][-1] != columns[k][0] for k in range(3)):
                yield links([np.concatenate(parts) for parts in zip(*held, strict=True)])
                held = []
            held.append([c[cut:] for c in columns])
        if held:
            yield links([np.concatenate(parts) for parts in zip(*held, strict=True)])

    return verify


def near_links(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all of the column ``fingerprint`` within ``distance`` bits."""
    spark = distinct.sparkSession
    sample = np.array([row[0] for row in distinct.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).collect()],
                      np.int64).view(np.uint64)
    if len(sample) < 2:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    parts = allocate(sample, distinct.count(), distance)
    rows = distinct.select("fingerprint", _probes(parts).alias("probe")).select("fingerprint", "probe.*")
    # A key shared by very many fingerprints is dealt out: each is at home in one block and visits the others.
    full = (rows.groupBy("part", "key").agg(F.count("*").alias("n")).filter(F.col("n") > BLOCK)
            .select("part", "key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1))).cast("int")
    dealt = (rows.join(full, ["part", "key"], "left")
             .select("part", "key", "fingerprint", "home", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)).alias("block"))
             .select("part", "key", "block", (F.col("home") & (F.col("own") == F.col("block"))).alias("home"), "fingerprint"))
    return (dealt.repartition(partitions(spark), "part", "key", "block").sortWithinPartitions("part", "key", "block")
            .mapInArrow(_verify(distance), "a bigint, b bigint").distinct())


def group_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, key, simhash (signed 64-bit) and component_id.

    Words are what stands between white space, A-Z in lower case. Documents belong to one
    group if a chain of fingerprints at most ``distance`` bits apart connects them;
    ``component_id`` is the group's smallest doc_id. ``key`` is the document's ``row_key``.

    A text with fewer words than a shingle has one shingle; a null text, or one without
    words, has fingerprint 0 and is linked like any other. A null doc_id is in its group, but
    names it only if there is no other (component_id is then null). Repeated rows each keep
    their row; an empty table gives no rows; further columns are ignored.
    """
    marked = stored(documents.select(F.col(id_column).alias("doc_id"), row_key(id_column, text_column).alias("key"),
                                     fingerprints(text_column, shingle_words).alias("simhash")), "simhashes")
    distinct = stored(marked.groupBy(F.col("simhash").alias("fingerprint")).agg(F.min("doc_id").alias("doc_id")),
                      "fingerprints")
    roots = stored(components(near_links(distinct, distance)), "fingerprint-groups")
    named = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root"))
    least = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = named.join(least, "root").select(F.col("fingerprint").alias("simhash"), "component_id", "root")
    return marked.join(groups, "simhash").select("doc_id", "key", "simhash", "component_id", F.col("root").alias("near_group"))


def keep_one_of_each(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     **settings) -> DataFrame:
    """The documents without all but one of each group: the one with the smallest doc_id stays.

    Of several texts under that doc_id one stays, and one row of those that repeat it.
    """
    marked = stored(group_near_duplicates(documents, id_column=id_column, text_column=text_column, **settings)
                    .groupBy("near_group", "doc_id", "key").agg(F.count("*").alias("copies")), "near-groups")
    first = marked.groupBy("near_group").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).getField("key").alias("first_key"))
    judged = stored(marked.join(first, "near_group").select("key", "copies", (F.col("key") == F.col("first_key")).alias("stays"))
                    .filter("not stays or copies > 1"), "near-duplicates")
    key = row_key(id_column, text_column)
    once = documents.join(judged.select("key"), key == judged.key, "left_anti")
    repeated = judged.filter("stays").select("key")
    return once.unionByName(documents.join(repeated, key == repeated.key, "left_semi")
                            .dropDuplicates([id_column, text_column]))
