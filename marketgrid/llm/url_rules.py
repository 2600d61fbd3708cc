"""Allow and block rules for urls, applied by a sort-merge range join.

A host written backwards (``com.example.www.``) turns "this host and its subdomains"
into one interval of keys. Urls and rules are cut into the same ranges of keys, sorted
together and swept once; a stack holds the rules whose interval is still open. A rule
that spans several ranges is copied to each, so no range waits for another, and the urls
of one host, or copies of one url, spread over many ranges.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrid.llm.tables import partitions

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_KEYS = "\U0010ffff"
SAMPLED_KEYS_PER_RANGE = 30
JUDGED = "page_id {id}, host string, path string, rule string, verdict string"


def host_and_path(url):
    """Host (lower-cased A-Z) and path of a url column; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def host_key(host):
    """The labels of a host from last to first, each with a closing dot."""
    return F.when(host == "", "").otherwise(
        F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _ranges(keys: DataFrame, count: int) -> list[str]:
    """Limits between ``count`` ranges of about equal size, from a uniform sample of fixed size."""
    sample = keys.orderBy(F.xxhash64("key")).limit(SAMPLED_KEYS_PER_RANGE * count).collect()
    ordered = sorted(row.key for row in sample)
    return sorted({ordered[i * len(ordered) // count] for i in range(1, count)}) if ordered else []


def _range_of(limits: list[str]):
    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array([bisect_right(limits, key) for key in keys.to_pylist()], pa.int32())

    return range_of


class _OpenRules:
    """The rules whose key interval holds the current key, outermost first."""

    def __init__(self):
        self.stack: list[tuple[str, dict[str, tuple[str, str]]]] = []

    def move_to(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def add(self, key: str, path: str, rule: str, verdict: str) -> None:
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}))
        paths = self.stack[-1][1]
        if path not in paths or verdict == "block":
            paths[path] = (rule, verdict)

    def longest(self, path: str) -> tuple[str | None, str | None]:
        best, rank = (None, None), (-1, -1)
        for key, paths in self.stack:
            for size in {len(known) for known in paths}:
                if size <= len(path) and (found := paths.get(path[:size])) and (size + len(key), len(key)) > rank:
                    best, rank = found, (size + len(key), len(key))
        return best


def _sweep(default: str):
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules, current = _OpenRules(), None
        for batch in batches:
            kept, found = [], []
            columns = (batch.column(name).to_pylist() for name in ("part", "key", "is_url", "path", "rule", "verdict"))
            for i, (part, key, is_url, path, rule, verdict) in enumerate(zip(*columns, strict=True)):
                if part != current:
                    rules, current = _OpenRules(), part
                rules.move_to(key)
                if is_url:
                    kept.append(i)
                    found.append(rules.longest(path))
                else:
                    rules.add(key, path, rule, verdict)
            rows = batch.take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [rows.column("page_id"), rows.column("host"), rows.column("path"),
                 pa.array([rule for rule, _ in found], pa.string()),
                 pa.array([verdict or default for _, verdict in found], pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])

    return sweep


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, the rule that decides and the verdict.

    ``rules`` has string columns host, path and verdict (``allow`` or ``block``). A rule
    fits its host and every subdomain where the url's path starts with the rule's path.
    The longest rule, host and path together, decides; of equally long ones that with the
    longer host, of equal ones a block. Without a rule the verdict is ``default`` and the
    rule null.

    A null url, or one without ``://``, has an empty host and path, which no rule fits.
    Null and repeated page ids and repeated urls each keep their row; an empty table gives
    no rows; further columns are ignored. Rules with a null or empty host are ignored.
    """
    spark = pages.sparkSession
    count = partitions(spark)
    host, path = host_and_path(F.col(url_column))
    urls = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))
    # The hash after the host deals the urls of one host out over the ranges inside its interval.
    urls = urls.withColumn("key", F.concat(host_key(F.col("host")), F.lit("\x01"),
                                           F.hex(F.xxhash64("page_id", "path"))))
    limits = _ranges(urls.select("key"), count)
    range_of = _range_of(limits)
    spans = (rules.filter(F.col("host") != "")
             .select(host_key(F.translate("host", UPPER, LOWER)).alias("key"),
                     F.coalesce("path", F.lit("")).alias("path"),
                     F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"), "verdict")
             .withColumn("first", range_of("key"))
             .withColumn("last", range_of(F.concat("key", F.lit(AFTER_KEYS))))
             .select(F.explode(F.sequence("first", "last")).alias("part"), "key", F.lit(False).alias("is_url"),
                     "path", "rule", "verdict"))
    both = (urls.withColumn("part", range_of("key")).withColumn("is_url", F.lit(True))
            .unionByName(spans, allowMissingColumns=True))
    kind = pages.schema[id_column].dataType.simpleString()
    return (both.repartition(count, "part").sortWithinPartitions("part", "key", "is_url")
            .mapInArrow(_sweep(default), JUDGED.format(id=kind)))
