"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrid.llm.tables import stored


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the same nodes as those of a batch, each straight to the least node there."""
    for batch in batches:
        above: dict = {}

        def root(node):
            while (up := above.setdefault(node, node)) != node:
                above[node] = node = above[up]
            return node

        for a, b in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            a, b = root(a), root(b)
            above[max(a, b)] = min(a, b)
        links = [(node, least) for node in list(above) if (least := root(node)) != node]
        yield pa.RecordBatch.from_arrays([pa.array([link[end] for link in links], batch.schema.types[end]) for end in (0, 1)],
                                         batch.schema.names)


def _all_stars(links: DataFrame) -> bool:
    """Whether every node either has one link, which leads to a root, or is a root itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
            .filter("up + down > 1").isEmpty())


def components(links: DataFrame) -> DataFrame:
    """For links with columns a and b: each node with the least node it is connected to (node, root).

    Chains of links are first shortened batch by batch. Then two steps alternate until every
    link leads to a root: every node hands its larger neighbours to its least neighbour, then
    its smaller ones. The number of rounds grows with the logarithm of a component's size; a
    node with very many links is aggregated before the shuffle and split by adaptive execution
    after it.
    """
    links = links.select("a", "b").filter("a != b")
    links = stored(links.mapInArrow(_shortened, links.schema).distinct(), "links")
    while not _all_stars(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .filter("a != b").distinct())
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = stored(links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .union(least).filter("a != b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
