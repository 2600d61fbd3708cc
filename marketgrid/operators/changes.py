"""Counting by changes: +1 where something begins, -1 behind its end, and running totals.

An interval costs two rows however long it is, and intervals that begin or end together are
added up before any of them is spread over the places between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgrid.functions.months import ym_ordinal
from marketgrid.operators.licences import interval_is_expandable


def interval_changes(start: Column, end: Column, count: Column) -> Column:
    """Changes (at, change) of ``count`` things from ``start`` to before ``end``, none where that is empty."""
    both = F.array(F.struct(start.cast("int").alias("at"), count.cast("long").alias("change")),
                   F.struct(end.cast("int").alias("at"), (-count).cast("long").alias("change")))
    return F.when(start < end, both).otherwise(F.filter(both, lambda _: F.lit(False)))


def month_changes(intervals: DataFrame, keep: list[str], count: str) -> DataFrame:
    """``keep``, at (month ordinal) and change for the active months of licence intervals.

    They are the months that ``expand_active_months`` lists: from first to last, without the gap.
    """
    first, last = F.col("first_ym"), F.col("last_ym")
    gap_start, gap_end = F.col("gap_start_ym"), F.col("gap_end_ym")
    start, end = ym_ordinal(first), ym_ordinal(last) + 1
    # Comparisons with a null bound are null, which leaves such a gap out.
    inside = F.when(gap_start.isNotNull() & gap_end.isNotNull(), interval_changes(
        F.greatest(start, ym_ordinal(gap_start)), F.least(end, ym_ordinal(gap_end) + 1), -F.col(count)))
    whole = interval_changes(start, end, F.col(count))
    return (intervals.where(interval_is_expandable(first, last, gap_start, gap_end))
            .select(*keep, F.inline(F.concat(whole, F.coalesce(inside, F.filter(whole, lambda _: F.lit(False)))))))


def running_totals(changes: DataFrame, keys: list[str], at: str = "at", change: str = "change") -> DataFrame:
    """``keys``, ``at`` and ``change``: the total at every place, where it is not zero.

    Everything that begins must also end, so each group's last total is zero. A group has at
    most one row per place after the first aggregation.
    """
    in_order = Window.partitionBy(*keys).orderBy(at)
    totals = (changes.groupBy(*keys, at).agg(F.sum(change).alias(change)).where(F.col(change) != 0)
              .select(*keys, F.col(at).alias("_from"), F.lead(at).over(in_order).alias("_to"), F.sum(change).over(in_order).alias(change)))
    return totals.where((F.col(change) != 0) & F.col("_to").isNotNull()).select(
        *keys, F.explode(F.sequence("_from", F.col("_to") - 1)).alias(at), change)


def spells(changes: DataFrame, keys: list[str], totals: list[str], holds: Column) -> DataFrame:
    """``keys``, start and end of the longest runs of places at which ``holds`` is true.

    ``holds`` is a condition on the running totals of the columns ``totals``. ``end`` is the first
    place behind the run, null if it never ends. Nothing holds before a group's first change.
    """
    in_order = Window.partitionBy(*keys).orderBy("at")
    states = (changes.groupBy(*keys, "at").agg(*[F.sum(total).alias(total) for total in totals])
              .select(*keys, "at", *[F.sum(total).over(in_order).alias(total) for total in totals])
              .select(*keys, "at", holds.alias("_holds")))
    turns = states.withColumn("_before", F.lag("_holds", 1, False).over(in_order)).where("_holds != _before")
    return (turns.withColumn("end", F.lead("at").over(in_order)).where("_holds")
            .select(*keys, F.col("at").alias("start"), "end"))
