"""The licence register as it stood at any time.

Versions become known when they are loaded. Which one is a licence's newest therefore
changes over time, and each has a span in which it was.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgrid.operators.licences import LICENCE_KEY


def version_spans(licences: DataFrame) -> DataFrame:
    """``licences`` with ``known_from`` and ``known_to``, those versions only that were ever the newest.

    At time t the newest versions are the rows with known_from < t <= known_to, where a null
    known_from is before and a null known_to after any time. They are the rows that
    ``latest_versions`` finds among those loaded before t, or at an unknown time.

    Only distinct pairs of times are put in order per licence, so copies cost nothing.
    """
    times = ["updated_at", "registered_at"]
    in_order = Window.partitionBy(*LICENCE_KEY).orderBy(F.col("registered_at").asc_nulls_first())
    loads = licences.groupBy(*LICENCE_KEY, "registered_at").agg(F.max("updated_at").alias("updated_at"))
    newest = F.max(F.struct(*times)).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spans = (loads.withColumn("_newest", newest).where(F.struct(*times).eqNullSafe(F.col("_newest")))
             .withColumn("known_to", F.lead("registered_at").over(in_order)))
    spans = spans.select(*[F.col(column).alias(f"_{column}") for column in [*LICENCE_KEY, *times]], "known_to")
    same = [licences[key] == spans[f"_{key}"] for key in LICENCE_KEY]
    same += [licences[time].eqNullSafe(spans[f"_{time}"]) for time in times]
    return licences.join(spans, same).select(*licences.columns, F.col("_registered_at").alias("known_from"), "known_to")


def places_in(times: list[datetime.datetime]) -> tuple[Column, Column]:
    """For rows of :func:`version_spans`, the range (start, end) of ascending ``times`` at which they are the newest."""
    listed = F.array(*[F.lit(time).cast("timestamp_ntz") for time in times])

    def before(column: str) -> Column:
        return F.size(F.filter(listed, lambda time: time <= F.col(column)))

    return (F.when(F.col("known_from").isNull(), 0).otherwise(before("known_from")),
            F.when(F.col("known_to").isNull(), len(times)).otherwise(before("known_to")))
