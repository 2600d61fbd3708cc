"""Cheap distinct counts of active licences for long-period dashboards.

Per district-month, licence keys are folded into a HyperLogLog sketch
(Apache DataSketches, built into Spark). Small groups stay exact because the
sketch keeps individual hashes until it fills; larger ones are estimated within
about 1.6% at lgConfigK = 12. Sketches can also be stored and merged across
months (``hll_union_agg``) without revisiting the licences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrid.operators.licences import LICENCE_KEY

LG_CONFIG_K = 12


def licence_key_text(prefix: str = "") -> F.Column:
    """The licence key as one string; parts are length-prefixed so that
    different keys never give the same text."""
    parts = [F.col(prefix + c) for c in LICENCE_KEY]
    return F.concat_ws("|", *[F.concat(F.length(p).cast("string"), F.lit(":"), p) for p in parts])


def licence_sketches(detail: DataFrame) -> DataFrame:
    """(ym, district_code, sketch): one mergeable sketch of licence keys per group."""
    return detail.groupBy("ym", "district_code").agg(
        F.hll_sketch_agg(licence_key_text(), LG_CONFIG_K).alias("sketch"))


def active_licences_approx(detail: DataFrame) -> DataFrame:
    """Estimated distinct licences per (ym, district_code)."""
    return (licence_sketches(detail)
            .select("ym", "district_code", F.hll_sketch_estimate("sketch").cast("double").alias("approx_licences")))
