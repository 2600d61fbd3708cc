"""How long new businesses last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketgrid.functions.months import Period, month_part_valid, ym_ordinal


def survival_by_district(located: DataFrame, period: Period) -> DataFrame:
    """Per district and months since opening, the share of businesses still operating
    (Kaplan-Meier estimate), from licence intervals with their district.

    Only businesses that opened after the period's first month count, as the others' opening
    month is unknown. A last month before the period's end is a closure; the other businesses
    are still open when observation ends. Suspensions are ignored. After the first
    aggregation a district has at most one row per month of the period.
    """
    first, last = F.col("first_ym"), F.col("last_ym")
    opened = located.where((first > period.start) & month_part_valid(first) & month_part_valid(last))
    lasted = (opened.groupBy("district_code", (ym_ordinal(last) - ym_ordinal(first)).alias("months"))
              .agg(F.count(F.lit(1)).alias("_rows"), F.count(F.when(last < period.end, 1)).alias("closures")))
    months = (lasted.groupBy("district_code").agg(F.max("months").alias("_longest"))
              .select("district_code", F.explode(F.sequence(F.lit(0), F.col("_longest"))).alias("months")))
    district = Window.partitionBy("district_code")
    return (months.join(lasted, ["district_code", "months"], "left").fillna(0, ["_rows", "closures"])
            .withColumn("at_risk", F.sum("_rows").over(district.orderBy(F.desc("months"))))
            .withColumn("survival", F.product(1 - F.col("closures") / F.col("at_risk")).over(district.orderBy("months")))
            .select("district_code", "months", "at_risk", "closures", "survival"))
