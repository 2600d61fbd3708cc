"""Category balance: how a district's mix of food categories compares with the
other districts', averaged over a quarter.

Every step keeps the published rounding: D(x) is a half-up cast to
decimal(10,2) that gives null from a magnitude of 10^8. Because shares sum to
10,000 in every district with establishments, the mean gap is zero unless some
district is empty, and the index is then driven by rounding residue; the casts
must therefore stay exactly in this order.

All steps run on the dense category grid, whose size is bounded by districts x
categories x months, so windows partitioned by month and district (or month and
category) stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketgrid.functions.numbers import to_hundredths
from marketgrid.operators.dimensions import CATEGORY_COLUMNS

QUARTER_KEYS = ["ym", "year", "quarter", "district_code"]


def category_share(grid: DataFrame) -> DataFrame:
    """share = D(establishments / total * 10000); total per (ym, district), 0 -> 1."""
    total = F.sum("establishments").over(Window.partitionBy("ym", "district_code"))
    total = F.when(total == 0, F.lit(1)).otherwise(total)
    share = to_hundredths(F.col("establishments").cast("double") / total.cast("double") * 10000.0)
    extra = ["n_districts"] if "n_districts" in grid.columns else []
    return grid.select("ym", "year", "quarter", "district_code", *CATEGORY_COLUMNS,
                       share.alias("share"), *extra)


def leave_one_out_gap(shares: DataFrame) -> DataFrame:
    """others = D((sum of shares for the category and month - own share) / (N - 1))
    with N the number of district rows; gap = share - others (exact decimal).

    Requires ``n_districts`` on every row (the grid carries it).
    """
    by_category = Window.partitionBy("ym", *CATEGORY_COLUMNS)
    others = to_hundredths(F.try_divide(F.sum("share").over(by_category) - F.col("share"),
                                        (F.col("n_districts") - 1).cast(DecimalType(20, 0))))
    return (shares.withColumn("others", others)
            .withColumn("gap", (F.col("share") - F.col("others")).cast(DecimalType(11, 2)))
            .select("ym", "year", "quarter", "district_code", *CATEGORY_COLUMNS, "share", "others", "gap"))


def inverse_variation(gaps: DataFrame) -> DataFrame:
    """Per district-month: mean = D(avg(gap) * 10000), the average kept at six
    places; sd = D(stddev_samp(gap) * 10000), 0 replaced by 0.01; ratio =
    D(mean / sd * 1000000), the division done in double precision."""
    agg = gaps.groupBy(*QUARTER_KEYS).agg(F.avg("gap").alias("_avg"), F.stddev_samp("gap").alias("_sd"))
    sd = to_hundredths(F.col("_sd") * 10000.0)
    sd = F.when(sd == 0, F.lit(0.01).cast(DecimalType(10, 2))).otherwise(sd)
    mean = to_hundredths(F.col("_avg") * F.lit(10000))
    return (agg.select(*QUARTER_KEYS, mean.alias("mean"), sd.alias("sd"))
            .withColumn("ratio", to_hundredths(F.try_divide(F.col("mean").cast("double"),
                                                            F.col("sd").cast("double")) * 1000000.0))
            .select("ym", "year", "quarter", "district_code", "mean", "sd", "ratio"))


def quarterly_mean(variation: DataFrame) -> DataFrame:
    """balance = D(avg(ratio)) over (year, quarter, district), on every month's row."""
    by_quarter = Window.partitionBy("year", "quarter", "district_code")
    return variation.select("ym", "year", "quarter", "district_code",
                            to_hundredths(F.avg("ratio").over(by_quarter)).alias("balance"))


def balance_index(grid: DataFrame) -> DataFrame:
    """Dense quarterly category grid (with ``n_districts``) -> balance per district-month."""
    return quarterly_mean(inverse_variation(leave_one_out_gap(category_share(grid))))
