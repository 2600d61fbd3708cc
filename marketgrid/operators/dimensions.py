"""Reporting grids: every district in every month, optionally in every category.

The grids come from the dimension tables alone, never from joining facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrid.functions.months import Period, months_array, quarter_col, year_of

DISTRICT_COLUMNS = ["province_code", "district_code", "province_name", "district_name"]
CATEGORY_COLUMNS = ["cat_major", "cat_mid", "cat_minor"]


def district_month_grid(districts: DataFrame, period: Period) -> DataFrame:
    """Every district row times every month of the period (repeated rows repeat)."""
    return (districts.select(*DISTRICT_COLUMNS, F.explode(months_array(period)).alias("ym"))
            .select("ym", *DISTRICT_COLUMNS))


def district_category_month_grid(districts: DataFrame, categories: DataFrame, period: Period,
                                 with_district_count: bool = False) -> DataFrame:
    """Every district row times every category row times every month.

    Columns: ym, district columns, category columns, and with ``with_district_count``
    the number of district rows as ``n_districts``.
    """
    rows = districts.select(*DISTRICT_COLUMNS)
    if with_district_count:
        rows = rows.crossJoin(districts.agg(F.count("*").alias("n_districts")))
    grid = rows.crossJoin(categories.select(*CATEGORY_COLUMNS)).withColumn("ym", F.explode(months_array(period)))
    columns = ["ym", *DISTRICT_COLUMNS, *CATEGORY_COLUMNS] + (["n_districts"] if with_district_count else [])
    return grid.select(*columns)


def with_year_quarter(df: DataFrame) -> DataFrame:
    """Add the calendar year and quarter (1-4) of ``ym``."""
    return df.withColumn("year", year_of(F.col("ym"))).withColumn("quarter", quarter_col(F.col("ym")))


