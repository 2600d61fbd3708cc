"""Monthly panels per district: densification, merges, ratios and comparisons.

Marts are sparse (a district-month without establishments has no row); the
published indices are dense: every district row times every month, zero-filled.
Facts whose district is not on the grid vanish. After the marts are built all
inputs here are bounded by districts x categories x months, so the windows
partitioned by month are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketgrid.functions.months import Period, ym_from_ordinal, ym_ordinal
from marketgrid.operators.dimensions import (CATEGORY_COLUMNS,
                                             district_category_month_grid, district_month_grid,
                                             with_year_quarter)

DISTRICT_MONTH = ["ym", "district_code"]
LICENCE_KEY = ["licence_no", "authority_code", "service_id"]


def densify_district_month(facts: DataFrame, districts: DataFrame, period: Period,
                           measures: dict[str, object]) -> DataFrame:
    """Districts x months, left-joined to ``facts`` on (district_code, ym).

    ``measures`` maps each measure column to its fill value. Repeated fact keys
    repeat grid rows.
    """
    grid = district_month_grid(districts, period)
    cols = list(measures)
    joined = grid.join(facts.select(*DISTRICT_MONTH, *cols), DISTRICT_MONTH, "left")
    return joined.fillna({c: v for c, v in measures.items()}).select(*grid.columns, *cols)


def densify_category_month(counts: DataFrame, districts: DataFrame, categories: DataFrame,
                           period: Period, with_district_count: bool = False) -> DataFrame:
    """Districts x category rows x months, with the count mart's establishments (0 when absent)."""
    grid = district_category_month_grid(districts, categories, period, with_district_count)
    keys = ["ym", "district_code", *CATEGORY_COLUMNS]
    joined = grid.join(counts.select(*keys, "establishments"), keys, "left")
    return joined.fillna({"establishments": 0}).select(*grid.columns, "establishments")


def densify_category_quarter(counts: DataFrame, districts: DataFrame, categories: DataFrame,
                             period: Period, with_district_count: bool = False) -> DataFrame:
    """The category grid carrying each month's year and quarter."""
    return with_year_quarter(densify_category_month(counts, districts, categories, period,
                                                    with_district_count))


def count_per_area(counts: DataFrame, areas: DataFrame) -> DataFrame:
    """establishments / area truncated to an integer, as a double; null when the
    truncated area is 0. Count rows without an area row are dropped."""
    area_units = F.col("area").cast("double").cast("long")
    return (counts.join(areas.select("district_code", "area"), "district_code", "inner")
            .select("ym", *CATEGORY_COLUMNS, "district_code",
                    F.try_divide(F.col("establishments").cast("double"), area_units.cast("double"))
                    .alias("density")))


def district_totals(counts: DataFrame) -> DataFrame:
    """Establishments summed over categories per district-month present in the mart."""
    return counts.groupBy(*DISTRICT_MONTH).agg(F.sum("establishments").alias("establishments"))


def categories_present(counts: DataFrame) -> DataFrame:
    """Number of count-mart rows (category triples present) per district-month."""
    return counts.groupBy(*DISTRICT_MONTH).agg(F.count(F.lit(1)).alias("categories"))


def year_over_year(measure: DataFrame, value: str, period: Period) -> DataFrame:
    """Each district-month of the period against the same month a year earlier.

    Every measure row is emitted once as "now" at its own month and once as
    "prior" at the month a year later; one aggregation then pairs them without
    a self-join. change = now when the prior is missing or 0, else
    (now - prior) / prior; null when now is missing.
    """
    now = measure.select("ym", "district_code", F.col(value).alias("now"),
                         F.lit(None).cast("long").alias("prior"))
    prior = measure.select((F.col("ym") + 100).alias("ym"), "district_code",
                           F.lit(None).cast("long").alias("now"), F.col(value).alias("prior"))
    paired = (now.unionByName(prior)
              .where(F.col("ym").between(period.start, period.end))
              .groupBy(*DISTRICT_MONTH)
              .agg(F.max("now").alias("now"), F.max("prior").alias("prior")))
    change = (F.when(F.col("now").isNull(), F.lit(None).cast("double"))
              .when(F.col("prior").isNull() | (F.col("prior") == 0), F.col("now").cast("double"))
              .otherwise((F.col("now") - F.col("prior")).cast("double") / F.col("prior").cast("double")))
    return paired.select("ym", "district_code", "now", "prior", change.alias("change"))


def merge_populations(workers: DataFrame, residents: DataFrame, potential: DataFrame) -> DataFrame:
    """Full outer join of workers, residents and potential population on
    (district_code, ym); missing values 0; catchment = their sum. Null district
    codes never match and stay as their own rows."""
    merged = (workers.select(*DISTRICT_MONTH, "workers")
              .join(residents.select(*DISTRICT_MONTH, "residents"), DISTRICT_MONTH, "full")
              .join(potential.select(*DISTRICT_MONTH, "potential"), DISTRICT_MONTH, "full")
              .fillna({"workers": 0, "residents": 0, "potential": 0.0}))
    return merged.select("ym", "district_code", "workers", "residents", "potential",
                         (F.col("workers") + F.col("residents") + F.col("potential")).alias("catchment"))


def merge_activity_inputs(totals: DataFrame, residents: DataFrame, workers: DataFrame) -> DataFrame:
    """Full outer join of establishments, residents and workers on (district_code, ym)."""
    merged = (totals.select(*DISTRICT_MONTH, "establishments")
              .join(residents.select(*DISTRICT_MONTH, "residents"), DISTRICT_MONTH, "full")
              .join(workers.select(*DISTRICT_MONTH, "workers"), DISTRICT_MONTH, "full")
              .fillna({"establishments": 0, "residents": 0, "workers": 0}))
    return merged.select("ym", "district_code", "establishments", "residents", "workers")


def deviation_from_mean(activity_inputs: DataFrame, districts: DataFrame, period: Period) -> DataFrame:
    """People per establishment on the district grid, minus that month's mean
    over all grid rows (empty districts count with ratio 0).

    Keeps the district columns of the grid; adds ratio and deviation.
    """
    dense = densify_district_month(activity_inputs, districts, period,
                                   {"establishments": 0, "residents": 0, "workers": 0})
    ratio = ((F.col("residents") + F.col("workers")).cast("double")
             / (F.col("establishments") + 1).cast("double"))
    by_month = Window.partitionBy("ym")
    return (dense.withColumn("ratio", ratio)
            .withColumn("deviation", F.col("ratio") - F.avg("ratio").over(by_month)))


def licence_churn(detail: DataFrame, period: Period) -> DataFrame:
    """Entries and exits of active licences per district and month.

    A licence row (key, categories, district) enters in month m when it is
    active in m but not in the month before, and exits in m when it was active
    the month before but not in m; months outside the period are not judged,
    so the first month has no entries and nothing exits after the last.
    Each row's months are bounded by the period, so the window per row is small.
    """
    row_key = [*LICENCE_KEY, *CATEGORY_COLUMNS, "district_code"]
    months = detail.select(*row_key, "ym").distinct().withColumn("_o", ym_ordinal(F.col("ym")))
    by_row = Window.partitionBy(*row_key).orderBy("_o")
    flagged = (months.withColumn("_prev", F.lag("_o").over(by_row))
               .withColumn("_next", F.lead("_o").over(by_row)))
    start, end = period.start, period.end
    entries = flagged.where((F.col("ym") > start) & (F.col("_prev").isNull() | (F.col("_prev") != F.col("_o") - 1)))
    exits = flagged.where((F.col("ym") < end) & (F.col("_next").isNull() | (F.col("_next") != F.col("_o") + 1)))
    events = (entries.select("district_code", "ym", F.lit(1).alias("entries"), F.lit(0).alias("exits"))
              .unionByName(exits.select("district_code", ym_from_ordinal(F.col("_o") + 1).alias("ym"),
                                        F.lit(0).alias("entries"), F.lit(1).alias("exits"))))
    return (events.groupBy("ym", "district_code")
            .agg(F.sum("entries").cast("long").alias("entries"), F.sum("exits").cast("long").alias("exits"))
            .withColumn("net", F.col("entries") - F.col("exits")))
