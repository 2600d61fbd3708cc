"""The six published indices, as DataFrames in the result tables' layout.

Each ``*_index`` function takes marts and dimensions and returns the rows of
one result table: month, province and district codes and names, the raw index
rounded half-up to 10 places and the scaled index (percent of the stored
baseline). ``publish`` stores them, refusing to write when the index does not
have exactly one baseline row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrid.functions.months import Period
from marketgrid.operators import balance as bal
from marketgrid.operators import panel
from marketgrid.operators.dimensions import CATEGORY_COLUMNS
from marketgrid.operators.scaling import (ACTIVITY, BALANCE, CATCHMENT, CHANGE, DENSITY, PURCHASING_POWER,
                                          require_baselines, scale_to_baseline)
from marketgrid.sources.store import Store

# Grid column -> published column, for month, province and district.
GEO_NAMES = {"ym": "BASE_YM", "province_code": "CTNP_CODE", "district_code": "SGGU_CODE",
             "province_name": "CTNP_NM", "district_name": "SGGU_NM"}


def geo_columns() -> list:
    return [F.col(src).alias(dst) for src, dst in GEO_NAMES.items()]


RAW_SCALED = {
    DENSITY: ("RBIZ_TOID_DST_IDEX", "RBIZ_TOID_DST_STDZ_IDEX"),
    CATCHMENT: ("RBIZ_TOID_BHD_PUL_IDEX", "RBIZ_TOID_BHD_PUL_STDZ_IDEX"),
    PURCHASING_POWER: ("PTT_PURCP_IDEX", "PTT_PURCP_STDZ_IDEX"),
    ACTIVITY: ("RBIZ_TOID_ACVT_IDEX", "RBIZ_TOID_ACVT_STDZ_IDEX"),
    CHANGE: ("RBIZ_TOID_CHG_RT_IDEX", "RBIZ_TOID_CHG_RT_STDZ_IDEX"),
    BALANCE: ("RBIZ_TOID_BALN_IDEX", "RBIZ_TOID_BALN_STDZ_IDEX"),
}

ESTABLISHMENTS = "establishments"
CATEGORIES = "categories"


def _publish_columns(df: DataFrame, table: str, value: str, baselines: DataFrame, extra=()) -> DataFrame:
    raw, scaled = RAW_SCALED[table]
    published = df.select(*geo_columns(), *extra, F.round(F.col(value).cast("double"), 10).alias(raw))
    return scale_to_baseline(published, baselines, table, raw, scaled)


def sanitize_labels(df: DataFrame) -> DataFrame:
    """Minor category names with every ',' replaced by '/'."""
    return df.withColumn("cat_minor", F.translate(F.col("cat_minor"), ",", "/"))


def density_index(counts: DataFrame, districts: DataFrame, categories: DataFrame, areas: DataFrame,
                  baselines: DataFrame, period: Period) -> DataFrame:
    """Establishments per unit of (truncated) area on the district x category x month grid.

    A district without an area row, or with an area below 1, scores 0.
    """
    grid = panel.densify_category_month(counts, districts, categories, period)
    area_units = F.col("area").cast("double").cast("long").cast("double")
    density = F.coalesce(F.try_divide(F.col("establishments").cast("double"), area_units), F.lit(0.0))
    with_area = (grid.join(areas.select("district_code", "area"), "district_code", "left")
                 .withColumn("density", density))
    labelled = sanitize_labels(with_area)
    extra = [F.col("cat_major").alias("RBIZ_TOID_LGLS_NM"), F.col("cat_mid").alias("RBIZ_TOID_MDCL_NM"),
             F.col("cat_minor").alias("RBIZ_TOID_SMCS_NM")]
    return _publish_columns(labelled, DENSITY, "density", baselines, extra)


def catchment_index(wages: DataFrame, residents: DataFrame, potential: DataFrame, districts: DataFrame,
                    baselines: DataFrame, period: Period) -> DataFrame:
    """Workers + residents + potential population on the district x month grid."""
    merged = panel.merge_populations(wages, residents, potential)
    dense = panel.densify_district_month(merged, districts, period, {"catchment": 0.0})
    return _publish_columns(dense, CATCHMENT, "catchment", baselines)


def purchasing_power_index(wages: DataFrame, districts: DataFrame, baselines: DataFrame,
                           period: Period) -> DataFrame:
    """Mean implied salary on the grid; 0 for a district-month without workplaces."""
    dense = panel.densify_district_month(wages, districts, period, {"mean_salary": 0.0})
    return _publish_columns(dense, PURCHASING_POWER, "mean_salary", baselines)


def activity_index(counts: DataFrame, residents: DataFrame, wages: DataFrame, districts: DataFrame,
                   baselines: DataFrame, period: Period) -> DataFrame:
    """People per establishment against the month's mean over all districts."""
    inputs = panel.merge_activity_inputs(panel.district_totals(counts), residents, wages)
    deviation = panel.deviation_from_mean(inputs, districts, period)
    return _publish_columns(deviation, ACTIVITY, "deviation", baselines)


def change_index(counts: DataFrame, districts: DataFrame, baselines: DataFrame, period: Period,
                 measure: str = CATEGORIES) -> DataFrame:
    """Year-over-year change per district-month; ``counts`` should reach 12
    months before the period. As coded the measure is the number of category
    triples present; ``measure='establishments'`` uses total establishments.
    A district-month without a current value scores 0."""
    if measure == CATEGORIES:
        values, column = panel.categories_present(counts), "categories"
    elif measure == ESTABLISHMENTS:
        values, column = panel.district_totals(counts), "establishments"
    else:
        raise ValueError(f"measure must be {CATEGORIES!r} or {ESTABLISHMENTS!r}")
    yoy = panel.year_over_year(values, column, period)
    dense = panel.densify_district_month(yoy, districts, period, {"change": 0.0})
    return _publish_columns(dense, CHANGE, "change", baselines)


def balance_index(counts: DataFrame, districts: DataFrame, categories: DataFrame, baselines: DataFrame,
                  period: Period) -> DataFrame:
    """Quarterly category balance, repeated on each month of the quarter.

    ``period`` may span any months; each quarter averages the months it has.
    """
    grid = panel.densify_category_quarter(counts, districts, categories, period, with_district_count=True)
    scores = bal.balance_index(grid)
    named = scores.join(districts, "district_code", "inner")
    raw, scaled = RAW_SCALED[BALANCE]
    published = named.select(F.col("ym").alias("BASE_YM"), F.col("quarter").alias("BASE_QU_CODE"),
                             F.col("province_code").alias("CTNP_CODE"), F.col("district_code").alias("SGGU_CODE"),
                             F.col("province_name").alias("CTNP_NM"), F.col("district_name").alias("SGGU_NM"),
                             F.col("balance").alias(raw))
    return scale_to_baseline(published, baselines, BALANCE, raw, scaled)


def publish(store: Store, table: str, rows: DataFrame, baselines: DataFrame, period: Period) -> DataFrame:
    """Store one index for the period (months replaced) and return the stored rows."""
    require_baselines(baselines, [table])
    store.replace_scores(table, rows, period)
    return store.read_scores(table, period)


def scores_long(table: str, scores: DataFrame) -> DataFrame:
    """One result table in the common long form (index_name, ym, district, categories, raw, scaled)."""
    raw, scaled = RAW_SCALED[table]
    null_s = F.lit(None).cast("string")
    cats = ([F.col("RBIZ_TOID_LGLS_NM").alias("cat_major"), F.col("RBIZ_TOID_MDCL_NM").alias("cat_mid"),
             F.col("RBIZ_TOID_SMCS_NM").alias("cat_minor")] if table == DENSITY
            else [null_s.alias(c) for c in CATEGORY_COLUMNS])
    return scores.select(F.lit(table).alias("index_name"), F.col("BASE_YM").alias("ym"),
                         F.col("SGGU_CODE").alias("district_code"), *cats,
                         F.col(raw).cast("double").alias("raw"), F.col(scaled).cast("double").alias("scaled"))
