"""Resident, pension and potential-population register operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrid.functions.codes import (PENSION_CODE_SUCCESSORS, RESIDENT_CODE_SUCCESSORS,
                                        district_of_admin_code, remap_code)
from marketgrid.functions.months import Period

# Pension status of a workplace that is enrolled.
ENROLLED = "1"
# Share of the salary paid into the pension scheme, in percent.
CONTRIBUTION_PERCENT = 9


def in_period(df: DataFrame, period: Period, column: str = "ym") -> DataFrame:
    """Keep rows with start <= month <= end (pushed down to the scan)."""
    return df.where(F.col(column).between(period.start, period.end))


def pension_district(df: DataFrame) -> DataFrame:
    """Add ``district_code``: province code followed by the three-digit local
    code (null if either is null), retired codes replaced by their successors."""
    code = F.concat(F.col("province_code"), F.col("local_code"))
    return df.withColumn("district_code", remap_code(code, PENSION_CODE_SUCCESSORS))


def remap_district_codes(workplaces: DataFrame) -> DataFrame:
    """Every pension row with its five-character district code."""
    return pension_district(workplaces).select("row_id", "ym", "district_code")


def district_residents(residents: DataFrame, period: Period) -> DataFrame:
    """District-level resident rows of the period: rows without a sub-district
    name, district = first five characters of the code (remapped). No
    aggregation: repeated rows and rows sharing a district-month all stay."""
    rows = in_period(residents, period).where(F.col("subdistrict_name").isNull())
    district = remap_code(district_of_admin_code(F.col("admin_code")), RESIDENT_CODE_SUCCESSORS)
    return rows.select("ym", district.alias("district_code"), "residents")


def active_workplaces(workplaces: DataFrame, period: Period) -> DataFrame:
    """Enrolled workplaces with a known, nonzero headcount (negative kept) in the period."""
    rows = (in_period(workplaces, period)
            .where((F.col("status") == ENROLLED) & F.col("members").isNotNull() & (F.col("members") != 0)))
    return pension_district(rows).select("row_id", "ym", "district_code", "amount", "members")


def implied_salary(active: DataFrame) -> DataFrame:
    """Mean monthly salary implied by a contribution: amount / members * 100 / 9."""
    salary = F.col("amount").cast("double") / F.col("members").cast("double") * 100.0 / float(CONTRIBUTION_PERCENT)
    return active.select("row_id", "ym", "district_code", salary.alias("salary"), "members")


def wage_and_workforce(salaries: DataFrame) -> DataFrame:
    """Per month and district: unweighted mean salary and summed headcount."""
    return salaries.groupBy("ym", "district_code").agg(
        F.avg("salary").alias("mean_salary"), F.sum("members").alias("workers"))


def wage_mart(workplaces: DataFrame, period: Period) -> DataFrame:
    return wage_and_workforce(implied_salary(active_workplaces(workplaces, period)))


def potential_population(potential: DataFrame, period: Period) -> DataFrame:
    """District rows (five-character codes) of the period; null values become 0,
    then identical rows are reduced to one."""
    rows = in_period(potential, period).where(F.length("area_code") == 5)
    return (rows.select("ym", F.col("area_code").alias("district_code"),
                        F.coalesce(F.col("potential"), F.lit(0.0)).alias("potential"))
            .distinct())
