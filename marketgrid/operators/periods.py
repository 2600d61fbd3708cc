"""When licences trade and premises are occupied, from all that the register says."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrid.functions.dates import date_month
from marketgrid.functions.months import Period, month_part_valid, ordinal, ym_from_ordinal, ym_ordinal
from marketgrid.operators.changes import interval_changes, spells
from marketgrid.operators.licences import LICENCE_KEY


def _valid_month(date: str) -> Column:
    month = date_month(F.col(date))
    return F.when(month_part_valid(month), month)


def suspensions(versions: DataFrame) -> DataFrame:
    """Licence key, start_ym and end_ym of the suspension in each version that has one.

    It ends with the reopening month if there is one that is not earlier than its start, else
    with the month of the suspension's end on the same condition.
    """
    months = versions.select(*LICENCE_KEY, *[_valid_month(date).alias(date) for date in ("susp_start", "susp_end", "reopen")])
    start = F.col("susp_start")
    end = F.when(F.col("reopen") >= start, F.col("reopen")).when(F.col("susp_end") >= start, F.col("susp_end"))
    return months.select(*LICENCE_KEY, start.alias("start_ym"), end.alias("end_ym")).dropna(subset=["start_ym", "end_ym"])


def _changes(intervals: DataFrame, keys: list[str], first: str, last: str, trading: int, suspended: int) -> DataFrame:
    return (intervals.where(month_part_valid(F.col(first)) & month_part_valid(F.col(last)))
            .select(*keys, F.inline(interval_changes(ym_ordinal(F.col(first)), ym_ordinal(F.col(last)) + 1, F.lit(1))))
            .select(*keys, "at", (F.col("change") * trading).alias("trading"), (F.col("change") * suspended).alias("suspended")))


def trading_periods(intervals: DataFrame, versions: DataFrame) -> DataFrame:
    """Each licence's unbroken runs of trading months: licence key, start_ym, end_ym, months.

    ``intervals`` say when licences operate; ``versions`` are all stored versions of the register,
    whose suspensions are left out however they overlap, touch or lie within each other.
    """
    trading = _changes(intervals, LICENCE_KEY, "first_ym", "last_ym", 1, 0)
    licences = intervals.select(*LICENCE_KEY).distinct()
    suspended = _changes(suspensions(versions).join(licences, LICENCE_KEY, "left_semi"), LICENCE_KEY, "start_ym", "end_ym", 0, 1)
    runs = spells(trading.union(suspended), LICENCE_KEY, ["trading", "suspended"],
                  (F.col("trading") > 0) & (F.col("suspended") == 0))
    return runs.select(*LICENCE_KEY, ym_from_ordinal(F.col("start")).alias("start_ym"),
                       ym_from_ordinal(F.col("end") - 1).alias("end_ym"), (F.col("end") - F.col("start")).alias("months"))


def vacancies(intervals: DataFrame, cache: DataFrame, period: Period) -> DataFrame:
    """How long each road address stood empty after a business: road_addr, from_ym, to_ym, months, district_code.

    ``to_ym`` is null where nobody moved in by the end of the period, up to which months are
    counted. The district is the smallest code that the cache has for the address.
    """
    addressed = intervals.where(F.coalesce("road_addr", F.lit("")) != "")
    occupied = _changes(addressed, ["road_addr"], "first_ym", "last_ym", 1, 0)
    behind = ordinal(period.end) + 1
    empty = spells(occupied, ["road_addr"], ["trading"], F.col("trading") == 0).where(F.col("start") < behind)
    codes = (cache.where(F.coalesce("district_code", F.lit("")) != "").groupBy(F.col("addr").alias("road_addr"))
             .agg(F.min("district_code").alias("district_code")))
    return empty.join(codes, "road_addr", "left").select(
        "road_addr", ym_from_ordinal(F.col("start")).alias("from_ym"), ym_from_ordinal(F.col("end") - 1).alias("to_ym"),
        (F.coalesce("end", F.lit(behind)) - F.col("start")).alias("months"), "district_code")
