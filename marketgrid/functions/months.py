"""Months as yyyyMM integers, and the calendars built from a period.

Every month in the package is an int such as 202103. Arithmetic goes through the
month ordinal ``year * 12 + month - 1`` so that sequences and offsets never need
date parsing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _valid_month(ym: int) -> bool:
    return 100000 <= ym <= 999912 and 1 <= ym % 100 <= 12


@dataclass(frozen=True)
class Period:
    """An inclusive range of months, checked on construction."""

    start: int
    end: int

    def __post_init__(self) -> None:
        for name, value in (("start", self.start), ("end", self.end)):
            if not isinstance(value, int) or not _valid_month(value):
                raise ValueError(f"{name} month {value!r} is not a yyyyMM month")
        if self.start > self.end:
            raise ValueError(f"period start {self.start} is after its end {self.end}")

    @classmethod
    def of(cls, start: int | str, end: int | str) -> Period:
        return cls(int(start), int(end))

    def months(self) -> list[int]:
        """The months of the period in order (bounded by the period length)."""
        out = []
        o = ordinal(self.start)
        while o <= ordinal(self.end):
            out.append(from_ordinal(o))
            o += 1
        return out

    def shifted(self, months: int) -> Period:
        return Period(from_ordinal(ordinal(self.start) + months), from_ordinal(ordinal(self.end) + months))

    def quarters(self) -> list[Period]:
        """Each calendar quarter overlapping the period, clipped to it."""
        out = []
        for m in self.months():
            if not out or quarter_of(m) != quarter_of(out[-1].start) or m // 100 != out[-1].start // 100:
                out.append(Period(m, m))
            else:
                out[-1] = Period(out[-1].start, m)
        return out

    def ends_quarter(self) -> bool:
        return self.end % 100 % 3 == 0

    def last_quarter(self) -> Period:
        """The quarter that ``end`` closes: its three months."""
        return Period(from_ordinal(ordinal(self.end) - 2), self.end)


def ordinal(ym: int) -> int:
    return (ym // 100) * 12 + ym % 100 - 1


def from_ordinal(o: int) -> int:
    return (o // 12) * 100 + o % 12 + 1


def quarter_of(ym: int) -> int:
    return (ym % 100 - 1) // 3 + 1


def previous_month(run_date: str) -> int:
    """The month before a run date written yyyy-MM-dd (the scheduled default)."""
    year, month = int(run_date[0:4]), int(run_date[5:7])
    return from_ordinal(year * 12 + month - 1 - 1)


# Column forms of the same arithmetic.

def ym_ordinal(c: Column) -> Column:
    return (F.floor(c / 100) * 12 + c % 100 - 1).cast("int")


def ym_from_ordinal(c: Column) -> Column:
    return (F.floor(c / 12) * 100 + c % 12 + 1).cast("int")


def month_part_valid(c: Column) -> Column:
    return (c % 100).between(1, 12)


def year_of(c: Column) -> Column:
    return F.floor(c / 100).cast("int")


def quarter_col(c: Column) -> Column:
    return (F.floor((c % 100 - 1) / 3) + 1).cast("int")


def months_array(period: Period) -> Column:
    """An array column holding every month of the period, built from ordinals."""
    seq = F.sequence(F.lit(ordinal(period.start)), F.lit(ordinal(period.end)))
    return F.transform(seq, ym_from_ordinal)


def month_calendar(spark: SparkSession, period: Period) -> DataFrame:
    """One row per month of the period (column ``ym``)."""
    return (spark.range(ordinal(period.start), ordinal(period.end) + 1, 1, numPartitions=1)
            .select(ym_from_ordinal(F.col("id")).alias("ym")))


def quarter_calendar(spark: SparkSession, period: Period) -> DataFrame:
    """The month calendar with each month's year and quarter."""
    return month_calendar(spark, period).select(
        "ym", year_of(F.col("ym")).alias("year"), quarter_col(F.col("ym")).alias("quarter"))
