"""Rounding and safe arithmetic that hold under ANSI mode.

``to_hundredths`` mirrors a cast to decimal(10,2): half-up rounding, and null
instead of an error when the magnitude reaches 10^8.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

HUNDREDTHS = DecimalType(10, 2)


def to_hundredths(c: Column) -> Column:
    return c.try_cast(HUNDREDTHS)


def percent_of(raw: Column, baseline: Column) -> Column:
    """raw / baseline * 100 rounded half-up to two places; null when the baseline is 0."""
    return F.round(F.try_divide(raw.cast("double"), baseline) * F.lit(100.0), 2)
