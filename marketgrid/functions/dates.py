"""Licence date strings to yyyyMM months.

Licence dates are stored as text such as ``20210315`` or ``20210315.0``. A value
is usable when it is ASCII digits, optionally followed by a point and more
digits; the fraction is dropped, never rounded. The integer (leading zeros do
not count) must have exactly eight digits, and its first six are the month.
The month part is not range-checked here: month 13 survives and is rejected
later, when months are expanded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_COLUMNS = ("permit", "cancel", "closed", "susp_start", "susp_end", "reopen")

# A usable stored date: optional leading zeros, the integer, an optional fraction.
_EIGHT_DIGIT_DATE = r"^0*([1-9][0-9]{7})(\.[0-9]+)?\z"


def eight_digits(c: Column) -> Column:
    """The eight-digit integer of a usable date string; null for anything else."""
    return F.nullif(F.regexp_extract(c, _EIGHT_DIGIT_DATE, 1), F.lit(""))


def date_month(c: Column) -> Column:
    """yyyyMM of a stored date string, or null when it is not an eight-digit date."""
    return F.substring(eight_digits(c), 1, 6).cast("int")


def has_eight_digits(c: Column) -> Column:
    """True when the stored string is a usable eight-digit date (null input gives false)."""
    return F.coalesce(F.regexp_extract(c, _EIGHT_DIGIT_DATE, 1) != F.lit(""), F.lit(False))


def is_valid_date_text(c: Column) -> Column:
    """Whether a non-null stored value yields a month from 01 to 12."""
    month = F.substring(eight_digits(c), 5, 2).cast("int")
    return F.coalesce(month.between(1, 12), F.lit(False))
