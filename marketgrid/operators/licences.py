"""Licence register operators: newest versions, months, food classification,
operating intervals and their expansion into active months.

A licence is the key (licence_no, authority_code, service_id). The register
holds every collected version of it; the newest version (all tied rows) decides
the licence's category, address and dates for every month of a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrid.functions.dates import date_month, has_eight_digits
from marketgrid.functions.months import Period, month_part_valid, ym_from_ordinal, ym_ordinal

LICENCE_KEY = ["licence_no", "authority_code", "service_id"]
CATEGORY = ["cat_major", "cat_mid", "cat_minor"]

# Status text of a business that is trading normally.
OPERATING_STATUS = "영업/정상"
# Minor category given to licences that carry none.
UNCLASSIFIED = "미분류"

MONTH_COLUMNS = ["permit_ym", "cancel_ym", "closed_ym", "susp_start_ym", "susp_end_ym", "reopen_ym"]
INTERVAL_COLUMNS = ["first_ym", "last_ym", "gap_start_ym", "gap_end_ym"]

CODED = "coded"
DOCUMENTED = "documented"


def latest_versions(licences: DataFrame) -> DataFrame:
    """Keep every row of rank 1 per licence key, newest update time then newest
    registration time first, nulls after any value. Tied rows all survive,
    identical copies included.

    The newest (update, registration) pair per key is a max over a struct
    (nulls order lowest), aggregated map-side, so even a key holding a large
    share of all rows sends only one row per task through the shuffle. Rows
    are then joined back to it; a key that dominates the join is split across
    tasks by adaptive execution's skew handling instead of sorting in one task.
    """
    newest = (licences.groupBy(*LICENCE_KEY)
              .agg(F.max(F.struct(F.col("updated_at"), F.col("registered_at"))).alias("_newest"))
              .select(*[F.col(k).alias(f"_k_{k}") for k in LICENCE_KEY], "_newest"))
    condition = [licences[k] == newest[f"_k_{k}"] for k in LICENCE_KEY] + [
        licences["updated_at"].eqNullSafe(newest["_newest.updated_at"]),
        licences["registered_at"].eqNullSafe(newest["_newest.registered_at"]),
    ]
    return licences.join(newest, condition, "inner").select(*licences.columns)


def with_months(licences: DataFrame, suspension: str = CODED) -> DataFrame:
    """Add the six yyyyMM month columns of the stored date strings.

    As coded, the reopening month is not the reopening date's own month: it is
    the suspension end's month whenever the reopening date is a usable
    eight-digit date. ``suspension='documented'`` uses the reopening date itself.
    """
    _check_suspension(suspension)
    reopen = (F.when(has_eight_digits(F.col("reopen")), date_month(F.col("susp_end")))
              if suspension == CODED else date_month(F.col("reopen")))
    months = F.struct(
        date_month(F.col("permit")).alias("permit_ym"),
        date_month(F.col("cancel")).alias("cancel_ym"),
        date_month(F.col("closed")).alias("closed_ym"),
        date_month(F.col("susp_start")).alias("susp_start_ym"),
        date_month(F.col("susp_end")).alias("susp_end_ym"),
        reopen.alias("reopen_ym"),
    )
    # A generator gives each row its months once. As plain columns they would be worked out again
    # for every mention in a filter, and on all stored versions instead of the newest.
    return licences.select("*", F.inline(F.array(months)))


def normalize_dates(licences: DataFrame, suspension: str = CODED) -> DataFrame:
    """The licence key and its six months, one row per input row."""
    return with_months(licences, suspension).select(*LICENCE_KEY, *MONTH_COLUMNS)


def classify(licences: DataFrame, categories: DataFrame) -> DataFrame:
    """Keep food-service licences and attach their major category.

    A missing minor category counts as unclassified. Matching is exact on
    (middle, minor); a category row listed twice doubles its licences.
    """
    filled = licences.withColumn("cat_minor", F.coalesce(F.col("cat_minor"), F.lit(UNCLASSIFIED)))
    cats = categories.select(*CATEGORY)
    return filled.join(cats, ["cat_mid", "cat_minor"], "inner")


def operating_intervals(licences: DataFrame, period: Period, suspension: str = CODED) -> DataFrame:
    """The rows of :func:`interval_bounds` that operate within the period: those with a last
    month that is not before the first."""
    return interval_bounds(licences, period, suspension).where(F.col("first_ym") <= F.col("last_ym"))


def interval_bounds(licences: DataFrame, period: Period, suspension: str = CODED) -> DataFrame:
    """Each licence's first and last operating month within the period, and at
    most one suspension gap, from the month columns of :func:`with_months`.

    first: the permit month when it is after the period start, else the start.
    last: the first that applies of: the suspension start (when neither a
    suspension end nor a reopening month is known), the closure, the
    cancellation, the period end for a business trading normally; it is null where
    none applies, and never after the period end.

    The gap starts at the suspension start when that is not after the
    suspension end or the reopening month. It ends at the reopening month when
    that is not before the start; otherwise, as coded, at the suspension start
    itself, or under the documented rule at the suspension end.
    """
    _check_suspension(suspension)
    s, e = F.lit(period.start), F.lit(period.end)
    permit, cancel, closed = F.col("permit_ym"), F.col("cancel_ym"), F.col("closed_ym")
    susp_start, susp_end, reopen = F.col("susp_start_ym"), F.col("susp_end_ym"), F.col("reopen_ym")

    first = F.greatest(permit, s)
    last = (F.when(susp_start.isNotNull() & susp_end.isNull() & reopen.isNull(), susp_start)
            .when(closed.isNotNull(), closed)
            .when(cancel.isNotNull(), cancel)
            .when(F.col("status") == F.lit(OPERATING_STATUS), e))
    fallback = (susp_start if suspension == CODED
                else F.when(susp_end.isNotNull() & (susp_end >= susp_start), susp_end))
    gap_start = F.when(susp_start.isNotNull()
                       & ((susp_end.isNotNull() & (susp_start <= susp_end))
                          | (reopen.isNotNull() & (susp_start <= reopen))), susp_start)
    return (licences
            .withColumn("first_ym", first)
            .withColumn("last_ym", F.when(last.isNotNull(), F.least(last, e)))
            .withColumn("gap_start_ym", gap_start)
            .withColumn("gap_end_ym", F.when(
                F.col("gap_start_ym").isNotNull(),
                F.when(reopen.isNotNull() & (reopen >= susp_start), reopen).otherwise(fallback))))


def prepare_intervals(latest: DataFrame, categories: DataFrame, period: Period,
                      suspension: str = CODED, keep: list[str] | None = None) -> DataFrame:
    """Newest versions -> food licences with their operating interval and gap.

    Columns: licence key, three categories, road and lot address, first_ym,
    last_ym, gap_start_ym, gap_end_ym, and those of the input named in ``keep``.
    """
    _check_suspension(suspension)
    classified = with_months(classify(latest, categories), suspension)
    return (operating_intervals(classified, period, suspension)
            .select(*LICENCE_KEY, *CATEGORY, "road_addr", "lot_addr", *INTERVAL_COLUMNS, *(keep or [])))


def monthly_run_intervals(latest: DataFrame, categories: DataFrame, period: Period,
                          suspension: str = CODED) -> DataFrame:
    """Intervals equal to the union of one-month runs over every month of the period.

    A run for the single month m keeps a licence in m when its permit month is
    not after m and its last month is not before m; the period bounds are then
    m itself and always valid. Over a range, this is every valid month from the
    first valid month at or after max(permit, start) to the last valid month at
    or before min(last, end). Computing those two bounds once lets a backfill of
    many months run as one job instead of one job per month. Gap rules are those
    of :func:`operating_intervals`.
    """
    _check_suspension(suspension)
    classified = with_months(classify(latest, categories), suspension)
    wide = operating_intervals(classified, Period(_MIN_MONTH, _MAX_MONTH), suspension)
    lo = _valid_at_or_after(F.greatest(F.col("permit_ym"), F.lit(period.start)))
    hi = _valid_at_or_before(F.least(F.col("_last_raw"), F.lit(period.end)))
    return (wide.withColumn("_last_raw", F.col("last_ym"))
            .withColumn("first_ym", lo)
            .withColumn("last_ym", hi)
            .where(F.col("first_ym") <= F.col("last_ym"))
            .select(*LICENCE_KEY, *CATEGORY, "road_addr", "lot_addr", *INTERVAL_COLUMNS))


# Bounds wide enough that no stored month is clipped by them.
_MIN_MONTH, _MAX_MONTH = 100001, 999912


def _valid_at_or_after(c: Column) -> Column:
    month = c % 100
    return (F.when(month == 0, c + 1)
            .when(month > 12, (F.floor(c / 100) + 1) * 100 + 1)
            .otherwise(c)).cast("int")


def _valid_at_or_before(c: Column) -> Column:
    month = c % 100
    return (F.when(month == 0, (F.floor(c / 100) - 1) * 100 + 12)
            .when(month > 12, F.floor(c / 100) * 100 + 12)
            .otherwise(c)).cast("int")


def interval_is_expandable(first: Column, last: Column, gap_start: Column, gap_end: Column) -> Column:
    """Bounds with a month part outside 1..12 yield no months at all."""
    gap_ok = (gap_start.isNull() | gap_end.isNull()
              | (month_part_valid(gap_start) & month_part_valid(gap_end)))
    return F.coalesce(month_part_valid(first) & month_part_valid(last) & gap_ok, F.lit(False))


def active_month(ym: Column, gap_start: Column, gap_end: Column) -> Column:
    """False for months inside a gap whose both bounds are known."""
    return ~F.coalesce(gap_start.isNotNull() & gap_end.isNotNull() & ym.between(gap_start, gap_end),
                       F.lit(False))


def has_active_month(first: Column, last: Column, gap_start: Column, gap_end: Column) -> Column:
    """Whether :func:`expand_active_months` gives the interval any month."""
    months = F.sequence(ym_ordinal(first), ym_ordinal(last))
    return F.when(interval_is_expandable(first, last, gap_start, gap_end),
                  F.exists(months, lambda o: active_month(ym_from_ordinal(o), gap_start, gap_end))).otherwise(False)


def expand_active_months(intervals: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per interval row and active month ``ym``; suspended months left out.

    ``keep`` lists the columns carried to the output (default: licence key and
    categories). Repeated input rows give repeated output rows.
    """
    keep = keep if keep is not None else LICENCE_KEY + CATEGORY
    first, last = F.col("first_ym"), F.col("last_ym")
    gs, ge = F.col("gap_start_ym"), F.col("gap_end_ym")
    return (intervals
            .where(interval_is_expandable(first, last, gs, ge))
            .select(*keep, gs.alias("_gs"), ge.alias("_ge"),
                    F.explode(F.sequence(ym_ordinal(first), ym_ordinal(last))).alias("_o"))
            .withColumn("ym", ym_from_ordinal(F.col("_o")))
            .where(active_month(F.col("ym"), F.col("_gs"), F.col("_ge")))
            .select(*keep, "ym"))


def _check_suspension(suspension: str) -> None:
    if suspension not in (CODED, DOCUMENTED):
        raise ValueError(f"suspension must be {CODED!r} or {DOCUMENTED!r}, not {suspension!r}")
