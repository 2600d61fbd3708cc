"""Operating-interval and month-expansion rules on hand-made licences."""

import datetime

import pytest

from marketgrid import schemas
from marketgrid.functions.months import Period
from marketgrid.operators import licences

OPEN = "영업/정상"
OTHER = "폐업"
PERIOD = Period(202101, 202106)

# (case, permit, cancel, closed, susp_start, susp_end, reopen, status, coded months, documented months)
CASES = [
    ("decimal suffix", "20210315.0", None, None, None, None, None, OPEN, [3, 4, 5, 6], None),
    ("no permit", None, None, None, None, None, None, OPEN, [1, 2, 3, 4, 5, 6], None),
    ("seven digits", "2021031", None, None, None, None, None, OPEN, [1, 2, 3, 4, 5, 6], None),
    ("opens and closes", "20210310", None, "20210520", None, None, None, OTHER, [3, 4, 5], None),
    ("cancelled", "20200101", "20210215", None, None, None, None, OTHER, [1, 2], None),
    ("closure beats cancellation", "20200101", "20210215", "20210420", None, None, None, OTHER, [1, 2, 3, 4], None),
    ("unknown end", "20200101", None, None, None, None, None, OTHER, [], None),
    ("open-ended suspension", "20200101", None, "20210520", "20210301", None, None, OTHER, [1, 2, 3], None),
    ("suspension end only", "20200101", None, None, "20210201", "20210430", None, OPEN, [1, 3, 4, 5, 6], [1, 5, 6]),
    ("end and reopening", "20200101", None, None, "20210201", "20210331", "20210510", OPEN, [1, 4, 5, 6], [1, 6]),
    ("reopening only", "20200101", None, None, "20210201", None, "20210410", OPEN, [1, 2], [1, 5, 6]),
    ("reversed suspension", "20200101", None, None, "20210501", "20210228", None, OPEN, [1, 2, 3, 4, 5, 6], None),
    ("opens after the period", "20210801", None, None, None, None, None, OPEN, [], None),
    ("closed before the period", "20200101", None, "20201231", None, None, None, OTHER, [], None),
    ("closes after the period", "20200101", None, "20220101", None, None, None, OTHER, [1, 2, 3, 4, 5, 6], None),
    ("month 13 in a bound", "20200101", None, None, "20210201", "20211399", "20210401", OPEN, [], [1, 5, 6]),
    ("month 13 clipped away", "20201399", None, None, None, None, None, OPEN, [1, 2, 3, 4, 5, 6], None),
]


def _licences(spark):
    rows = []
    for i, (_, permit, cancel, closed, s_start, s_end, reopen, status, *_rest) in enumerate(CASES):
        rows.append((f"L{i}", "3000000", "07_24_04_P", datetime.datetime(2021, 1, 1), None,
                     "일반음식점", "한식", status, "made-up shop", f"road {i}", None,
                     permit, cancel, closed, s_start, s_end, reopen, 10.0))
    return spark.createDataFrame(rows, schemas.LICENCE_VERSIONS)


def _categories(spark):
    return spark.createDataFrame([("외식업", "일반음식점", "한식")], schemas.SERVICE_CATEGORIES)


@pytest.mark.parametrize("suspension", [licences.CODED, licences.DOCUMENTED])
def test_interval_cases(spark, suspension):
    latest = licences.latest_versions(_licences(spark))
    intervals = licences.prepare_intervals(latest, _categories(spark), PERIOD, suspension)
    months = licences.expand_active_months(intervals).collect()
    got = {}
    for r in months:
        got.setdefault(r.licence_no, []).append(r.ym % 100)
    for i, case in enumerate(CASES):
        expected = case[8] if suspension == licences.CODED or case[9] is None else case[9]
        assert sorted(got.get(f"L{i}", [])) == expected, case[0]


def test_reopening_uses_suspension_end_as_coded(spark):
    df = spark.createDataFrame(
        [("K", "1", "s", None, None, "m", None, OPEN, "n", None, None,
          "20200101", None, None, "20210201", "20210331", "20210510", None),
         ("K2", "1", "s", None, None, "m", None, OPEN, "n", None, None,
          "20200101", None, None, "20210201", None, "20210510", None)],
        schemas.LICENCE_VERSIONS)
    rows = {r.licence_no: r for r in licences.normalize_dates(df).collect()}
    assert rows["K"].reopen_ym == 202103
    assert rows["K2"].reopen_ym is None
    documented = {r.licence_no: r for r in licences.normalize_dates(df, licences.DOCUMENTED).collect()}
    assert documented["K"].reopen_ym == 202105


def test_date_strings(spark):
    values = ["20210315", "20210315.0", "20210315.5", "2021031", "2021-03-15", "", " ", "20211399",
              "020210315", "20210315.", None]
    df = spark.createDataFrame([("K", "1", "s", None, None, "m", None, OPEN, "n", None, None,
                                 v, None, None, None, None, None, None) for v in values],
                               schemas.LICENCE_VERSIONS)
    got = [r.permit_ym for r in licences.normalize_dates(df).collect()]
    assert got == [202103, 202103, 202103, None, None, None, None, 202113, 202103, None, None]


def test_latest_versions_keeps_ties_and_puts_null_times_last(spark):
    t1, t2 = datetime.datetime(2020, 1, 1), datetime.datetime(2021, 1, 1)
    base = ("1", "s", "m", None, OPEN, "n", None, None, None, None, None, None, None, None, None)

    def row(no, updated, registered, name):
        return (no, base[0], base[1], updated, registered, base[2], base[3], base[4], name, *base[6:])

    df = spark.createDataFrame([
        row("A", t1, t1, "old"), row("A", t2, t1, "tie one"), row("A", t2, t1, "tie two"),
        row("A", None, t2, "no update time"),
        row("B", None, None, "only null"), row("B", None, None, "only null"),
        row("C", t1, None, "null registration"), row("C", t1, t1, "registered"),
    ], schemas.LICENCE_VERSIONS)
    got = sorted((r.licence_no, r.biz_name) for r in licences.latest_versions(df).collect())
    assert got == [("A", "tie one"), ("A", "tie two"), ("B", "only null"), ("B", "only null"),
                   ("C", "registered")]


def test_monthly_run_intervals_equal_union_of_one_month_runs(spark):
    latest = licences.latest_versions(_licences(spark))
    cats = _categories(spark)
    wide = licences.expand_active_months(licences.monthly_run_intervals(latest, cats, PERIOD)).collect()
    one_by_one = []
    for m in PERIOD.months():
        one_by_one += licences.expand_active_months(
            licences.prepare_intervals(latest, cats, Period(m, m))).collect()
    assert sorted(map(tuple, wide)) == sorted(map(tuple, one_by_one))
