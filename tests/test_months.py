"""Periods, calendars and quarter bounds."""

import pytest

from marketgrid.functions.months import Period, month_calendar, previous_month, quarter_calendar


def test_period_validation():
    with pytest.raises(ValueError):
        Period(202013, 202101)
    with pytest.raises(ValueError):
        Period(202102, 202101)
    assert Period.of("201911", "202002").months() == [201911, 201912, 202001, 202002]


def test_quarters_and_bounds():
    p = Period(201911, 202005)
    assert [(q.start, q.end) for q in p.quarters()] == [(201911, 201912), (202001, 202003), (202004, 202005)]
    assert Period(202101, 202106).ends_quarter() and not Period(202101, 202105).ends_quarter()
    assert Period(202101, 202106).last_quarter() == Period(202104, 202106)
    assert Period(202101, 202101).shifted(-12) == Period(202001, 202001)
    assert previous_month("2021-01-15") == 202012


def test_calendars(spark):
    assert [r.ym for r in month_calendar(spark, Period(201911, 202002)).collect()] == [201911, 201912, 202001, 202002]
    rows = quarter_calendar(spark, Period(202011, 202101)).collect()
    assert [(r.ym, r.year, r.quarter) for r in rows] == [(202011, 2020, 4), (202012, 2020, 4), (202101, 2021, 1)]
