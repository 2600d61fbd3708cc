"""The register's history, counting by changes and spells, against plain versions. All rows are made up."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from marketgrid import schemas
from marketgrid.functions.months import ordinal
from marketgrid.operators.changes import month_changes, running_totals
from marketgrid.operators.history import places_in, version_spans
from marketgrid.operators.licences import expand_active_months, latest_versions
from marketgrid.operators.periods import trading_periods

VERSIONS = "licence_no string, authority_code string, service_id string, updated_at timestamp_ntz, registered_at timestamp_ntz, note int"
INTERVALS = "licence_no string, first_ym int, last_ym int, gap_start_ym int, gap_end_ym int, n int"


def day(number):
    return number and datetime.datetime(2020, 1, number)


def test_newest_versions_at_any_time_equal_those_loaded_by_then(spark):
    rng = random.Random(4)
    rows = [(f"L{rng.randrange(12)}", "A", "S", day(rng.choice([None, 1, 2, 3, 4])), day(rng.choice([None, 3, 5, 7, 9])), i)
            for i in range(90)]
    versions = spark.createDataFrame(rows + rows[:5], VERSIONS)
    times = [day(number) for number in (1, 3, 4, 6, 9, 30)]
    start, end = places_in(times)
    spans = version_spans(versions).withColumns({"start": start, "end": end})
    for place, time in enumerate(times):
        known = latest_versions(versions.where(F.col("registered_at").isNull() | (F.col("registered_at") < time)))
        found = spans.where((F.col("start") <= place) & (F.col("end") > place)).select(known.columns)
        assert found.exceptAll(known).count() == 0 == known.exceptAll(found).count()


def test_totals_by_changes_equal_expanded_months(spark):
    rng = random.Random(5)
    months = [201911, 201912, 202001, 202002, 202003, 202004, 202013]
    rows = [(rng.choice("ab"), *sorted(rng.choices(months, k=2)), *rng.choices([None, *months], k=2), rng.choice([1, 2]))
            for _ in range(300)]
    intervals = spark.createDataFrame(rows, INTERVALS)
    expanded = expand_active_months(intervals, ["licence_no", "n"]).groupBy("licence_no", "ym").agg(F.sum("n").alias("n"))
    changes = month_changes(intervals, ["licence_no"], "n")
    found = {(row.licence_no, row.at): row.change for row in running_totals(changes, ["licence_no"]).collect()}
    assert found == {(row.licence_no, ordinal(row.ym)): row.n for row in expanded.collect()} != {}


@pytest.mark.parametrize(("suspended", "expected"), [
    ([], [(202001, 202012)]),
    # Overlapping, touching and nested suspensions, one that repeats, and one without an end.
    ([("20200301", "20200501", None), ("20200401", "20200601", None)], [(202001, 202002), (202007, 202012)]),
    ([("20200301", "20200401", None), ("20200501", "20200601", None)], [(202001, 202002), (202007, 202012)]),
    ([("20200301", "20200901", None), ("20200501", "20200601", None)], [(202001, 202002), (202010, 202012)]),
    ([("20200301", "20200301", None)] * 3 + [("20200601", None, None)], [(202001, 202002), (202004, 202012)]),
    # A reopening date wins unless it is before the start; month 13 is no date.
    ([("20200301", "20200901", "20200401"), ("20201101", "20201201", "20201001")], [(202001, 202002), (202005, 202010)]),
    ([("20200301", "20201301", None), ("20201301", "20210201", None)], [(202001, 202012)]),
    ([("20191101", "20210201", None)], []),
])
def test_all_suspensions_are_left_out(spark, suspended, expected):
    interval = [("L", "A", "S", 202001, 202007), ("L", "A", "S", 202006, 202012), ("L", "A", "S", 202001, 202013)]
    intervals = spark.createDataFrame(interval, "licence_no string, authority_code string, service_id string, first_ym int, last_ym int")
    rows = [{"licence_no": "L", "authority_code": "A", "service_id": "S", "susp_start": start, "susp_end": end, "reopen": reopen}
            for start, end, reopen in suspended]
    versions = spark.createDataFrame([tuple(row.get(name) for name in schemas.LICENCE_VERSIONS.names) for row in rows], schemas.LICENCE_VERSIONS)
    found = sorted((row.start_ym, row.end_ym) for row in trading_periods(intervals, versions).collect())
    assert found == expected
