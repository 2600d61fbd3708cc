"""Plan shape: built-in expressions only, dimensions broadcast, filters and columns pushed to scans."""

import os

import pytest

from marketgrid import catalog
from marketgrid.functions.months import Period
from marketgrid.operators import registers
from marketgrid.plans import marts
from marketgrid.sources.registers import Registers


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["establishment_month_detail", "publish_density_index", "deviation_from_mean",
                                  "quarterly_mean", "resolve_addresses_gazetteer", "active_licences_approx"])
def test_no_python_in_plans(spark, data_root, name):
    plan = _plan(getattr(catalog, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_categories_are_broadcast(spark, data_root):
    plan = _plan(catalog.classify_licences(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_period_filter_and_columns_reach_the_scan(spark, data_root):
    reg = Registers(spark, os.path.join(data_root, "sf0.001"))
    df = registers.wage_mart(reg.workplaces, Period(201901, 202012))
    plan = _plan(df)
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(ym,201901)" in pushed and "LessThanOrEqual(ym,202012)" in pushed
    assert "workplace_name" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_newest_versions_combine_map_side(spark, data_root):
    df = catalog.latest_licence_versions(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "partial_max" in plan and "Window" not in plan


def test_months_are_worked_out_once_per_newest_version(spark, data_root):
    reg = Registers(spark, os.path.join(data_root, "sf0.001"))
    latest = marts.newest_food_versions(reg)
    for intervals in (marts.run_intervals(latest, reg, Period(201801, 202012)),
                      marts.licence_intervals(latest, reg, Period(202012, 202012))):
        filters = [line for line in _plan(intervals).splitlines() if "Filter" in line]
        assert filters and not any("regexp_extract" in line for line in filters)
