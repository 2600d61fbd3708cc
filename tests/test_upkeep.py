"""Upkeep of stored tables and the reports on lost licences, by hand-computed values."""

import os
import tempfile

from marketgrid import schemas
from marketgrid.functions.months import Period
from marketgrid.operators.survival import survival_by_district
from marketgrid.plans import marts, upkeep
from marketgrid.sources.registers import Registers
from marketgrid.sources.store import Store


def test_survival_of_four_businesses(spark):
    rows = [("A", 202002, 202002), ("A", 202002, 202004), ("A", 202003, 202006), ("A", 202001, 202003), ("A", 202002, 202013)]
    located = spark.createDataFrame(rows, "district_code string, first_ym int, last_ym int")
    found = [tuple(row) for row in survival_by_district(located, Period(202001, 202006)).orderBy("months").collect()]
    assert [row[1:4] for row in found] == [(0, 3, 1), (1, 2, 0), (2, 2, 1), (3, 1, 0)]
    assert [round(row[4], 6) for row in found] == [0.666667, 0.666667, 0.333333, 0.333333]


def test_only_failures_are_repaired(spark):
    cache = spark.createDataFrame([("North 1 (rear)", None), ("South 2", ""), ("North 3", "99"), ("Nowhere", "")],
                                  schemas.ADDRESS_CACHE)
    gazetteer = spark.createDataFrame([("North", "11"), ("South", "22"), ("South", "23")], schemas.GAZETTEER)
    repaired = upkeep.repaired_cache(cache, gazetteer)
    assert {row.addr: row.district_code for row in repaired.collect()} == {
        "North 1 (rear)": "11", "South 2": None, "North 3": "99", "Nowhere": None}


def test_quarantine_tables_are_replaced(spark):
    store = Store(spark, tempfile.mkdtemp())
    rows = spark.createDataFrame([(1, "members_zero"), (2, "no_district")], schemas.QUARANTINE["pension_rows"])
    store.replace_quarantine("pension_rows", rows)
    assert store.replace_quarantine("pension_rows", rows).count() == 2


def test_late_versions_are_brought_in_once(spark, data_root):
    folder, period = os.path.join(data_root, "sf0.001"), Period(202001, 202003)
    store = Store(spark, tempfile.mkdtemp())
    marts.build_count_mart(Registers(spark, folder, loaded_before="2021-07-01"), store, period)
    reg = Registers(spark, folder)
    assert upkeep.revise_count_mart(reg, store, period).count() > 0
    rebuilt = marts.build_count_mart(reg, Store(spark, tempfile.mkdtemp()), period)
    assert store.read_mart("count").exceptAll(rebuilt).count() == 0 == rebuilt.exceptAll(store.read_mart("count")).count()
    assert upkeep.revise_count_mart(reg, store, period).count() == 0


def test_marts_resolve_addresses_by_the_gazetteer(spark, data_root):
    reg = Registers(spark, os.path.join(data_root, "sf0.001"), use_gazetteer=True)
    store = Store(spark, tempfile.mkdtemp())
    assert marts.build_count_mart(reg, store, Period(202001, 202001)).count() > 0
    new = store.read_cache().join(reg.address_cache, "addr", "left_anti")
    expected = marts.gazetteer_resolver(reg.gazetteer)(new.select("addr"))
    assert new.exceptAll(expected).count() == 0
