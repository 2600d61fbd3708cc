"""Whole runs: shortcuts equal the literal sequence of runs they replace."""

import os
import tempfile

from marketgrid import catalog
from marketgrid.functions.months import Period
from marketgrid.plans import indices, marts, pipeline
from marketgrid.sources.registers import Registers
from marketgrid.sources.store import Store, checkpointed


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def backfill_one_by_one(reg, store, period):
    """The backfill as monthly runs, one after another."""
    latest = checkpointed(marts.newest_food_versions(reg))
    for month in period.months():
        marts.build_all_marts(reg, store, Period(month, month), latest=latest)
    return marts.marts_long(store.read_mart("count", period), store.read_mart("resident", period),
                      store.read_mart("wage", period))


def test_backfill_equals_monthly_runs(spark, data_root):
    reg = Registers(spark, os.path.join(data_root, "odd"))
    period = Period(201911, 202002)
    one_job = marts.backfill_marts(reg, Store(spark, tempfile.mkdtemp()), period)
    sequential = backfill_one_by_one(reg, Store(spark, tempfile.mkdtemp()), period)
    assert _rows(one_job) == _rows(sequential)


def test_all_quarters_equal_quarterly_runs(spark, data_root):
    reg = Registers(spark, os.path.join(data_root, "sf0.001"))
    period = Period(201907, 201912)
    store = Store(spark, tempfile.mkdtemp())
    marts.build_count_mart(reg, store, period, separate_runs=True)
    together = pipeline.balance_all_quarters(reg, store, period)
    apart = []
    for quarter in period.quarters():
        own = Store(spark, tempfile.mkdtemp())
        counts = marts.build_count_mart(reg, own, quarter)
        apart += _rows(indices.balance_index(counts, reg.districts, reg.categories, reg.baselines, quarter))
    assert _rows(together) == sorted(apart, key=repr)


def test_resumed_run_equals_clean_run(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    resumed = catalog.resume_interrupted_run(spark, folder)
    clean = catalog.build_everything(spark, folder)
    assert _rows(resumed.where("mart IS NULL").select(clean.columns)) == _rows(clean)
    marts_built = catalog.build_all_marts(spark, folder)
    assert _rows(resumed.where("mart IS NOT NULL").select(marts_built.columns)) == _rows(marts_built)


def test_second_refresh_adds_nothing(spark, data_root):
    reg = Registers(spark, os.path.join(data_root, "sf0.001"))
    store = Store(spark, tempfile.mkdtemp())
    store.init_cache(reg.address_cache)
    trimmed = marts.licence_intervals(marts.newest_food_versions(reg), reg, catalog.PERIOD)
    marts.refresh_cache(store, trimmed, marts.lookup_resolver(reg.lookup_hits))
    first = store.read_cache().count()
    marts.refresh_cache(store, trimmed, marts.lookup_resolver(reg.lookup_hits))
    assert store.read_cache().count() == first
    assert store.read_cache().select("addr").distinct().count() <= first
