"""Stored marts and scores: month replacement, appends, pruned reads, the ledger."""

import tempfile

import pytest

from marketgrid import schemas
from marketgrid.functions.months import Period
from marketgrid.sources.store import Store
from marketgrid.sources.tables import StoredTable


@pytest.fixture()
def store(spark):
    return Store(spark, tempfile.mkdtemp(prefix="marketgrid-store-"))


def _counts(spark, rows):
    return spark.createDataFrame([(ym, "G", "M", "m", d, n) for ym, d, n in rows], schemas.COUNT_MART)


def test_replace_touches_only_the_period_and_empties_months_without_rows(spark, store):
    store.replace_mart("count", _counts(spark, [(201901, "A", 1), (201902, "A", 2), (201903, "B", 3)]),
                       Period(201901, 201903))
    store.replace_mart("count", _counts(spark, [(201902, "C", 9)]), Period(201902, 201903))
    got = sorted(tuple(r) for r in store.read_mart("count").collect())
    assert got == [(201901, "G", "M", "m", "A", 1), (201902, "G", "M", "m", "C", 9)]


def test_replace_is_idempotent(spark, store):
    rows = _counts(spark, [(201901, "A", 1), (201902, "A", 2)])
    store.replace_mart("count", rows, Period(201901, 201902))
    store.replace_mart("count", rows, Period(201901, 201902))
    assert store.read_mart("count").count() == 2


def test_rows_outside_the_period_are_refused(spark, store):
    with pytest.raises(ValueError):
        store.replace_mart("count", _counts(spark, [(201905, "A", 1)]), Period(201901, 201902))


def test_period_read_prunes_partitions(spark, store):
    store.replace_mart("count", _counts(spark, [(201901 + i, "A", i) for i in range(6)]), Period(201901, 201906))
    df = store.read_mart("count", Period(201902, 201903))
    assert sorted(r.ym for r in df.collect()) == [201902, 201903]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "201902" in plan


def test_append_keeps_both_copies(spark, store):
    rows = spark.createDataFrame([(201901, "11", "11110", "P", "D", 1.5, 0.75)], schemas.SCORE_TABLES["TB_TS_RBAI"])
    store.append_scores("TB_TS_RBAI", rows)
    store.append_scores("TB_TS_RBAI", rows)
    assert store.read_scores("TB_TS_RBAI").count() == 2


def test_cache_seeded_once(spark, store):
    seed = spark.createDataFrame([("addr one", "11110")], schemas.ADDRESS_CACHE)
    store.init_cache(seed)
    store.init_cache(seed)
    assert store.read_cache().count() == 1


def test_only_an_unfinished_run_of_the_period_is_resumed(store):
    year = Period(201901, 201912)
    store.begin_run(year)
    store.record("mart.count")
    store.begin_run(year, resume=True)
    assert store.completed() == {"mart.count"}
    store.begin_run(Period(201901, 201906), resume=True)
    assert store.completed() == set()
    store.begin_run(year)
    store.record("mart.count")
    store.finish_run()
    store.begin_run(year, resume=True)
    assert store.completed() == set()


def test_a_write_cut_short_changes_nothing(spark, store, monkeypatch):
    year = Period(201901, 201902)
    store.replace_mart("count", _counts(spark, [(201901, "A", 1), (201902, "A", 2)]), year)
    reader = store.read_mart("count")

    def stop(*_):
        raise RuntimeError("stopped before publishing")

    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "_publish", stop)
        with pytest.raises(RuntimeError):
            store.replace_mart("count", _counts(spark, [(201901, "B", 5)]), year)
    assert store.read_mart("count").count() == 2
    store.replace_mart("count", _counts(spark, [(201901, "B", 5)]), year)
    assert [r.district_code for r in store.read_mart("count").collect()] == ["B"]
    assert reader.count() == 2  # a reader keeps the version it began with
