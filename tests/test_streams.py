"""Streaming jobs: results independent of batch split, file order and restarts."""

import os
import tempfile

import pytest

from marketgrid.catalog_sql import ADDRESS_RESOLUTION_STREAM, LICENCE_CHANGE_FEED_CURRENT_STATE, WAGE_MART_STREAM
from marketgrid.functions.months import Period
from marketgrid.operators.licences import LICENCE_KEY
from marketgrid.plans.marts import lookup_resolver
from marketgrid.sources.registers import Registers
from marketgrid.sources.store import Store
from marketgrid.streaming.addresses import run_address_stream
from marketgrid.streaming.licence_state import LicenceStateTable, run_licence_state_stream
from marketgrid.streaming.wage_mart import run_wage_mart_stream

from compare import diff


def _split(df, parts, order_column, folder):
    """Write the rows as ``parts`` files, assigned by a hash and written in a scrambled order."""
    from pyspark.sql import functions as F
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(order_column), F.lit(parts)))
    paths = []
    for i in [3, 0, 4, 1, 2][:parts] if parts == 5 else range(parts):
        path = os.path.join(folder, f"part{i}")
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, paths, landing, upto):
    """Copy the first ``upto`` split folders into the landing folder as plain files."""
    for i, path in enumerate(paths[:upto]):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                target = os.path.join(landing, f"batch{i}-{f}")
                if not os.path.exists(target):
                    with open(os.path.join(path, f), "rb") as src, open(target, "wb") as dst:
                        dst.write(src.read())


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="marketgrid-stream-")


def test_licence_state_after_split_stream_and_restart(spark, data_root, work):
    folder = os.path.join(data_root, "odd")
    paths = _split(Registers(spark, folder).licences, 5, "licence_no", os.path.join(work, "split"))
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    table = LicenceStateTable(spark, os.path.join(work, "state"))
    checkpoint = os.path.join(work, "checkpoint")
    _stage(spark, paths, landing, 2)
    run_licence_state_stream(spark, landing, table, checkpoint, max_files_per_trigger=1)
    _stage(spark, paths, landing, 5)
    result = run_licence_state_stream(spark, landing, table, checkpoint, max_files_per_trigger=1)
    assert diff(result, folder, LICENCE_CHANGE_FEED_CURRENT_STATE) == ""
    assert result.count() == result.distinct().count()
    assert result.select(*LICENCE_KEY).distinct().count() == Registers(spark, folder).licences.select(
        *LICENCE_KEY).distinct().count()


def test_wage_mart_stream_counts_late_rows_once(spark, data_root, work):
    folder = os.path.join(data_root, "sf0.001")
    paths = _split(Registers(spark, folder).workplaces, 5, "row_id", os.path.join(work, "split"))
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    store = Store(spark, os.path.join(work, "store"))
    checkpoint = os.path.join(work, "checkpoint")
    span = Period(201601, 202112)
    _stage(spark, paths, landing, 3)
    run_wage_mart_stream(spark, landing, store, checkpoint, span, max_files_per_trigger=2)
    _stage(spark, paths, landing, 5)
    run_wage_mart_stream(spark, landing, store, checkpoint, span, max_files_per_trigger=2)
    result = run_wage_mart_stream(spark, landing, store, checkpoint, span)
    assert diff(result, folder, WAGE_MART_STREAM, places=4) == ""


def test_address_stream_appends_each_address_once(spark, data_root, work):
    folder = os.path.join(data_root, "sf0.001")
    reg = Registers(spark, folder)
    paths = _split(reg.licences, 5, "road_addr", os.path.join(work, "split"))
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    store = Store(spark, os.path.join(work, "store"))
    store.init_cache(reg.address_cache)
    checkpoint = os.path.join(work, "checkpoint")
    _stage(spark, paths, landing, 5)
    result = run_address_stream(spark, landing, store, reg.categories, lookup_resolver(reg.lookup_hits),
                                checkpoint, max_files_per_trigger=1)
    assert diff(result, folder, ADDRESS_RESOLUTION_STREAM) == ""
