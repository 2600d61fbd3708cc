"""End-to-end runs: all indices, marts then indices, the monthly default, and
the quarterly balance over a long range.

Every table write replaces whole months, so re-running a step gives the same
stored tables. A resumed run also skips the writes its ledger marks complete.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrid.functions.months import Period, previous_month
from marketgrid.operators.dimensions import district_month_grid
from marketgrid.operators.licences import CATEGORY
from marketgrid.operators.registers import potential_population
from marketgrid.operators.scaling import (ACTIVITY, BALANCE, CATCHMENT, CHANGE, DENSITY, INDEX_TABLES,
                                          PURCHASING_POWER, require_baselines)
from marketgrid.plans import indices
from marketgrid.plans.marts import build_all_marts, marts_long
from marketgrid.sources.registers import Registers
from marketgrid.sources.store import Store

MONTHLY_INDICES = [CATCHMENT, ACTIVITY, CHANGE, DENSITY, PURCHASING_POWER]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def monthly_index_rows(reg: Registers, store: Store, period: Period,
                       change_counts: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five monthly indices for the period, computed from the stored marts.

    The change index reads the stored count mart from twelve months before the
    period, unless ``change_counts`` supplies counts for it.
    """
    counts = store.read_mart("count", period)
    counts_with_history = (change_counts if change_counts is not None
                           else store.read_mart("count", Period(period.shifted(-12).start, period.end)))
    residents = store.read_mart("resident", period)
    wages = store.read_mart("wage", period)
    districts, baselines = reg.districts, reg.baselines
    return {
        CATCHMENT: indices.catchment_index(wages, residents, potential_population(reg.potential, period),
                                           districts, baselines, period),
        ACTIVITY: indices.activity_index(counts, residents, wages, districts, baselines, period),
        CHANGE: indices.change_index(counts_with_history, districts, baselines, period),
        DENSITY: indices.density_index(counts, districts, reg.categories, reg.areas, baselines, period),
        PURCHASING_POWER: indices.purchasing_power_index(wages, districts, baselines, period),
    }


def build_all_indices(reg: Registers, store: Store, period: Period, skip: set[str] | None = None,
                      change_counts: DataFrame | None = None,
                      balance_counts: DataFrame | None = None) -> DataFrame:
    """Publish the five monthly indices for the period, and the balance index
    for the last quarter when the period ends one; return all in long form.

    The balance index reads the stored count mart for that quarter unless
    ``balance_counts`` supplies counts for it. The run is refused before any
    write unless every index it publishes has exactly one baseline row.
    """
    skip = skip or set()
    tables = MONTHLY_INDICES + ([BALANCE] if period.ends_quarter() else [])
    require_baselines(reg.baselines, tables)
    rows = monthly_index_rows(reg, store, period, change_counts)
    written = []
    for table in MONTHLY_INDICES:
        step = f"score.{table}"
        if step not in skip:
            indices.publish(store, table, rows[table], reg.baselines, period)
            store.record(step)
        written.append(indices.scores_long(table, store.read_scores(table, period)))
    if period.ends_quarter():
        quarter = period.last_quarter()
        step = f"score.{BALANCE}"
        if step not in skip:
            counts = balance_counts if balance_counts is not None else store.read_mart("count", quarter)
            rows = indices.balance_index(counts, reg.districts, reg.categories, reg.baselines, quarter)
            indices.publish(store, BALANCE, rows, reg.baselines, quarter)
            store.record(step)
        written.append(indices.scores_long(BALANCE, store.read_scores(BALANCE, quarter)))
    return _union(written)


def build_everything(reg: Registers, store: Store, period: Period, resume: bool = False,
                     latest: DataFrame | None = None) -> DataFrame:
    """Build the marts for the period, then publish every index from the stored marts.

    With ``resume``, the latest run is continued if it covered this period and did not
    finish: writes it completed are skipped, the others redone whole. ``latest`` supplies
    the newest licence versions where they are already at hand.
    """
    require_baselines(reg.baselines, MONTHLY_INDICES + ([BALANCE] if period.ends_quarter() else []))
    store.begin_run(period, resume)
    done = store.completed()
    build_all_marts(reg, store, period, latest=latest, skip=done)
    published = build_all_indices(reg, store, period, skip=done)
    store.finish_run()
    return published


def stored_tables(store: Store, period: Period, published: DataFrame) -> DataFrame:
    """The three marts as stored and published index rows in one long table."""
    marts = marts_long(*(store.read_mart(name, period) for name in ("count", "resident", "wage")))
    return marts.unionByName(published, allowMissingColumns=True).select(
        "mart", "index_name", "ym", "district_code", *CATEGORY, "value", "mean_salary", "raw", "scaled")


def monthly_default_run(reg: Registers, store: Store, run_date: str, latest: DataFrame | None = None) -> DataFrame:
    """The scheduled default: marts and indices for the month before ``run_date`` (yyyy-MM-dd)."""
    month = previous_month(run_date)
    return build_everything(reg, store, Period(month, month), latest=latest)


def balance_all_quarters(reg: Registers, store: Store, period: Period) -> DataFrame:
    """The balance index of every quarter in the period, stored with the
    quarters' months replaced.

    Every balance step is grouped by month or by quarter, so all quarters are
    computed in one pass over the stored count mart; it should hold what
    separate quarterly runs stored (see ``build_count_mart(separate_runs=True)``).
    """
    require_baselines(reg.baselines, [BALANCE])
    rows = indices.balance_index(store.read_mart("count", period), reg.districts, reg.categories,
                                 reg.baselines, period)
    return indices.publish(store, BALANCE, rows, reg.baselines, period)


def district_scorecard(monthly: dict[str, DataFrame], balance: DataFrame, districts: DataFrame,
                       period: Period) -> DataFrame:
    """One wide row per district and month with all six raw indices.

    ``monthly`` maps each monthly result table to its published rows; density is
    summed over categories; balance comes from the quarterly index (null where
    absent). Several rows of one index for a district-month multiply.
    """
    def raw_of(table: str, name: str) -> DataFrame:
        raw = indices.RAW_SCALED[table][0]
        return monthly[table].select(F.col("BASE_YM").alias("ym"), F.col("SGGU_CODE").alias("district_code"),
                                     F.col(raw).cast("double").alias(name))

    density = (monthly[DENSITY].groupBy(F.col("BASE_YM").alias("ym"), F.col("SGGU_CODE").alias("district_code"))
               .agg(F.sum("RBIZ_TOID_DST_IDEX").alias("density")))
    bal = balance.select(F.col("BASE_YM").alias("ym"), F.col("SGGU_CODE").alias("district_code"),
                         F.col("RBIZ_TOID_BALN_IDEX").cast("double").alias("balance"))
    keys = ["ym", "district_code"]
    grid = district_month_grid(districts, period).select("ym", "district_code", "district_name")
    out = (grid.join(density, keys, "left")
           .join(raw_of(CATCHMENT, "catchment"), keys, "left")
           .join(raw_of(PURCHASING_POWER, "purchasing_power"), keys, "left")
           .join(raw_of(ACTIVITY, "activity"), keys, "left")
           .join(raw_of(CHANGE, "change"), keys, "left")
           .join(bal, keys, "left"))
    return out.select("ym", "district_code", "district_name", "density", "catchment", "purchasing_power",
                      "activity", "change", "balance")


__all__ = ["build_all_indices", "build_everything", "monthly_default_run", "balance_all_quarters",
           "district_scorecard", "INDEX_TABLES"]
