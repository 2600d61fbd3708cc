"""Mart jobs: establishment counts, residents and wages per month and district.

The count mart is the heavy one. Its plan, from the raw licence register:

1. newest versions per licence (one shuffle by licence key);
2. date months, food classification (broadcast of the checked category table),
   operating interval and gap within the period, trimmed addresses;
3. cache refresh: distinct run addresses not yet cached are resolved from the
   stored search responses and appended, failures as null;
4. identical (categories, addresses, interval) tuples are counted before the
   address joins, so a hot address or authority collapses to a few rows before
   any shuffle; districts are attached from the re-read cache, and the ends of
   intervals are added up per district and turned into monthly totals.

The prepared intervals are checkpointed because steps 3 and 4 both read them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrid.functions.months import Period, ym_from_ordinal
from marketgrid.operators import addresses, licences
from marketgrid.operators.changes import month_changes, running_totals
from marketgrid.operators.licences import CATEGORY, CODED, INTERVAL_COLUMNS, LICENCE_KEY
from marketgrid.operators.registers import district_residents, wage_mart
from marketgrid.sources.registers import Registers
from marketgrid.sources.store import Store, checkpointed

# Licence columns the interval and address logic reads.
INTERVAL_INPUTS = LICENCE_KEY + ["cat_mid", "cat_minor", "status", "road_addr", "lot_addr",
                                 "permit", "cancel", "closed", "susp_start", "susp_end", "reopen"]


def newest_food_versions(reg: Registers) -> DataFrame:
    """Newest versions of every licence (independent of any period), with the
    columns the interval logic reads, so that a checkpoint of them stays lean."""
    return licences.latest_versions(reg.licences).select(*INTERVAL_INPUTS)


def licence_intervals(latest: DataFrame, reg: Registers, period: Period, suspension: str = CODED,
                      keep: list[str] | None = None) -> DataFrame:
    """Food licences with operating interval, gap and trimmed addresses."""
    return addresses.trim_addresses(licences.prepare_intervals(latest, reg.categories, period, suspension, keep))


Resolver = Callable[[DataFrame], DataFrame]


def lookup_resolver(hits: DataFrame) -> Resolver:
    """Resolve ``addr`` rows from stored search responses."""
    return lambda new: addresses.resolve_by_lookup(new, hits)


def gazetteer_resolver(gazetteer: DataFrame) -> Resolver:
    """Resolve ``addr`` rows offline by the longest gazetteer prefix of the cleaned text."""
    return lambda new: addresses.resolve_by_gazetteer(checkpointed(addresses.clean_addresses(new)), gazetteer)


def register_resolver(reg: Registers) -> Resolver:
    """The way of resolving new addresses that was chosen for these registers."""
    return gazetteer_resolver(reg.gazetteer) if reg.use_gazetteer else lookup_resolver(reg.lookup_hits)


def new_cache_rows(trimmed: DataFrame, cache: DataFrame, resolve: Resolver) -> DataFrame:
    """One row per run address absent from the cache, with its resolved code or null."""
    return resolve(addresses.uncached_addresses(trimmed, cache))


def refresh_cache(store: Store, trimmed: DataFrame, resolve: Resolver) -> None:
    """Append the run's new addresses to the stored cache (a second run appends nothing).

    The new rows are checkpointed before the append so that the cache is not
    read and written by the same job.
    """
    rows = checkpointed(new_cache_rows(trimmed, store.read_cache(), resolve))
    store.append_cache(rows)


def run_counts(reg: Registers, store: Store, period: Period, latest: DataFrame | None = None) -> DataFrame:
    """Count-mart rows as separate monthly or quarterly runs over the period
    would store them, refreshing the cache with those runs' addresses."""
    latest = latest if latest is not None else newest_food_versions(reg)
    trimmed = checkpointed(run_intervals(latest, reg, period))
    refresh_cache(store, trimmed, register_resolver(reg))
    return establishment_counts(trimmed, store.read_cache())


def establishment_detail(trimmed: DataFrame, cache: DataFrame) -> DataFrame:
    """Every active licence-month with its district: categories, key, district, ym."""
    located = addresses.attach_district(trimmed, cache)
    return (licences.expand_active_months(located, keep=CATEGORY + LICENCE_KEY + ["district_code"])
            .select(*CATEGORY, *LICENCE_KEY, "district_code", "ym"))


def establishment_counts(trimmed: DataFrame, cache: DataFrame, count: str | None = None) -> DataFrame:
    """Active establishments per (ym, categories, district): the count mart rows.

    Equal to grouping :func:`establishment_detail`. But identical interval tuples are counted
    first, so that the address joins run over distinct tuples instead of licences, and only the
    ends of intervals are added up, so that long ones cost no more than short ones.

    A row counts as often as its column ``count`` says, once by default. Counts below zero
    make the result the change that the rows mean to a count mart.
    """
    rows = F.lit(1) if count is None else F.col(count)
    tuples = (trimmed.groupBy(*CATEGORY, "road_addr", "lot_addr", *INTERVAL_COLUMNS)
              .agg(F.sum(rows).alias("_n")).where("_n != 0"))
    located = addresses.attach_district(tuples, cache)
    keys = [*CATEGORY, "district_code"]
    totals = running_totals(month_changes(located, keys, "_n"), keys)
    return totals.select(ym_from_ordinal(F.col("at")).alias("ym"), *keys, F.col("change").alias("establishments"))


def run_intervals(latest: DataFrame, reg: Registers, period: Period, suspension: str = CODED) -> DataFrame:
    """Trimmed intervals equal to those of separate one-month (or one-quarter)
    runs over the period; see :func:`licences.monthly_run_intervals`."""
    return addresses.trim_addresses(licences.monthly_run_intervals(latest, reg.categories, period, suspension))


def period_counts(reg: Registers, store: Store, period: Period, suspension: str = CODED,
                  latest: DataFrame | None = None, separate_runs: bool = False) -> DataFrame:
    """Refresh the address cache with the period's addresses; return the period's count mart rows.

    With ``separate_runs`` the months hold what one-month or one-quarter runs
    would give (intervals clipped per run, not to the whole period).
    """
    store.init_cache(reg.address_cache)
    latest = latest if latest is not None else newest_food_versions(reg)
    intervals = (run_intervals(latest, reg, period, suspension) if separate_runs
                 else licence_intervals(latest, reg, period, suspension))
    trimmed = checkpointed(intervals)
    refresh_cache(store, trimmed, register_resolver(reg))
    return establishment_counts(trimmed, store.read_cache())


def build_count_mart(reg: Registers, store: Store, period: Period, suspension: str = CODED,
                     latest: DataFrame | None = None, separate_runs: bool = False) -> DataFrame:
    """Store the counts of :func:`period_counts`, the period's months replaced, and return the stored rows."""
    counts = period_counts(reg, store, period, suspension, latest, separate_runs)
    store.replace_mart_months("count", counts, period.months(), dict.fromkeys(period.months(), reg.loaded_until()))
    return store.read_mart("count", period)


def build_detail_mart(reg: Registers, store: Store, period: Period) -> DataFrame:
    """Store every active food licence and month with its district, the period's months replaced.

    Grouped by month, categories and district, the stored rows give the count mart.
    """
    store.init_cache(reg.address_cache)
    trimmed = checkpointed(licence_intervals(newest_food_versions(reg), reg, period))
    refresh_cache(store, trimmed, register_resolver(reg))
    store.replace_mart("detail", establishment_detail(trimmed, store.read_cache()), period)
    return store.read_mart("detail", period)


def build_resident_mart(reg: Registers, store: Store, period: Period) -> DataFrame:
    store.replace_mart("resident", district_residents(reg.residents, period), period)
    return store.read_mart("resident", period)


def build_wage_mart(reg: Registers, store: Store, period: Period) -> DataFrame:
    store.replace_mart("wage", wage_mart(reg.workplaces, period), period)
    return store.read_mart("wage", period)


def marts_long(counts: DataFrame, residents: DataFrame, wages: DataFrame) -> DataFrame:
    """The three marts as one table tagged by ``mart``."""
    null_s, null_d = F.lit(None).cast("string"), F.lit(None).cast("double")
    return (counts.select(F.lit("count").alias("mart"), "ym", "district_code", *CATEGORY,
                          F.col("establishments").alias("value"), null_d.alias("mean_salary"))
            .unionByName(residents.select(F.lit("resident").alias("mart"), "ym", "district_code",
                                          *[null_s.alias(c) for c in CATEGORY],
                                          F.col("residents").alias("value"), null_d.alias("mean_salary")))
            .unionByName(wages.select(F.lit("wage").alias("mart"), "ym", "district_code",
                                      *[null_s.alias(c) for c in CATEGORY],
                                      F.col("workers").alias("value"), "mean_salary")))


def build_all_marts(reg: Registers, store: Store, period: Period, latest: DataFrame | None = None,
                    skip: set[str] | None = None) -> DataFrame:
    """Build the count, resident and wage marts; return them in long form.

    ``skip`` names marts whose write for this period already completed (a
    resumed run); every completed write is recorded in the store's ledger.
    """
    skip = skip or set()
    for name, job in (("count", lambda: build_count_mart(reg, store, period, latest=latest)),
                      ("resident", lambda: build_resident_mart(reg, store, period)),
                      ("wage", lambda: build_wage_mart(reg, store, period))):
        step = f"mart.{name}"
        if step in skip:
            continue
        job()
        store.record(step)
    return marts_long(store.read_mart("count", period), store.read_mart("resident", period),
                      store.read_mart("wage", period))


def backfill_marts(reg: Registers, store: Store, period: Period, latest: DataFrame | None = None) -> DataFrame:
    """Backfill the marts of every month in the period with the result of
    monthly scheduled runs, each replacing only its month, in one job.

    One-month runs differ from a run over the whole range only in how the
    period clips licence intervals (see :func:`licences.monthly_run_intervals`).
    The cache needs no ordering: an address is resolved once, when first seen,
    and cached addresses are never resolved again, so a single refresh over the
    range leaves the same cache as the sequence of monthly refreshes.
    """
    build_count_mart(reg, store, period, latest=latest, separate_runs=True)
    store.replace_mart("resident", district_residents(reg.residents, period), period)
    store.replace_mart("wage", wage_mart(reg.workplaces, period), period)
    return marts_long(store.read_mart("count", period), store.read_mart("resident", period),
                      store.read_mart("wage", period))
