"""Named runs of every job over a folder of registers.

Each function takes a SparkSession and the folder holding the register tables
and returns a lazy DataFrame. Runs that store tables (marts, scores, the address
cache) use a new store under the session's checkpoint folder, seeded with the
folder's address cache, so runs never share state.

Standard periods: ``PERIOD`` (2019-2020) for monthly jobs, ``HISTORY``
(2018-2020) where a year of earlier counts is needed, ``QUARTER`` (2020 Q4) for
the quarterly balance steps.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgrid import schemas
from marketgrid.functions.months import Period
from marketgrid.operators import addresses as addr_ops
from marketgrid.operators import approx, balance, licences, panel, periods, quality, registers, scaling, survival
from marketgrid.operators.licences import CATEGORY, DOCUMENTED, LICENCE_KEY
from marketgrid.plans import indices, lookup, marts, pipeline, upkeep
from marketgrid.session import run_folder
from marketgrid.streaming.addresses import run_address_stream
from marketgrid.streaming.licence_state import LicenceStateTable, run_licence_state_stream
from marketgrid.streaming.wage_mart import run_wage_mart_stream
from marketgrid.sources.jdbc import read_jdbc, write_jdbc
from marketgrid.sources.registers import Registers, stream_source
from marketgrid.sources.store import Store, checkpointed

PERIOD = Period(201901, 202012)
REGISTER_SPAN = Period(201601, 202112)
HISTORY = Period(201801, 202012)
QUARTER = Period(202010, 202012)
SCALED_INDEX = scaling.ACTIVITY


def _setup(spark: SparkSession, folder: str, name: str) -> tuple[Registers, Store]:
    reg = Registers(spark, folder)
    store = Store(spark, run_folder(spark, name))
    return reg, store


def _intervals(reg: Registers, period: Period = PERIOD, suspension: str = licences.CODED) -> DataFrame:
    return marts.licence_intervals(marts.newest_food_versions(reg), reg, period, suspension)


def _refreshed(reg: Registers, store: Store, period: Period = PERIOD,
               suspension: str = licences.CODED) -> tuple[DataFrame, DataFrame]:
    """Trimmed intervals of the period (checkpointed: both the refresh and the
    later joins read them) and the address cache after this run's refresh."""
    store.init_cache(reg.address_cache)
    trimmed = checkpointed(_intervals(reg, period, suspension))
    marts.refresh_cache(store, trimmed, marts.lookup_resolver(reg.lookup_hits))
    return trimmed, store.read_cache()


def _counts(reg: Registers, store: Store, period: Period = PERIOD, suspension: str = licences.CODED) -> DataFrame:
    trimmed, cache = _refreshed(reg, store, period, suspension)
    return marts.establishment_counts(trimmed, cache)


def _wages(reg: Registers, period: Period = PERIOD) -> DataFrame:
    return registers.wage_mart(reg.workplaces, period)


def _residents(reg: Registers, period: Period = PERIOD) -> DataFrame:
    return registers.district_residents(reg.residents, period)


# -- licences ---------------------------------------------------------------

def latest_licence_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Newest version rows of every licence, all columns, ties kept."""
    return licences.latest_versions(Registers(spark, folder).licences)


def normalize_licence_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Key and the six yyyyMM months of every register row."""
    return licences.normalize_dates(Registers(spark, folder).licences)


def classify_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Food-service licences among the newest versions, with their major category."""
    reg = Registers(spark, folder)
    return (licences.classify(licences.latest_versions(reg.licences), reg.categories)
            .select(*LICENCE_KEY, *CATEGORY, "status", "road_addr", "lot_addr"))


def licence_operating_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Operating interval and suspension gap per food licence, rules as coded."""
    reg = Registers(spark, folder)
    return licences.prepare_intervals(licences.latest_versions(reg.licences), reg.categories, PERIOD)


def licence_operating_intervals_documented(spark: SparkSession, folder: str) -> DataFrame:
    """Operating intervals under the documented suspension rule."""
    reg = Registers(spark, folder)
    return licences.prepare_intervals(licences.latest_versions(reg.licences), reg.categories, PERIOD, DOCUMENTED)


def expand_active_months(spark: SparkSession, folder: str) -> DataFrame:
    """One row per food licence interval and active month."""
    return licences.expand_active_months(licence_operating_intervals(spark, folder))


def licence_active_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Every food licence's unbroken trading periods of 2016-2021, all its suspensions left out."""
    reg = Registers(spark, folder)
    intervals = licences.prepare_intervals(licences.latest_versions(reg.licences), reg.categories, REGISTER_SPAN, DOCUMENTED)
    return periods.trading_periods(intervals, reg.licences)


def premises_vacancies(spark: SparkSession, folder: str) -> DataFrame:
    """How long premises stood empty after a food business in 2016-2021, and which still do."""
    trimmed, cache = _refreshed(*_setup(spark, folder, "premises_vacancies"), REGISTER_SPAN)
    return periods.vacancies(trimmed, cache, REGISTER_SPAN)


# -- addresses -----------------------------------------------------------------

def trim_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence intervals with both addresses trimmed into cache keys."""
    return _intervals(Registers(spark, folder))


def uncached_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct run addresses absent from the address cache."""
    reg = Registers(spark, folder)
    return addr_ops.uncached_addresses(_intervals(reg), reg.address_cache)


def clean_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Uncached addresses with their cleaned search text."""
    return addr_ops.clean_addresses(uncached_addresses(spark, folder))


def accept_lookup_results(spark: SparkSession, folder: str) -> DataFrame:
    """Usable stored search responses: each looked-up address's first-hit district or null."""
    return addr_ops.accept_lookup_results(Registers(spark, folder).lookup_hits)


def resolve_addresses_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    """Uncached addresses resolved by the longest gazetteer prefix."""
    reg = Registers(spark, folder)
    return addr_ops.resolve_by_gazetteer(clean_addresses(spark, folder), reg.gazetteer)


def refresh_address_cache(spark: SparkSession, folder: str) -> DataFrame:
    """The stored address cache after one refresh from stored search responses."""
    reg, store = _setup(spark, folder, "refresh_address_cache")
    _refreshed(reg, store)
    return store.read_cache()


def refresh_address_cache_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    """The stored address cache after one refresh resolved by the gazetteer."""
    reg, store = _setup(spark, folder, "refresh_address_cache_gazetteer")
    store.init_cache(reg.address_cache)
    marts.refresh_cache(store, _intervals(reg), marts.gazetteer_resolver(reg.gazetteer))
    return store.read_cache()


def live_address_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """What the search service said about each uncached address: its district, why it has none, or
    when to ask again."""
    return lookup.look_up_new_addresses(*_setup(spark, folder, "live_address_lookup"), PERIOD)


def attach_district(spark: SparkSession, folder: str) -> DataFrame:
    """Licence intervals with the district of their road (else lot) address."""
    reg, store = _setup(spark, folder, "attach_district")
    trimmed, cache = _refreshed(reg, store)
    return addr_ops.attach_district(trimmed, cache)


def licences_without_district(spark: SparkSession, folder: str) -> DataFrame:
    """Per issuing authority, food licence rows that no cached address resolves."""
    reg, store = _setup(spark, folder, "licences_without_district")
    trimmed, cache = _refreshed(reg, store)
    return addr_ops.unresolved_by_authority(trimmed, cache)


# -- count mart --------------------------------------------------------------

def establishment_month_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every active food licence and month with its district (the detail mart)."""
    reg, store = _setup(spark, folder, "establishment_month_detail")
    trimmed, cache = _refreshed(reg, store)
    return marts.establishment_detail(trimmed, cache)


def establishment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Active establishments per month, category triple and district."""
    reg, store = _setup(spark, folder, "establishment_counts")
    return _counts(reg, store)


def establishment_counts_documented(spark: SparkSession, folder: str) -> DataFrame:
    """Count mart rows under the documented suspension rule."""
    reg, store = _setup(spark, folder, "establishment_counts_documented")
    return _counts(reg, store, suspension=DOCUMENTED)


def licence_churn_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Entries and exits of active food licences per district and month of 2019-2020."""
    return panel.licence_churn(establishment_month_detail(spark, folder), PERIOD)


def licence_survival_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """How long food businesses opened in 2016-2021 last, per district."""
    trimmed, cache = _refreshed(*_setup(spark, folder, "licence_survival_by_district"), REGISTER_SPAN)
    return survival.survival_by_district(addr_ops.attach_district(trimmed, cache), REGISTER_SPAN)


def active_licences_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active licences per district and month."""
    return approx.active_licences_approx(establishment_month_detail(spark, folder))


# -- registers -------------------------------------------------------------------

def remap_district_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every pension row with its (successor) district code."""
    return registers.remap_district_codes(Registers(spark, folder).workplaces)


def district_residents(spark: SparkSession, folder: str) -> DataFrame:
    """District-level resident rows of the period."""
    return _residents(Registers(spark, folder))


def active_workplaces(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolled pension workplaces with a nonzero headcount in the period."""
    return registers.active_workplaces(Registers(spark, folder).workplaces, PERIOD)


def implied_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Implied mean salary of each active workplace."""
    return registers.implied_salary(active_workplaces(spark, folder))


def wage_and_workforce(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary and insured workers per month and district."""
    return _wages(Registers(spark, folder))


def potential_population(spark: SparkSession, folder: str) -> DataFrame:
    """District potential population of the period, zero-filled and de-duplicated."""
    return registers.potential_population(Registers(spark, folder).potential, PERIOD)


def merge_populations(spark: SparkSession, folder: str) -> DataFrame:
    """Workers, residents and potential population per district-month, summed."""
    reg = Registers(spark, folder)
    return panel.merge_populations(_wages(reg), _residents(reg),
                                   registers.potential_population(reg.potential, PERIOD))


# -- panels --------------------------------------------------------------------

def district_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Establishments per district-month over all categories."""
    reg, store = _setup(spark, folder, "district_totals")
    return panel.district_totals(_counts(reg, store))


def categories_present(spark: SparkSession, folder: str) -> DataFrame:
    """Category triples present per district-month (2018-2020)."""
    reg, store = _setup(spark, folder, "categories_present")
    return panel.categories_present(_counts(reg, store, HISTORY))


def year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Categories present against the same month a year earlier."""
    reg, store = _setup(spark, folder, "year_over_year")
    return panel.year_over_year(panel.categories_present(_counts(reg, store, HISTORY)), "categories", PERIOD)


def merge_activity_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Establishments, residents and workers per district-month."""
    reg, store = _setup(spark, folder, "merge_activity_inputs")
    return panel.merge_activity_inputs(panel.district_totals(_counts(reg, store)), _residents(reg), _wages(reg))


def deviation_from_mean(spark: SparkSession, folder: str) -> DataFrame:
    """People per establishment against the month's mean, on the district grid."""
    reg, store = _setup(spark, folder, "deviation_from_mean")
    inputs = panel.merge_activity_inputs(panel.district_totals(_counts(reg, store)), _residents(reg), _wages(reg))
    return panel.deviation_from_mean(inputs, reg.districts, PERIOD).select("ym", "district_code", "ratio",
                                                                           "deviation")


def densify_district_month(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary on the full district x month grid."""
    reg = Registers(spark, folder)
    return panel.densify_district_month(_wages(reg), reg.districts, PERIOD, {"mean_salary": 0.0})


def densify_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Establishment counts on the district x category x month grid."""
    reg, store = _setup(spark, folder, "densify_category_month")
    return panel.densify_category_month(_counts(reg, store), reg.districts, reg.categories, PERIOD)


def densify_category_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """The category grid of 2020 Q4 with year and quarter."""
    reg, store = _setup(spark, folder, "densify_category_quarter")
    grid = panel.densify_category_quarter(_counts(reg, store, QUARTER), reg.districts, reg.categories, QUARTER)
    return grid.select("ym", "year", "quarter", "province_code", "district_code", "province_name",
                       "district_name", *CATEGORY, "establishments")


def count_per_area(spark: SparkSession, folder: str) -> DataFrame:
    """Establishments per unit of truncated district area."""
    reg, store = _setup(spark, folder, "count_per_area")
    return panel.count_per_area(_counts(reg, store), reg.areas)


def sanitize_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The category grid with commas in minor category names replaced."""
    grid = densify_category_month(spark, folder)
    return indices.sanitize_labels(grid).select("ym", "district_code", *CATEGORY, "establishments")


# -- balance steps -------------------------------------------------------------

def _quarter_grid(spark: SparkSession, folder: str, name: str) -> DataFrame:
    reg, store = _setup(spark, folder, name)
    return panel.densify_category_quarter(_counts(reg, store, QUARTER), reg.districts, reg.categories,
                                          QUARTER, with_district_count=True)


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of its district-month, in basis points."""
    return balance.category_share(_quarter_grid(spark, folder, "category_share")).drop("n_districts")


def leave_one_out_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Share minus the mean share of the other districts."""
    return balance.leave_one_out_gap(balance.category_share(_quarter_grid(spark, folder, "leave_one_out_gap")))


def inverse_variation(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled mean over sample deviation of the gaps per district-month."""
    grid = _quarter_grid(spark, folder, "inverse_variation")
    return balance.inverse_variation(balance.leave_one_out_gap(balance.category_share(grid)))


def quarterly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """The raw balance index per district and month of the quarter."""
    return balance.balance_index(_quarter_grid(spark, folder, "quarterly_mean"))


# -- scaling -----------------------------------------------------------------------

def baseline_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Stored baseline rows of the activity index."""
    return scaling.baseline_lookup(Registers(spark, folder).baselines, SCALED_INDEX)


def scale_to_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """The activity deviation, raw and as a percent of its baseline."""
    reg = Registers(spark, folder)
    raw = deviation_from_mean(spark, folder).select("ym", "district_code",
                                                    F.round("deviation", 10).alias("raw"))
    return scaling.scale_to_baseline(raw, reg.baselines, SCALED_INDEX, "raw", "scaled")


# -- published indices ---------------------------------------------------------------

def publish_density_index(spark: SparkSession, folder: str) -> DataFrame:
    """Density index, stored in its result table and read back."""
    reg, store = _setup(spark, folder, "publish_density_index")
    rows = indices.density_index(_counts(reg, store), reg.districts, reg.categories, reg.areas,
                                 reg.baselines, PERIOD)
    return indices.publish(store, scaling.DENSITY, rows, reg.baselines, PERIOD)


def publish_catchment_index(spark: SparkSession, folder: str) -> DataFrame:
    """Catchment population index, stored and read back."""
    reg, store = _setup(spark, folder, "publish_catchment_index")
    rows = indices.catchment_index(_wages(reg), _residents(reg),
                                   registers.potential_population(reg.potential, PERIOD),
                                   reg.districts, reg.baselines, PERIOD)
    return indices.publish(store, scaling.CATCHMENT, rows, reg.baselines, PERIOD)


def publish_purchasing_power_index(spark: SparkSession, folder: str) -> DataFrame:
    """Purchasing power index, stored and read back."""
    reg, store = _setup(spark, folder, "publish_purchasing_power_index")
    rows = indices.purchasing_power_index(_wages(reg), reg.districts, reg.baselines, PERIOD)
    return indices.publish(store, scaling.PURCHASING_POWER, rows, reg.baselines, PERIOD)


def publish_activity_index(spark: SparkSession, folder: str) -> DataFrame:
    """Activity index, stored and read back."""
    reg, store = _setup(spark, folder, "publish_activity_index")
    rows = indices.activity_index(_counts(reg, store), _residents(reg), _wages(reg), reg.districts,
                                  reg.baselines, PERIOD)
    return indices.publish(store, scaling.ACTIVITY, rows, reg.baselines, PERIOD)


def publish_change_index(spark: SparkSession, folder: str) -> DataFrame:
    """Change index of categories present, stored and read back."""
    reg, store = _setup(spark, folder, "publish_change_index")
    rows = indices.change_index(_counts(reg, store, HISTORY), reg.districts, reg.baselines, PERIOD)
    return indices.publish(store, scaling.CHANGE, rows, reg.baselines, PERIOD)


def change_index_establishments(spark: SparkSession, folder: str) -> DataFrame:
    """Change index measured on total establishments."""
    reg, store = _setup(spark, folder, "change_index_establishments")
    scaling.require_baselines(reg.baselines, [scaling.CHANGE])
    return indices.change_index(_counts(reg, store, HISTORY), reg.districts, reg.baselines, PERIOD,
                                measure=indices.ESTABLISHMENTS)


def publish_balance_index(spark: SparkSession, folder: str) -> DataFrame:
    """Balance index of 2020 Q4, stored and read back."""
    reg, store = _setup(spark, folder, "publish_balance_index")
    rows = indices.balance_index(_counts(reg, store, QUARTER), reg.districts, reg.categories,
                                 reg.baselines, QUARTER)
    return indices.publish(store, scaling.BALANCE, rows, reg.baselines, QUARTER)


# -- jobs and runs -------------------------------------------------------------------

def build_count_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The count mart job for 2019-2020: stored rows."""
    reg, store = _setup(spark, folder, "build_count_mart")
    return marts.build_count_mart(reg, store, PERIOD)


def build_detail_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The detail mart job for 2019-2020: every active licence and month, as stored."""
    return marts.build_detail_mart(*_setup(spark, folder, "build_detail_mart"), PERIOD)


def build_resident_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The resident mart job for 2019-2020: stored rows."""
    reg, store = _setup(spark, folder, "build_resident_mart")
    return marts.build_resident_mart(reg, store, PERIOD)


def build_wage_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The wage mart job for 2019-2020: stored rows."""
    reg, store = _setup(spark, folder, "build_wage_mart")
    return marts.build_wage_mart(reg, store, PERIOD)


def build_all_marts(spark: SparkSession, folder: str) -> DataFrame:
    """All three marts for 2019-2020 in long form."""
    reg, store = _setup(spark, folder, "build_all_marts")
    return marts.build_all_marts(reg, store, PERIOD)


def build_all_indices(spark: SparkSession, folder: str) -> DataFrame:
    """All indices for 2019-2020 in long form: marts stored for 2019-2020, counts
    built for 2018-2020 for the change index and for 2020 Q4 for the balance index."""
    reg, store = _setup(spark, folder, "build_all_indices")
    latest = checkpointed(marts.newest_food_versions(reg))
    marts.build_all_marts(reg, store, PERIOD, latest=latest)
    return pipeline.build_all_indices(reg, store, PERIOD,
                                      change_counts=marts.period_counts(reg, store, HISTORY, latest=latest),
                                      balance_counts=marts.run_counts(reg, store, QUARTER, latest=latest))


def build_everything(spark: SparkSession, folder: str) -> DataFrame:
    """Marts then indices for 2019-2020, from empty storage."""
    reg, store = _setup(spark, folder, "build_everything")
    return pipeline.build_everything(reg, store, PERIOD)


class RunStopped(RuntimeError):
    """Raised by :class:`_StoppingStore` to cut a run short."""


class _StoppingStore(Store):
    """A store whose run stops in the middle of a write of scores, after some whole ones, as a crash would."""

    def __init__(self, store: Store, writes: int):
        super().__init__(store.spark, store.root)
        self.remaining = writes

    def replace_scores(self, table, df, period):
        if self.remaining <= 0:
            # All rows are there, but the table does not use them yet.
            self._table(self.score_path(table), schemas.SCORE_TABLES[table], "BASE_YM").add_rows(df)
            raise RunStopped(f"run stopped while writing {table}")
        self.remaining -= 1
        super().replace_scores(table, df, period)


def resume_interrupted_run(spark: SparkSession, folder: str) -> DataFrame:
    """All nine stored tables of a 2019-2020 end-to-end run that stopped in its sixth write and was resumed.

    The resumed run skips the writes its ledger records as complete and redoes
    the rest; the cache refresh of the stopped run is not repeated because its
    addresses are already cached.
    """
    reg, store = _setup(spark, folder, "resume_interrupted_run")
    try:
        pipeline.build_everything(reg, _StoppingStore(store, 2), PERIOD)
    except RunStopped:
        pass
    return pipeline.stored_tables(store, PERIOD, pipeline.build_everything(reg, store, PERIOD, resume=True))


def backfill_marts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Marts built month by month over 2018-2020."""
    reg, store = _setup(spark, folder, "backfill_marts_by_month")
    return marts.backfill_marts(reg, store, HISTORY)


def monthly_default_run(spark: SparkSession, folder: str) -> DataFrame:
    """The run of 2021-01-15 (month 202012) on marts backfilled for 2018-01 to 2020-11."""
    reg, store = _setup(spark, folder, "monthly_default_run")
    # Both runs start from the newest version of every licence.
    latest = checkpointed(marts.newest_food_versions(reg))
    marts.backfill_marts(reg, store, Period(201801, 202011), latest)
    return pipeline.monthly_default_run(reg, store, "2021-01-15", latest)


def balance_all_quarters(spark: SparkSession, folder: str) -> DataFrame:
    """Balance for each quarter of 2019-2020, each as a run for that quarter would give it."""
    reg, store = _setup(spark, folder, "balance_all_quarters")
    marts.build_count_mart(reg, store, PERIOD, separate_runs=True)
    return pipeline.balance_all_quarters(reg, store, PERIOD)


def _index_rows(reg: Registers, store: Store, baselines: DataFrame) -> dict[str, DataFrame]:
    """The rows of all six indices for 2019-2020, by result table.

    The newest versions are computed once and the cache refreshed once, for the
    widest interval set (2018-2020, which contains the 2019-2020 sets); the
    three count marts the indices need are then derived from them.
    """
    store.init_cache(reg.address_cache)
    latest = checkpointed(marts.newest_food_versions(reg))
    history_intervals = checkpointed(marts.licence_intervals(latest, reg, HISTORY))
    marts.refresh_cache(store, history_intervals, marts.lookup_resolver(reg.lookup_hits))
    cache = store.read_cache()
    counts = marts.establishment_counts(checkpointed(marts.licence_intervals(latest, reg, PERIOD)), cache)
    history = marts.establishment_counts(history_intervals, cache)
    quarterly = marts.establishment_counts(checkpointed(marts.run_intervals(latest, reg, PERIOD)), cache)
    wages, residents = _wages(reg), _residents(reg)
    return {
        scaling.DENSITY: indices.density_index(counts, reg.districts, reg.categories, reg.areas,
                                               baselines, PERIOD),
        scaling.CATCHMENT: indices.catchment_index(wages, residents,
                                                   registers.potential_population(reg.potential, PERIOD),
                                                   reg.districts, baselines, PERIOD),
        scaling.PURCHASING_POWER: indices.purchasing_power_index(wages, reg.districts, baselines, PERIOD),
        scaling.ACTIVITY: indices.activity_index(counts, residents, wages, reg.districts, baselines, PERIOD),
        scaling.CHANGE: indices.change_index(history, reg.districts, baselines, PERIOD),
        scaling.BALANCE: indices.balance_index(quarterly, reg.districts, reg.categories, baselines, PERIOD),
    }


def district_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """All six raw indices side by side per district and month of 2019-2020."""
    reg, store = _setup(spark, folder, "district_scorecard")
    scaling.require_baselines(reg.baselines, scaling.INDEX_TABLES)
    rows = _index_rows(reg, store, reg.baselines)
    return pipeline.district_scorecard(rows, rows[scaling.BALANCE], reg.districts, PERIOD)


# -- upkeep of stored tables -------------------------------------------------------

def calibrate_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """The baseline of each index, stored anew: its largest raw value in 2019-2020."""
    reg, store = _setup(spark, folder, "calibrate_baselines")
    # Raw values do not depend on the baseline that published rows are scaled by.
    unscaled = spark.createDataFrame([(table, 1.0) for table in scaling.INDEX_TABLES], schemas.INDEX_BASELINES)
    return upkeep.calibrate_baselines(store, _index_rows(reg, store, unscaled))


def revise_count_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of 2019-2020 that change when the licence versions loaded since 2021-07 arrive."""
    reg, store = _setup(spark, folder, "revise_count_mart")
    marts.build_count_mart(Registers(spark, folder, loaded_before="2021-07-01 00:00:00"), store, PERIOD)
    return upkeep.revise_count_mart(reg, store, PERIOD)


def count_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """District totals of 2019-2020 as known at the start of each month of 2020 and 2021."""
    reg, store = _setup(spark, folder, "count_vintages")
    times = [datetime.datetime(month // 100, month % 100, 1) for month in Period(202001, 202112).months()]
    return upkeep.count_vintages(reg, store, PERIOD, times)


def repair_failed_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """The count mart of 2019-2020 before and after the gazetteer resolves failed addresses."""
    reg, store = _setup(spark, folder, "repair_failed_addresses")
    marts.build_count_mart(reg, store, PERIOD)
    return upkeep.repair_failed_addresses(reg, store, PERIOD)


# -- quality ---------------------------------------------------------------------

def validate_licence_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Licence date values that yield no valid month, per row and column, as stored in quarantine."""
    reg, store = _setup(spark, folder, "validate_licence_dates")
    return store.replace_quarantine("licence_dates", quality.bad_licence_dates(reg.licences))


def validate_pension_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Pension rows that cannot feed the wage mart, with the first fault, as stored in quarantine."""
    reg, store = _setup(spark, folder, "validate_pension_rows")
    return store.replace_quarantine("pension_rows", quality.faulty_pension_rows(reg.workplaces, reg.districts))


def account_for_licences(spark: SparkSession, folder: str) -> DataFrame:
    """How many licences reach the count mart of 2019-2020, and where the others are lost."""
    reg, store = _setup(spark, folder, "account_for_licences")
    store.init_cache(reg.address_cache)
    latest = checkpointed(marts.newest_food_versions(reg))
    marts.refresh_cache(store, marts.licence_intervals(latest, reg, PERIOD), marts.register_resolver(reg))
    return quality.licence_outcomes(latest, reg.categories, store.read_cache(), PERIOD)


def check_reference_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the reference tables' expectations."""
    reg = Registers(spark, folder)
    return quality.reference_table_violations(reg.districts, reg.areas, reg.categories, reg.baselines)


# -- storage -----------------------------------------------------------------------

def read_mart_period(spark: SparkSession, folder: str) -> DataFrame:
    """The count mart stored for 2018-2020, read back for 2019-06 to 2020-03 only."""
    reg, store = _setup(spark, folder, "read_mart_period")
    marts.build_count_mart(reg, store, HISTORY)
    return store.read_mart("count", Period(201906, 202003))


def write_mart_replace(spark: SparkSession, folder: str) -> DataFrame:
    """A count mart written for 2019, then 2019-06 to 2020-06 replaced."""
    reg, store = _setup(spark, folder, "write_mart_replace")
    first, second = Period(201901, 201912), Period(201906, 202006)
    store.replace_mart("count", _counts(reg, store, first), first)
    store.replace_mart("count", _counts(reg, store, second), second)
    return store.read_mart("count")


def write_scores_append(spark: SparkSession, folder: str) -> DataFrame:
    """The activity index appended twice to an empty result table."""
    reg, store = _setup(spark, folder, "write_scores_append")
    scaling.require_baselines(reg.baselines, [scaling.ACTIVITY])
    rows = indices.activity_index(_counts(reg, store), _residents(reg), _wages(reg), reg.districts,
                                  reg.baselines, PERIOD)
    store.append_scores(scaling.ACTIVITY, rows)
    store.append_scores(scaling.ACTIVITY, rows)
    return store.read_scores(scaling.ACTIVITY)


# -- streams -----------------------------------------------------------------------

def licence_change_feed_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The licence register streamed into a stored current-state table."""
    root = run_folder(spark, "licence_change_feed_current_state")
    table = LicenceStateTable(spark, f"{root}/licence_state")
    return run_licence_state_stream(spark, stream_source(folder, "licence_versions"), table, f"{root}/_stream")


def wage_mart_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The pension register streamed into the stored wage mart (2016-2021)."""
    reg, store = _setup(spark, folder, "wage_mart_stream")
    return run_wage_mart_stream(spark, stream_source(folder, "pension_workplaces"), store, f"{store.root}/_stream",
                                REGISTER_SPAN)


def address_resolution_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The licence register streamed through address resolution into the stored cache."""
    reg, store = _setup(spark, folder, "address_resolution_stream")
    store.init_cache(reg.address_cache)
    return run_address_stream(spark, stream_source(folder, "licence_versions"), store, reg.categories,
                              marts.lookup_resolver(reg.lookup_hits), f"{store.root}/_stream")


# -- database access ---------------------------------------------------------------

# An embedded database living in this JVM only (no server, no port).
EMBEDDED_DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def scan_registers_jdbc(spark: SparkSession, folder: str) -> DataFrame:
    """The pension register loaded into an in-process database, read back in parallel row_id ranges."""
    url = f"jdbc:derby:memory:marketgrid_{uuid.uuid4().hex};create=true"
    write_jdbc(Registers(spark, folder).workplaces, url, "PENSION_WORKPLACES", EMBEDDED_DRIVER, mode="overwrite")
    return read_jdbc(spark, url, "PENSION_WORKPLACES", schemas.PENSION_WORKPLACES, EMBEDDED_DRIVER,
                     partition_column="row_id", num_partitions=8)
