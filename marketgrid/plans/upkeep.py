"""Keeping stored tables right after they were first built: late licence versions, addresses
that failed to resolve, and baselines. How counts were revised can be seen for any past time.

Stored folders never change, so a job may go on reading the version it replaces.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrid.functions.months import Period, ym_from_ordinal
from marketgrid.operators.addresses import attach_district, clean_addresses, resolve_by_gazetteer
from marketgrid.operators.changes import interval_changes, month_changes, running_totals
from marketgrid.operators.history import places_in, version_spans
from marketgrid.operators.licences import CATEGORY, INTERVAL_COLUMNS, LICENCE_KEY, latest_versions
from marketgrid.plans.indices import RAW_SCALED
from marketgrid.plans.marts import (INTERVAL_INPUTS, build_count_mart, establishment_counts, licence_intervals, refresh_cache,
                                    register_resolver)
from marketgrid.sources.registers import Registers
from marketgrid.sources.store import Store, checkpointed


def count_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Both count marts side by side: before and after, 0 where one has no such row."""
    count, none = F.col("establishments"), F.lit(0).cast("long")
    key = ["ym", *CATEGORY, "district_code"]
    return (old.select(*key, count.alias("before"), none.alias("after"))
            .union(new.select(*key, none, count))
            .groupBy(*key).agg(F.sum("before").alias("before"), F.sum("after").alias("after")))


def changes_since(reg: Registers, store: Store, period: Period, since: str) -> DataFrame:
    """What licence versions loaded after ``since`` mean to the period's counts.

    Only licences with such versions are looked at: what each contributed before is taken
    off, and what it contributes now is added.
    """
    loaded = F.col("registered_at")
    is_new = loaded > F.lit(since).cast("timestamp_ntz") if since else F.lit(True)
    touched = reg.licences.where(is_new).select(*LICENCE_KEY).distinct()
    versions = checkpointed(reg.licences.join(touched, LICENCE_KEY, "left_semi")
                            .select(*INTERVAL_INPUTS, "updated_at", "registered_at"))
    now = licence_intervals(latest_versions(versions), reg, period).withColumn("_count", F.lit(1))
    before = licence_intervals(latest_versions(versions.where(~F.coalesce(is_new, F.lit(False)))), reg, period)
    signed = checkpointed(now.unionByName(before.withColumn("_count", F.lit(-1))))
    refresh_cache(store, signed, register_resolver(reg))
    return establishment_counts(signed, store.read_cache(), "_count")


def revise_count_mart(reg: Registers, store: Store, period: Period) -> DataFrame:
    """Bring the stored count mart up to date with the register; return the counts that changed.

    ``period`` is the one the mart was built for. Each stored month notes the newest load time it
    knows of, and only licences with versions loaded since are counted anew. So a second run
    changes nothing, and only months with a changed count are written. Versions that arrive
    later with an older load time, or none, take a new build of the mart.
    """
    store.init_cache(reg.address_cache)
    until, known = reg.loaded_until(), store.mart_notes("count")
    found = []
    # Usually all months know the same versions; months built at other times are revised apart.
    for since in sorted({known.get(month, "") for month in period.months()} - {until}):
        months = [month for month in period.months() if known.get(month, "") == since]
        old = store.read_mart_months("count", months if since else [])
        changes = changes_since(reg, store, period, since).where(F.col("ym").isin(months))
        revised = checkpointed(count_changes(old, changes).withColumn("after", F.col("before") + F.col("after")))
        changed = [row.ym for row in revised.where("before != after").select("ym").distinct().collect()] if since else months
        rows = revised.where(F.col("ym").isin(changed) & (F.col("after") > 0)).withColumn("establishments", F.col("after"))
        store.replace_mart_months("count", rows, changed, dict.fromkeys(months, until))
        found.append(revised.where("before != after"))
    empty = count_changes(store.read_mart_months("count", []), store.read_mart_months("count", []))
    return reduce(DataFrame.union, found, empty)


def count_vintages(reg: Registers, store: Store, period: Period, times: list[datetime.datetime]) -> DataFrame:
    """District totals of the period as known at each of ``times``, for the months before it.

    Every version is counted once, with the span in which it was the newest, however many
    times there are. Columns: vintage, ym, district_code, establishments.
    """
    store.init_cache(reg.address_cache)
    start, end = places_in(times)
    span = ["known_at", "gone_at"]
    versions = (version_spans(reg.licences).withColumns({"known_at": start, "gone_at": end})
                .where("known_at < gone_at").select(*INTERVAL_INPUTS, *span))
    trimmed = checkpointed(licence_intervals(versions, reg, period, keep=span))
    refresh_cache(store, trimmed, register_resolver(reg))
    tuples = trimmed.groupBy("road_addr", "lot_addr", *INTERVAL_COLUMNS, *span).agg(F.count("*").alias("_n"))
    located = attach_district(tuples, store.read_cache())
    months = month_changes(located, ["district_code", *span], "_n")
    # Totals at every time first, for each month in which something changes; then month by month.
    by_time = months.select("district_code", F.col("at").alias("month"),
                            F.inline(interval_changes(F.col("known_at"), F.col("gone_at"), F.col("change"))))
    known = running_totals(by_time, ["district_code", "month"])
    totals = running_totals(known.withColumnsRenamed({"at": "place", "month": "at"}), ["district_code", "place"])
    vintages = F.array(*[F.lit(time.date()) for time in times])
    return totals.select(vintages[F.col("place")].alias("vintage"), ym_from_ordinal(F.col("at")).alias("ym"), "district_code",
                         F.col("change").alias("establishments")).where(
        F.col("ym") < F.year("vintage") * 100 + F.month("vintage"))


def repaired_cache(cache: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The address cache with its failures (null or empty codes) resolved by the gazetteer."""
    failed = F.coalesce("district_code", F.lit("")) == ""
    failures = cache.where(failed).select("addr")
    resolved = resolve_by_gazetteer(checkpointed(clean_addresses(failures.distinct())), gazetteer)
    return cache.where(~failed).unionByName(failures.join(resolved, "addr", "left"))


def repair_failed_addresses(reg: Registers, store: Store, period: Period) -> DataFrame:
    """Give failed addresses a second chance, then rebuild the stored count mart; return all
    its counts before and after."""
    before = store.read_mart("count", period)
    store.replace_cache(repaired_cache(store.read_cache(), reg.gazetteer))
    return count_changes(before, build_count_mart(reg, store, period))


def calibrate_baselines(store: Store, rows: dict[str, DataFrame]) -> DataFrame:
    """Store each index's largest raw value as its baseline, null for an index without any.

    ``rows`` maps each result table to its published rows.
    """
    largest = [published.agg(F.max(F.col(RAW_SCALED[table][0]).cast("double")).alias("baseline"))
               .select(F.lit(table).alias("index_name"), "baseline") for table, published in rows.items()]
    return store.replace_baselines(reduce(DataFrame.union, largest))
