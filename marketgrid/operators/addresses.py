"""Address resolution: licence addresses to district codes through a growing cache.

Each run trims both licence addresses into cache keys, resolves only the
addresses the cache does not hold yet, appends them (failures included, as
null) and then attaches districts by two lookups into the cache, the road-name
address winning over the land-lot address.

Resolution has two offline sources: stored responses of the address search
service (``lookup_hits``) and a gazetteer of address prefixes. Both are joins
over distinct addresses; no per-row network call is made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Alerts of the search service: "no result" and "too many results".
NO_RESULT_ALERT = "검색결과가 없습니다."
TOO_MANY_ALERT = "검색결과가 많습니다."


def trim_addresses(df: DataFrame) -> DataFrame:
    """Strip leading and trailing U+0020 spaces from both addresses (other white
    space, such as U+3000, stays); nulls stay null."""
    return (df.withColumn("road_addr", F.trim(F.col("road_addr")))
            .withColumn("lot_addr", F.trim(F.col("lot_addr"))))


def run_addresses(trimmed: DataFrame) -> DataFrame:
    """Distinct non-null addresses of a run, road and lot together (column ``addr``).

    Duplicates are removed with a partial aggregate before the shuffle, so an
    address shared by a third of all licences costs one row per task.
    """
    return (trimmed.select(F.explode(F.array(F.col("road_addr"), F.col("lot_addr"))).alias("addr"))
            .where(F.col("addr").isNotNull())
            .distinct())


def uncached_addresses(trimmed: DataFrame, cache: DataFrame) -> DataFrame:
    """Run addresses that equal no cached address, whatever the cached code."""
    return run_addresses(trimmed).join(cache.select("addr"), "addr", "left_anti")


def clean_address(c: Column) -> Column:
    """The search text of an address.

    Delete every '(' and what follows up to the next ')'; then every single
    digit followed by the floor sign '층' (so '12층' leaves '1'); then strip
    characters at or below U+0020 from both ends. U+3000 is kept.
    """
    no_notes = F.regexp_replace(c, r"\([^)]*\)", "")
    no_floor = F.regexp_replace(no_notes, r"[0-9]층", "")
    return F.regexp_replace(no_floor, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def clean_addresses(addresses: DataFrame) -> DataFrame:
    """``addr`` -> (addr, clean)."""
    return addresses.select("addr", clean_address(F.col("addr")).alias("clean"))


def accept_lookup_results(hits: DataFrame) -> DataFrame:
    """Per looked-up address, the district of its first hit, or null when the
    stored response is unusable.

    A response is unusable when it has no page total (or 0), no hit, or carries
    the "no result" or "too many results" alert. The first hit is the smallest
    position, ties broken by the smallest code; an empty code becomes null.
    One aggregation with map-side combine: (addr, district_code).
    """
    is_hit = F.col("position").isNotNull()
    bad_alert = F.col("alert").isin(NO_RESULT_ALERT, TOO_MANY_ALERT)
    first_hit = F.when(is_hit, F.struct(F.col("position"), F.col("district_code").isNull(),
                                         F.col("district_code")))
    agg = hits.groupBy("addr").agg(
        F.count(F.when(is_hit, 1)).alias("_hits"),
        F.max("page_total").alias("_pages"),
        F.max(F.coalesce(bad_alert, F.lit(False)).cast("int")).alias("_bad"),
        F.min_by(F.col("district_code"), first_hit).alias("_code"),
    )
    accepted = (F.coalesce(F.col("_pages"), F.lit(0)) != 0) & (F.col("_hits") > 0) & (F.col("_bad") == 0)
    return agg.select("addr", F.when(accepted, F.nullif(F.col("_code"), F.lit(""))).alias("district_code"))


def resolve_by_lookup(addresses: DataFrame, hits: DataFrame) -> DataFrame:
    """``addr`` -> (addr, district_code) from stored search responses; null when the
    address was never looked up or its response was rejected.

    The stored responses grow with every run, so only those of the requested
    addresses are aggregated (a semi-join ahead of the aggregation).
    """
    wanted = addresses.select("addr")
    relevant = hits.join(wanted, "addr", "left_semi")
    return wanted.join(accept_lookup_results(relevant), "addr", "left")


def resolve_by_gazetteer(cleaned: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """(addr, clean) -> (addr, district_code) by the longest gazetteer prefix.

    The clean text is split on runs of white space; a gazetteer prefix matches
    when its tokens equal the address's first k tokens. Among the matches with
    the largest k, exactly one distinct code is the answer; several codes, or no
    match, give null. Each address is joined only to its own candidate prefixes
    (one per token count the gazetteer uses), never to the whole gazetteer.
    """
    gaz = (gazetteer
           .select(F.filter(F.split(F.col("prefix"), r"\p{IsWhite_Space}+"), lambda t: t != "").alias("_t"),
                   "district_code")
           .select(F.size("_t").alias("_k"), F.array_join("_t", " ").alias("_prefix"), "district_code")
           .where(F.col("_k") > 0)
           .distinct())
    max_k = gaz.agg(F.max("_k")).first()[0] or 0
    tokens = F.filter(F.split(F.col("clean"), r"\p{IsWhite_Space}+"), lambda t: t != "")
    candidates = (cleaned.select("addr", tokens.alias("_t"))
                  .select("addr", "_t", F.explode(F.sequence(F.lit(1), F.least(F.size("_t"), F.lit(max_k))))
                          .alias("_k"))
                  .where(F.size("_t") > 0)
                  .select("addr", "_k", F.array_join(F.slice("_t", 1, F.col("_k")), " ").alias("_prefix")))
    matches = candidates.join(gaz, ["_k", "_prefix"], "inner")
    best = (matches.groupBy("addr", "_k")
            .agg(F.min("district_code").alias("_lo"), F.max("district_code").alias("_hi"))
            .groupBy("addr")
            .agg(F.max_by(F.struct("_lo", "_hi"), F.col("_k")).alias("_best"))
            .select("addr", F.when(F.col("_best._lo") == F.col("_best._hi"), F.col("_best._lo"))
                    .alias("district_code")))
    return cleaned.select("addr").join(best, "addr", "left")


def attach_district(trimmed: DataFrame, cache: DataFrame) -> DataFrame:
    """Give each row a district from the cache and drop rows without one.

    Each row meets every cache row equal to its road address and, separately,
    every cache row equal to its lot address (repeated cache rows repeat the
    row). The road match's code wins when it is not null (an empty code counts
    as present). Output: the input columns without the addresses, plus
    ``district_code``.
    """
    road = cache.select(F.col("addr").alias("road_addr"), F.col("district_code").alias("_road_code"))
    lot = cache.select(F.col("addr").alias("lot_addr"), F.col("district_code").alias("_lot_code"))
    keep = [c for c in trimmed.columns if c not in ("road_addr", "lot_addr")]
    return (trimmed.join(road, "road_addr", "left")
            .join(lot, "lot_addr", "left")
            .withColumn("district_code", F.coalesce(F.col("_road_code"), F.col("_lot_code")))
            .where(F.col("district_code").isNotNull())
            .select(*keep, "district_code"))


def unresolved_by_authority(trimmed: DataFrame, cache: DataFrame) -> DataFrame:
    """Quarantine report: rows whose addresses match no cached non-null code,
    per issuing authority (unresolved rows, distinct licences, rows with no address).
    """
    known = cache.where(F.col("district_code").isNotNull()).select("addr").distinct()
    flagged = (trimmed
               .join(known.select(F.col("addr").alias("road_addr"), F.lit(True).alias("_road_ok")),
                     "road_addr", "left")
               .join(known.select(F.col("addr").alias("lot_addr"), F.lit(True).alias("_lot_ok")),
                     "lot_addr", "left"))
    unresolved = flagged.where(F.col("_road_ok").isNull() & F.col("_lot_ok").isNull())
    return unresolved.groupBy("authority_code").agg(
        F.count(F.lit(1)).alias("unresolved"),
        F.count_distinct("licence_no", "authority_code", "service_id").alias("licences"),
        F.count(F.when(F.col("road_addr").isNull() & F.col("lot_addr").isNull(), 1)).alias("missing_both"),
    )
