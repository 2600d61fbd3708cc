"""New addresses looked up through the address search service."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketgrid.functions.months import Period
from marketgrid.operators import search
from marketgrid.operators.addresses import uncached_addresses
from marketgrid.plans.marts import licence_intervals, newest_food_versions
from marketgrid.sources.registers import Registers
from marketgrid.sources.store import Store, checkpointed


def look_up_new_addresses(reg: Registers, store: Store, period: Period,
                          rule: search.RetryRule = search.RetryRule()) -> DataFrame:
    """Decide on every address of the period that the stored cache lacks; return the decisions.

    Settled addresses go into the cache, those without a district as null. The others (outcome
    ``ask``) stay out of it: a client sends their texts after ``next_wait`` seconds, adds the
    exchanges to the register of search responses, and the next run decides on them.
    """
    store.init_cache(reg.address_cache)
    new = uncached_addresses(licence_intervals(newest_food_versions(reg), reg, period), store.read_cache())
    decisions = checkpointed(search.look_up(checkpointed(new), reg.search_responses, rule))
    store.append_cache(decisions.where(decisions.outcome != search.ASK).select("addr", "district_code"))
    return decisions
