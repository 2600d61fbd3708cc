"""Districts from recorded exchanges with the address search service.

The service answers, refuses (asking to wait), fails or says nothing, and a text may be asked
for several times. ``decide`` turns all requests for a text into one decision: the answer's
district, why there is none, or when to ask again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgrid.functions.search_pages import read_pages
from marketgrid.operators.addresses import NO_RESULT_ALERT, TOO_MANY_ALERT, clean_addresses

OK, TOO_MANY_REQUESTS = 200, 429

# Decisions. The service answered:
RESOLVED, NO_RESULT, TOO_MANY_RESULTS, NO_HITS, NO_PAGE_COUNT, NO_CODE = (
    "resolved", "no result", "too many results", "no hits", "no page count", "no code")
# It did not, and will not be asked again:
REFUSED, FAILED, UNANSWERED = "refused", "failed", "unanswered"
# It will be asked (again):
ASK = "ask"


@dataclass(frozen=True)
class RetryRule:
    """When to stop asking for a text: after so many requests, or when the next wait is too long.

    The service's own wait counts if it names one; otherwise waits start at ``first_wait``
    seconds and double with each request.
    """

    requests: int = 3
    first_wait: int = 1
    longest_wait: int = 60

    def wait(self, attempt: Column, retry_after: Column) -> Column:
        doubled = F.lit(self.first_wait) * F.pow(F.lit(2), F.least(attempt, F.lit(30)) - 1)
        return F.coalesce(retry_after, doubled.cast("int"))


def _outcome() -> Column:
    """Why an answer gives a district or not, checked in the order of the service's own pages."""
    page = "answer."
    return (F.when(F.col(page + "notice") == NO_RESULT_ALERT, NO_RESULT)
            .when(F.col(page + "notice") == TOO_MANY_ALERT, TOO_MANY_RESULTS)
            .when(F.col(page + "hits") == 0, NO_HITS)
            .when(F.coalesce(page + "page_total", F.lit(0)) == 0, NO_PAGE_COUNT)
            .when(F.col(page + "district_code").isNull(), NO_CODE)
            .otherwise(RESOLVED))


def decide(exchanges: DataFrame, rule: RetryRule = RetryRule()) -> DataFrame:
    """One row per search text: search_text, outcome, district_code, districts, requests, waited, next_wait.

    The first request that brought a page decides, whichever attempt it was; what was asked
    after it does not count. ``districts`` is the number of districts among its hits,
    ``waited`` the seconds waited between requests, ``next_wait`` those to wait before the
    next one (null unless the outcome is ``ask``). Rows with the same text and attempt are
    one request; where some lack a value, the others give it.

    Pages are read where they lie, and only what they say is shuffled.
    """
    answered = F.coalesce((F.col("status") == OK) & F.col("body").isNotNull(), F.lit(False))
    requests = (exchanges.select("search_text", "attempt", "status", "retry_after",
                                 F.when(answered, read_pages(F.when(answered, F.col("body")))).alias("page"))
                .groupBy("search_text", "attempt")
                .agg(F.max("page").alias("page"), F.max("status").alias("status"), F.max("retry_after").alias("retry_after")))
    # A text is asked for a few times at most, so its requests fit in one task's hands.
    first = F.min(F.when(F.col("page").isNotNull(), F.col("attempt"))).over(Window.partitionBy("search_text"))
    asked = (requests.withColumn("first_answer", first)
             .where(F.col("first_answer").isNull() | (F.col("attempt") <= F.col("first_answer")))
             .withColumn("wait", rule.wait(F.col("attempt"), F.col("retry_after"))))
    per_text = asked.groupBy("search_text").agg(
        F.max("page").alias("answer"), F.count("*").cast("int").alias("requests"), F.sum("wait").alias("waits"),
        F.max_by(F.struct("status", "wait"), "attempt").alias("last"))
    is_answered = F.col("answer").isNotNull()
    goes_on = (F.col("requests") < rule.requests) & (F.col("last.wait") <= rule.longest_wait)
    outcome = (F.when(is_answered, _outcome())
               .when(goes_on, ASK)
               .when(F.col("last.status") == TOO_MANY_REQUESTS, REFUSED)
               .when(F.col("last.status").isNotNull(), FAILED)
               .otherwise(UNANSWERED))
    return per_text.withColumn("outcome", outcome).select(
        "search_text", "outcome", F.when(F.col("outcome") == RESOLVED, F.col("answer.district_code")).alias("district_code"),
        F.coalesce("answer.districts", F.lit(0)).alias("districts"), "requests",
        # Nothing is waited for after the last request.
        (F.col("waits") - F.col("last.wait")).alias("waited"),
        F.when(F.col("outcome") == ASK, F.col("last.wait")).alias("next_wait"))


def look_up(addresses: DataFrame, exchanges: DataFrame, rule: RetryRule = RetryRule()) -> DataFrame:
    """``addr`` -> (addr, search_text, then the columns of :func:`decide`).

    Addresses with the same search text share its requests. One whose text was never sent, or
    that leaves no text to send, has no requests: the former is to be asked, the latter has no result.
    """
    cleaned = clean_addresses(addresses).withColumnRenamed("clean", "search_text")
    decided = decide(exchanges.join(cleaned.select("search_text").distinct(), "search_text", "left_semi"), rule)
    unsent = F.when(F.col("search_text") == "", NO_RESULT).otherwise(ASK)
    return cleaned.join(decided, "search_text", "left").select(
        "addr", "search_text", F.coalesce("outcome", unsent).alias("outcome"), "district_code",
        *[F.coalesce(column, F.lit(0)).alias(column) for column in ("districts", "requests", "waited")],
        F.when(F.col("outcome").isNull() & (F.col("search_text") != ""), 0).otherwise(F.col("next_wait")).alias("next_wait"))
