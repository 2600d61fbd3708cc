"""Decisions on addresses from exchanges with the search service. All pages and addresses are made up."""

import re
from collections import defaultdict

import pytest

from marketgrid import catalog
from marketgrid.functions.months import Period
from marketgrid.functions.search_pages import read_page
from marketgrid.operators import search
from marketgrid.plans.lookup import look_up_new_addresses
from marketgrid.session import run_folder
from marketgrid.sources.registers import Registers
from marketgrid.sources.store import Store

HIT = '<li data-zonecode="1" data-sigungu_code="11110"><b>A</b></li>'
COUNT = '<span class="num_page" data-pagetotal="2">1</span>'
EXCHANGES = "search_text string, attempt int, status int, retry_after int, body string"


def page(hits=HIT, count=COUNT, notice=""):
    return f'<!DOCTYPE html><html><head><meta charset="utf-8"></head><body>{notice}<ul class="list_post wide">{hits}</ul>{count}</body></html>'


def notice(text):
    return f'<p class="info"><strong class="emph_bold">{text}</strong></p>'


@pytest.mark.parametrize(("body", "found"), [
    (page(), (None, 2, 1, 1, "11110")),
    # Void elements left open, lists within a hit, unquoted values, another order of attributes.
    (page("<br><li data-sigungu_code=22220 data-zonecode=2><img src=x><ul class=list_sub><li>B</li><li>C</li></ul></li>" + HIT),
     (None, 2, 4, 2, "22220")),
    (page('<li data-sigungu_code="">A' + HIT), (None, 2, 2, 1, None)),
    (page("", "", notice("No <i>result</i>\n here. ")), ("No result here.", None, 0, 0, None)),
    (page("<!-- " + HIT + " -->" + HIT + "</div></p>", '<span class="num_page" data-pagetotal="many">'), (None, None, 1, 1, "11110")),
    ('<li data-sigungu_code="3">outside</li><ul class="list_post"><li data-sigungu_code="4"', (None, None, 0, 0, None)),
    ("", (None, None, 0, 0, None)),
])
def test_reads_pages_as_they_are_sent(body, found):
    assert read_page(body) == found


def decisions(spark, *rows, rule=search.RetryRule()):
    exchanges = spark.createDataFrame(list(rows), EXCHANGES)
    return {row.search_text: (row.outcome, row.district_code, row.requests, row.waited, row.next_wait)
            for row in search.decide(exchanges, rule).collect()}


def test_answers(spark):
    assert decisions(
        spark, ("a", 1, 200, None, page()), ("b", 1, 200, None, page(notice=notice(search.NO_RESULT_ALERT))),
        ("c", 1, 200, None, page(notice=notice(search.TOO_MANY_ALERT))), ("d", 1, 200, None, page(hits="")),
        ("e", 1, 200, None, page(count="")), ("f", 1, 200, None, page(hits="<li>")), ("g", 1, 200, None, page(notice=notice("A hint."))),
    ) == {"a": ("resolved", "11110", 1, 0, None), "b": ("no result", None, 1, 0, None), "c": ("too many results", None, 1, 0, None),
          "d": ("no hits", None, 1, 0, None), "e": ("no page count", None, 1, 0, None), "f": ("no code", None, 1, 0, None),
          "g": ("resolved", "11110", 1, 0, None)}


def test_refused_failed_and_unanswered_requests(spark):
    assert decisions(
        spark,
        # Asked again after the service's own wait, then after a doubled one; what follows the answer does not count.
        ("late", 3, 200, None, page()), ("late", 1, 429, 7, None), ("late", 2, 503, None, "busy"), ("late", 4, 429, 9, None),
        ("again", 1, 429, 30, None), ("silent", 1, None, None, None), ("silent", 2, None, None, None),
        ("refused", 1, 503, None, None), ("refused", 2, None, None, None), ("refused", 3, 429, 5, None),
        ("failed", 1, 429, 5, None), ("failed", 2, None, None, None), ("failed", 3, 503, None, "busy"),
        ("gone", 1, None, None, None), ("gone", 2, None, None, None), ("gone", 3, None, None, None),
        ("too long", 1, 429, 61, None), ("blank", 1, 200, None, None),
        # A fourth request was made although three are enough: its answer counts all the same.
        *[("fourth", attempt, None, None, None) for attempt in (1, 2, 3)], ("fourth", 4, 200, None, page()),
    ) == {"late": ("resolved", "11110", 3, 9, None), "again": ("ask", None, 1, 0, 30), "silent": ("ask", None, 2, 1, 2),
          "refused": ("refused", None, 3, 3, None), "failed": ("failed", None, 3, 7, None), "gone": ("unanswered", None, 3, 3, None),
          "too long": ("refused", None, 1, 0, None), "blank": ("ask", None, 1, 0, 1), "fourth": ("resolved", "11110", 4, 7, None)}


def test_repeated_rows_are_one_request(spark):
    assert decisions(spark, ("a", 1, 429, 3, None), ("a", 1, 429, 3, None), ("a", 1, None, None, None), ("a", 2, 200, None, page()),
                     ("a", 2, 200, None, None), rule=search.RetryRule(requests=2)) == {"a": ("resolved", "11110", 2, 3, None)}


def test_addresses_share_the_requests_of_their_text(spark):
    addresses = spark.createDataFrame([("X 1 (old)",), ("X 1",), ("never sent",), ("(only a note)",)], "addr string")
    exchanges = spark.createDataFrame([("X 1", 1, 200, None, page()), ("other", 1, 200, None, page())], EXCHANGES)
    found = {row.addr: (row.search_text, row.outcome, row.district_code, row.requests, row.next_wait)
             for row in search.look_up(addresses, exchanges).collect()}
    assert found == {"X 1 (old)": ("X 1", "resolved", "11110", 1, None), "X 1": ("X 1", "resolved", "11110", 1, None),
                     "never sent": ("never sent", "ask", None, 0, 0), "(only a note)": ("", "no result", None, 0, None)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decisions_equal_those_by_pattern(spark, data_root, folder):
    """The recorded pages are regular enough for patterns, which know nothing of elements."""
    found = catalog.live_address_lookup(spark, f"{data_root}/{folder}").collect()
    answers = defaultdict(dict)
    for row in Registers(spark, f"{data_root}/{folder}").search_responses.collect():
        if row.status == 200 and row.body is not None:
            answers[row.search_text][row.attempt] = row.body
    assert found and len({row.addr for row in found}) == len(found)
    for row in found:
        bodies = answers.get(row.search_text)
        assert (row.outcome in (search.ASK, search.REFUSED, search.FAILED, search.UNANSWERED)) == (not bodies)
        code = None
        if bodies:
            body = bodies[min(bodies)]
            total = re.search(r'data-pagetotal="(\d+)"', body)
            hit = re.search(r'<ul class="list_post[^>]*><li[^>]*data-sigungu_code="(\d*)"', body)
            refused = search.NO_RESULT_ALERT in body or search.TOO_MANY_ALERT in body
            code = hit[1] or None if hit and total and int(total[1]) and not refused else None
        assert row.district_code == code


def test_settled_addresses_are_not_looked_up_again(spark, data_root):
    reg, store = Registers(spark, f"{data_root}/sf0.001"), Store(spark, run_folder(spark, "look-up"))
    first = {row.addr: row.outcome for row in look_up_new_addresses(reg, store, Period(201901, 202012)).collect()}
    again = {row.addr: row.outcome for row in look_up_new_addresses(reg, store, Period(201901, 202012)).collect()}
    assert again == {addr: outcome for addr, outcome in first.items() if outcome == search.ASK} != {}
