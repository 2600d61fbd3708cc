"""What a result page of the address search service says.

The pages are HTML as the service sends it: void elements left open, lists within a hit,
attributes in any order. ``read_pages`` takes from each the notice, the page count and the
hits.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

PAGE = (StructType().add("notice", StringType()).add("page_total", IntegerType()).add("hits", IntegerType())
        .add("districts", IntegerType()).add("district_code", StringType()))

NOTICE, PAGE_COUNT, HIT_LIST = "emph_bold", "num_page", "list_post"
PAGE_TOTAL, DISTRICT = "data-pagetotal", "data-sigungu_code"
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


class _Page(HTMLParser):
    """Follows the open elements; ``open`` holds each one's name and classes."""

    def __init__(self):
        super().__init__()
        self.open: list[tuple[str, frozenset[str]]] = []
        self.notice: list[str] | None = None
        self.in_notice = 0
        self.page_total: str | None = None
        self.hits = 0
        self.codes: list[str] = []

    def handle_starttag(self, name, attrs):
        values = dict(reversed(attrs))
        classes = frozenset((values.get("class") or "").split())
        if name == "li" and self.open and self.open[-1][0] == "li":
            self.handle_endtag("li")
        if name == "li" and any(HIT_LIST in held for _, held in self.open):
            self.hits += 1
            if HIT_LIST in self.open[-1][1]:
                self.codes.append(values.get(DISTRICT) or "")
        if PAGE_COUNT in classes and self.page_total is None:
            self.page_total = values.get(PAGE_TOTAL) or ""
        if name not in VOID:
            self.open.append((name, classes))
            if NOTICE in classes and self.notice is None:
                self.notice, self.in_notice = [], len(self.open)

    def handle_endtag(self, name):
        # An end tag without its element means nothing; one that comes late ends what is still open inside.
        while any(name == held for held, _ in self.open):
            if self.open.pop()[0] == name:
                break
        if len(self.open) < self.in_notice:
            self.in_notice = 0

    def handle_data(self, data):
        if self.in_notice:
            self.notice.append(data)


def read_page(body: str) -> tuple[str | None, int | None, int, int, str | None]:
    """Notice, page count, hits (those within hits included), distinct districts and the first hit's district."""
    page = _Page()
    page.feed(body)
    page.close()
    total = page.page_total or ""
    return (None if page.notice is None else " ".join("".join(page.notice).split()),
            int(total) if total.isascii() and total.isdigit() and len(total) < 10 else None,
            page.hits, len({code for code in page.codes if code}), page.codes[0] or None if page.codes else None)


@F.pandas_udf(PAGE)
def read_pages(bodies: pd.Series) -> pd.DataFrame:
    """A page's facts by column; a request without a page has none."""
    found = [(None, None, 0, 0, None) if body is None else read_page(body) for body in bodies]
    return pd.DataFrame(found, columns=PAGE.names, dtype=object)
