"""Main text of web pages from the distribution of their line blocks.

Stripping the markup leaves one line per block element. Text that is no content (menus,
forms, notices, comments and so on, by element, role or class) leaves an empty line, as
does a line made of links. A class is no reason to leave out most of a page's text. The text
lengths of a sliding window of lines then surge where the text begins and dive where it ends;
all text between is kept. Article elements are a hint: where they hold most of a page's text,
all their text belongs to it, and text elsewhere must surge higher.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3
SURGE_CHARS = 80

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][\w:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

# Elements whose content is program text or no text.
RAW = frozenset("script style noscript template iframe object svg canvas textarea".split())
# Elements that hold something beside the article.
ASIDE = frozenset("head nav footer aside form button select dialog".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that begin and end a line of text.
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead title tr ul".split())
CONTAINERS = frozenset(("article", "main"))
BESIDE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
# Words in a class or id that mark what stands beside an article.
BESIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar cookie cookies consent gdpr notice notices alert popup modal newsletter subscribe "
    "related share sharing social widget footer masthead".split())
# Those that mark what readers wrote, which may be longer than the article.
READER_WORDS = frozenset("comment comments disqus replies".split())
# With one of these, a class tells what an element has or lacks, not what it is.
STATE_WORDS = frozenset("has no with without enabled disabled open closed".split())
WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")

# Elements whose end tag may be missing: what begins behind them, and what holds them.
ENDED_BY = {"p": (BLOCK, frozenset())} | {
    name: (frozenset(others.split()), frozenset(holders.split())) for names, others, holders in (
        ("li", "li", "ul ol menu"), ("dt dd", "dt dd", "dl"), ("td th", "td th tr tbody tfoot", "table"),
        ("tr", "tr tbody tfoot", "table"), ("option", "option optgroup", "select")) for name in names.split()}

SKIPPED, DOUBTED = 1, 2


def _place(name: str, attributes: str, in_article: bool) -> int:
    """Whether an element stands beside the article for certain, by its class only, or not at all."""
    if name in ASIDE or (name == "header" and not in_article):
        return SKIPPED
    place = 0
    if not attributes or name in ("html", "body"):
        return place
    for key, value in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'")
        if key == "hidden" or (key == "aria-hidden" and value.lower() == "true"):
            return SKIPPED
        if key == "role" and value.lower() in BESIDE_ROLES:
            return SKIPPED
        if key in ("class", "id"):
            for part in value.split():
                words = {word.lower() for word in WORD.findall(part)}
                if words.isdisjoint(STATE_WORDS):
                    if not words.isdisjoint(READER_WORDS):
                        return SKIPPED
                    if not words.isdisjoint(BESIDE_WORDS):
                        place = DOUBTED
    return place


@dataclass
class Line:
    """Text of one block: its length outside links, the article element around it, and doubted elements."""

    text: str
    length: int
    holder: str
    doubted: tuple[int, ...]


class _Page:
    """Follows a page's open elements and gathers its lines."""

    def __init__(self):
        self.lines: list[Line] = []
        self.pieces: list[str] = []
        self.linked = 0
        # Open elements with their place, and how many there are of each name.
        self.stack: list[tuple[str, int]] = []
        self.names: Counter[str] = Counter()
        self.skipped = 0
        self.doubted: list[int] = []
        self.n_doubted = 0

    def holder(self) -> str:
        return "article" if self.names["article"] else "main" if self.names["main"] else ""

    def end_line(self) -> None:
        if self.pieces:
            text = " ".join(html.unescape("".join(self.pieces)).split())
            if text:
                self.lines.append(Line(text, max(0, len(text) - self.linked), self.holder(), tuple(self.doubted)))
            self.pieces, self.linked = [], 0

    def add(self, text: str) -> None:
        if text and not self.skipped:
            self.pieces.append(text)
            self.linked += len(text) * (self.names["a"] > 0)

    def open(self, name: str, attributes: str) -> None:
        self._end_implied(name)
        if name in BLOCK:
            self.end_line()
        place = 0 if self.skipped else _place(name, attributes, bool(self.holder()))
        if place:
            self.end_line()
            self.lines.append(Line("", 0, self.holder(), tuple(self.doubted)))
        if place == DOUBTED:
            self.n_doubted += 1
            self.doubted.append(self.n_doubted)
        self.skipped += place == SKIPPED
        self.stack.append((name, place))
        self.names[name] += 1

    def _end_implied(self, name: str) -> None:
        """End what ``name`` cannot stand in: an open paragraph before a block, an item before the next."""
        for ended, (others, holders) in ENDED_BY.items():
            if name in others and self.names[ended]:
                for held, _ in reversed(self.stack):
                    if held == ended:
                        self.close(ended)
                        break
                    if held in holders or held in BLOCK and held not in ENDED_BY:
                        break

    def close(self, name: str) -> None:
        """End an element and what is still open in it; an end tag without its element means nothing."""
        if not self.names[name]:
            return
        if name not in BLOCK and name not in ASIDE:
            # Text formatting does not end the blocks around it.
            for held, _ in reversed(self.stack):
                if held == name:
                    break
                if held in BLOCK:
                    return
        while True:
            held, place = self.stack.pop()
            if held in BLOCK or place:
                self.end_line()
            self.names[held] -= 1
            self.skipped -= place == SKIPPED
            if place == DOUBTED:
                self.doubted.pop()
            if held == name:
                return


def page_lines(page: str) -> list[Line]:
    found, at = _Page(), 0
    while tag := MARKUP.search(page, at):
        found.add(page[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if tag["close"]:
            found.close(name)
        elif name in RAW:
            at = _after_raw(page, at, name)
        elif name == "br":
            found.add(" ")
        elif name in VOID:
            if name in BLOCK:
                found.end_line()
        else:
            found.open(name, tag["attributes"])
    found.add(page[at:])
    found.end_line()
    return _without_asides(found.lines)


def _without_asides(lines: list[Line]) -> list[Line]:
    """Leave out what stands in elements of a doubtful class.

    One that holds most of the page's text stays, unless an article element has text elsewhere.
    """
    held: Counter[int] = Counter()
    articles: Counter[int] = Counter()
    for line in lines:
        for element in line.doubted:
            held[element] += line.length
            articles[element] += line.length * bool(line.holder)
    total = sum(line.length for line in lines)
    in_articles = sum(line.length for line in lines if line.holder)
    asides = {element for element, length in held.items()
              if 2 * length <= total or in_articles and not articles[element]}
    return [line for line in lines if asides.isdisjoint(line.doubted)]


def _after_raw(page: str, at: int, name: str) -> int:
    end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(page, at)
    return end.end() if end else len(page)


def text_spans(lengths: list[int], surge: int, again: int) -> list[tuple[int, int]]:
    """Line ranges that begin where a window of lines surges to ``surge`` characters, or to
    ``again`` after the first, and end where the window dives to nothing."""
    spans, start = [], None
    blocks = [sum(lengths[i:i + WINDOW_LINES]) for i in range(len(lengths))]
    for i, block in enumerate(blocks):
        if start is None and block >= surge:
            # The window sees text up to two lines ahead; lines before it that run on belong to it.
            start = i
            while start and lengths[start - 1]:
                start -= 1
        elif start is not None and not block:
            spans.append((start, i))
            start, surge = None, again
    return spans + ([(start, len(lengths))] if start is not None else [])


def main_text(page: str) -> str:
    lines = page_lines(page)
    lengths = [line.length if 2 * line.length >= len(line.text) else 0 for line in lines]
    peak = max((sum(lengths[i:i + WINDOW_LINES]) for i in range(len(lengths))), default=0)
    surge = max(1, min(SURGE_CHARS, peak // 2))
    marked = 2 * sum(length for length, line in zip(lengths, lines, strict=True) if line.holder) > sum(lengths)
    kept, at = [], 0
    for holder, run in groupby(lines, lambda line: line.holder if marked else ""):
        end = at + len(list(run))
        if holder == "article":
            # All its text belongs to it, a line of links included.
            kept += [line.text for line in lines[at:end] if line.text]
        else:
            least = max(surge, peak // 2) if marked and not holder else surge
            for first, last in text_spans(lengths[at:end], least, 1 if holder else least):
                kept += [lines[i].text for i in range(at + first, at + last) if lengths[i] or holder and lines[i].text]
        at = end
    return "\n\n".join(kept)


def _main_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for pages in batches:
        yield pa.array([main_text(page.as_py() or "") for page in pages], pa.string())


def extract_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                  html_column: str = "html") -> DataFrame:
    """One row per page: page_id, url, text and n_chars.

    ``text`` holds the article's blocks in page order, joined by an empty line; white space
    within a block is one space and character references are decoded. A heading inside the
    article is part of it. A null page, or one without text, gives an empty text. Repeated
    rows each keep their row; an empty table gives no rows; further columns are ignored.
    """
    return (pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"),
                         F.arrow_udf(_main_texts, "string")(html_column).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))
