"""Visible text of web pages, laid out as a browser would show it.

The page is read tag by tag into a stack of open elements, with the end tags that HTML lets
authors leave out.  Text inside hidden elements is skipped.  Blocks start on a new line,
paragraphs and headings stand apart by an empty line, list items get a marker and an
indent, and the cells of a table row share a line in aligned columns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: All that can stand in a head; anything else ends it.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
UNSEEN = set("head script style template noscript title datalist iframe object svg math audio video canvas".split())
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCK = APART | set("address article aside body caption center details dd div dt fieldset figcaption footer form header hr html li main nav section summary tr".split())
#: A start tag ends the open elements listed for it, looking no further up than the last ones.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "table"}),
    "dt": ({"dt", "dd"}, {"dl", "table"}),
    "dd": ({"dt", "dd"}, {"dl", "table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, {"html"}),
}
HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
SPACES = re.compile("[ \t\n\r\f]+")
TAG = re.compile("<[a-zA-Z/!?]")
#: Columns are as wide as their longest cell, up to so many characters over all rows of a table;
#: beyond, cells of over 60 characters no longer widen them.
TABLE_WIDTHS = 1_000_000


#: Lines of a table cell, and how many columns and rows it spans.
Cell = tuple[list[str], int, int]


class Lines:
    """Lines of one flow of text, such as a page or a table cell."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.now: list[str] = []
        self.marker = ""
        self.indent = 0
        self.apart = False

    def text(self, data: str, keep_spaces: bool) -> None:
        if keep_spaces:
            first, *more = data.replace("\r\n", "\n").split("\n")
            self.now.append(first)
            for line in more:
                self.end_line(True)
                self.now.append(line)
            return
        data = SPACES.sub(" ", data)
        if not self.now or self.now[-1].endswith(" "):
            data = data.lstrip(" ")
        if data:
            self.now.append(data)

    def end_line(self, always: bool = False) -> None:
        line = "".join(self.now).rstrip(" ")
        self.now.clear()
        if line or always:
            if self.apart and self.done:
                self.done.append("")
            self.apart = False
            lead = " " * max(0, self.indent - len(self.marker)) + self.marker
            self.marker = ""
            self.done.append((lead + line).rstrip(" "))

    def result(self) -> list[str]:
        self.end_line()
        return self.done


class Page(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []  # tag, and whether it hides its content
        self.count: Counter[str] = Counter()
        self.hidden = 0
        self.flows = [Lines()]
        self.tables: list[list[list[Cell]]] = []  # of each open table: rows of cells
        self.spans: list[tuple[int, int]] = []  # of each open cell: columns and rows
        self.items: list[int | None] = []  # of each open list: the last number, or None
        self.new_pre = False  # a line feed right after <pre> isn't part of its text

    def parse_comment(self, i: int, report: bool = True) -> int:
        """A comment without an end takes the rest of the page."""
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.new_pre = tag == "pre"
        if self.in_head():
            if tag in ("html", "head"):
                return
            if tag not in IN_HEAD:
                self.close_last()
        if tag in BLOCK and self.count["p"] and tag != "html":
            self.end({"p"}, {"table", "td", "th"})
        if tag in ENDS:
            self.end(*ENDS[tag])
        if tag in VOID:
            if not self.hidden and tag in ("br", "hr"):
                self.flows[-1].end_line(tag == "br")
            return
        given = dict(attrs)
        hides = tag in UNSEEN or "hidden" in given or bool(HIDING.search(given.get("style") or ""))
        self.open.append((tag, hides))
        self.count[tag] += 1
        self.hidden += hides
        if self.hidden:
            return
        flow = self.flows[-1]
        if tag in BLOCK:
            flow.end_line()
            flow.apart |= tag in APART and not (tag in ("ul", "ol") and self.items)
        if tag in ("ul", "ol"):
            start = given.get("start") or "1"
            self.items.append(None if tag == "ul" else int(start) - 1 if re.fullmatch(r"-?\d{1,9}", start) else 0)
            flow.indent += 3
        elif tag == "li":
            if self.items and self.items[-1] is not None:
                self.items[-1] += 1
                flow.marker = f"{self.items[-1]}. "
            else:
                flow.marker = "- "
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            span = lambda name, most: min(most, max(1, int(given[name]))) if re.fullmatch(r"\d{1,9}", given.get(name) or "") else 1
            self.spans.append((span("colspan", 1000), span("rowspan", 65534)))
            self.flows.append(Lines())

    def handle_endtag(self, tag: str) -> None:
        if self.count[tag]:
            self.end({tag}, {"td", "th"} if self.count["table"] and tag not in ("td", "th", "tr", "table", "tbody", "thead", "tfoot", "body", "html") else {"table"} - {tag})
        elif tag == "p":
            self.handle_starttag("p", [])
            self.end({"p"}, set())

    def end(self, tags: set[str], up_to: set[str]) -> None:
        """Close the innermost open element of ``tags``, and all inside it."""
        if any(self.count[t] for t in tags):
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in tags:
                    while len(self.open) > i:
                        self.close_last()
                    return
                if self.open[i][0] in up_to:
                    return

    def close_last(self) -> None:
        tag, hides = self.open.pop()
        self.count[tag] -= 1
        if self.hidden:
            self.hidden -= hides
            return
        if tag in ("td", "th") and self.tables and len(self.flows) > 1:
            self.tables[-1][-1].append((self.flows.pop().result(), *self.spans.pop()))
        flow = self.flows[-1]
        if tag in BLOCK:
            flow.end_line()
            flow.apart |= tag in APART and not (tag in ("ul", "ol") and len(self.items) > 1)
        if tag in ("ul", "ol") and self.items:
            self.items.pop()
            flow.indent -= 3
        elif tag == "table" and self.tables:
            for line in aligned(self.tables.pop()):
                flow.now.append(line)
                flow.end_line(True)
            flow.apart = True

    def in_head(self) -> bool:
        return bool(self.open) and self.open[-1][0] == "head"

    def handle_data(self, data: str) -> None:
        if self.hidden and self.in_head() and SPACES.sub("", data):
            self.close_last()
        if self.new_pre:
            data, self.new_pre = re.sub(r"\A\r?\n", "", data), False
        if not self.hidden:
            self.flows[-1].text(data, self.count["pre"] > 0)


def on_grid(rows: list[list[Cell]]) -> Iterator[dict[int, tuple[list[str], int]]]:
    """The cells of each row by their first column, with the column after their last.

    Columns that a cell from further up reaches into are left free.
    """
    taken: dict[int, int] = {}  # column: rows that it stays taken
    for row in rows:
        at, placed, reaching = 0, {}, {}
        for lines, across, down in row:
            while at in taken:
                at += 1
            placed[at] = lines, at + across
            if down > 1:
                reaching |= dict.fromkeys(range(at, at + across), down)
            at += across
        taken = {c: n - 1 for c, n in (taken | reaching).items() if n > 1}
        yield placed


def aligned(rows: list[list[Cell]]) -> Iterator[str]:
    """Lines of a table whose columns start at the same place in every row."""
    grid = list(on_grid(rows))
    columns = sorted({c for row in grid for c in row})
    widths, longest = dict.fromkeys(columns, 0), max(60, TABLE_WIDTHS // max(1, len(rows)))
    wide = []
    for row in grid:
        for c, (lines, end) in row.items():
            width = max((len(x) for x in lines if len(x) <= longest), default=0)
            last = bisect_left(columns, end) - 1
            if columns[last] == c:
                widths[c] = max(widths[c], width)
            else:
                wide.append((columns.index(c), last, width))
    for first, last, width in wide:
        room = sum(widths[c] + 2 for c in columns[first : last + 1]) - 2
        widths[columns[last]] += max(0, width - room)
    starts = dict(zip(columns, accumulate((widths[c] + 2 for c in columns), initial=0)))
    for row in grid:
        for k in range(max((len(lines) for lines, _ in row.values()), default=0)):
            line = ""
            for c, (lines, _) in row.items():
                if k < len(lines) and lines[k]:
                    line = (line + "  " if len(line) > starts[c] else line.ljust(starts[c])) + lines[k]
            yield line.rstrip(" ")


def visible_text(html: str | None) -> str:
    """The visible text of one page; empty for a null or empty page."""
    page, html = Page(), html or ""
    cut_off = TAG.search(html, html.rfind(">") + 1)  # a tag that the end of the page cuts off isn't text
    page.feed(html[: cut_off.start()] if cut_off else html)
    page.close()
    while page.open:
        page.close_last()
    return "\n".join(page.flows[0].result())


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and visible ``text`` of every page.

    Broken markup never fails: what is left open ends with the page.  A null or empty page,
    or one with nothing to see, has an empty text.
    """

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            yield rows.assign(html=[visible_text(h) for h in rows["html"]])

    return pages.select("page_id", "url", F.col("html").cast("string")).mapInPandas(extract, "page_id long, url string, html string").withColumnRenamed("html", "text")
