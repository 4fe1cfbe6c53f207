"""The visible text of HTML pages, laid out as a reader would see it.

A page is parsed into nested elements with the end tags that HTML implies, and
drawn as they open and close: hidden elements leave nothing, blocks stand on
lines of their own with blank lines around paragraphs, list items carry their
bullet or number, and the cells of a table stand in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_arrays import slices
from tessera.sources.tables import read_table

WIDEST_COLUMN = 40  # wider table columns are not padded
INVISIBLE = {"head", "title", "script", "style", "noscript", "template", "iframe", "object", "audio", "video", "canvas", "svg",
             "datalist"}
HEAD_PARTS = {"base", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}  # all else ends an open head
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "menu", "dl", "table", "blockquote", "pre", "figure", "hr"}
BLOCKS = SPACED | {"address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt", "fieldset",
                   "figcaption", "footer", "form", "header", "legend", "li", "main", "nav", "option", "section", "summary"}
LISTS, CELLS, ROW_GROUPS = {"ul", "ol", "menu"}, {"td", "th"}, {"thead", "tbody", "tfoot"}
# A start tag ends the nearest open element of the first set, unless one of the second lies between.
IMPLIED_ENDS = {
    "li": ({"li"}, LISTS), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr", "caption"}, {"table"}), **dict.fromkeys(CELLS, (CELLS, {"tr", "table"})),
    **dict.fromkeys(ROW_GROUPS, (ROW_GROUPS | {"caption"}, {"table"})), "body": ({"head"}, set()),
}
ENDS_PARAGRAPH = BLOCKS - {"option", "caption", "body", "legend"}
FENCES = CELLS | {"table", "caption", "button"}


def _number(value: str | None, default: int) -> int:
    return int(value) if re.fullmatch(r"\s*[+-]?[0-9]{1,9}\s*", value or "") else default


class Box:
    """Text under construction: the page, or one table cell."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space, self.bullet = 0, False, ""

    def gap(self, lines: int) -> None:
        self.breaks = max(self.breaks, lines)

    def write(self, text: str, indent: str, raw: bool = False) -> None:
        if not raw:
            words = text.split()
            if not words:
                self.space = self.space or bool(text)
                return
            before, after, text = text[0].isspace(), text[-1].isspace(), " ".join(words)
        else:
            before = after = False
        if self.breaks or not self.parts:
            self.parts.append("\n" * self.breaks * bool(self.parts) + indent[:len(indent) - len(self.bullet)] + self.bullet)
            self.breaks, self.bullet = 0, ""
        elif self.space or before:
            self.parts.append(" ")
        self.parts.append(text)
        self.space = after

    def text(self) -> str:
        return "".join(self.parts).rstrip()


class Element:
    __slots__ = ("cell", "count", "gone", "indent", "rows", "seen", "tag")

    def __init__(self, tag: str, gone: bool, seen: bool, indent: str):
        self.tag, self.gone, self.seen, self.indent = tag, gone, seen, indent
        self.count, self.rows, self.cell = 0, None, None


class Page(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open, self.number = [Element("", False, True, "")], Counter()
        self.boxes, self.tables = [Box()], []

    def _end_nearest(self, tags: set[str], fences: set[str]) -> None:
        if any(self.number[t] for t in tags):
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k].tag in tags:
                    while len(self.open) > k:
                        self._close(self.open.pop())
                    return
                if self.open[k].tag in fences:
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in HEAD_PARTS:
            self._close(self.open.pop())
        if tag in ENDS_PARAGRAPH:
            self._end_nearest({"p"}, FENCES)
        if tag in IMPLIED_ENDS:
            self._end_nearest(*IMPLIED_ENDS[tag])
        above, facts = self.open[-1], dict(attrs)
        style = re.sub(r"\s", "", facts.get("style") or "").lower()
        folded = above.tag == "details" and above.count == -1
        gone = (above.gone and not (folded and tag == "summary") or tag in INVISIBLE or "hidden" in facts or "display:none" in style
                or tag == "dialog" and "open" not in facts)
        seen = "visibility:visible" in style or above.seen and "visibility:hidden" not in style
        if tag in VOID:
            if not gone:
                self._draw_void(tag, facts, seen)
            return
        item = Element(tag, gone, seen, above.indent)
        if tag == "details" and "open" not in facts and not gone:
            item.gone, item.count = True, -1
        self.open.append(item)
        self.number[tag] += 1
        if not gone:
            self._open(item, above, facts)

    def _draw_void(self, tag: str, facts: dict, seen: bool) -> None:
        box = self.boxes[-1]
        if tag == "br":
            box.breaks = min(box.breaks + 1, 2)
        elif tag == "hr":
            box.gap(2)
        elif tag == "input" and seen and facts.get("type") in ("submit", "button", "reset"):
            box.write(facts.get("value") or "", self.open[-1].indent)

    def _open(self, item: Element, above: Element, facts: dict) -> None:
        tag, box = item.tag, self.boxes[-1]
        if tag in BLOCKS:
            box.gap(2 if tag in SPACED and not (tag in LISTS and self.number["li"]) else 1)
        if tag == "ol":
            item.count = _number(facts.get("start"), 1) - 1
        elif tag == "li":
            above.count = _number(facts.get("value"), above.count + 1) if above.tag == "ol" else above.count + 1
            bullet = f"{above.count}. " if above.tag == "ol" else "- "
            box.bullet, item.indent = bullet, above.indent + " " * len(bullet)
        elif tag in ("dd", "blockquote"):
            item.indent += "  "
        elif tag == "table":
            item.rows = []
            self.tables.append(item.rows)
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in CELLS and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            item.cell, item.indent = Box(), ""
            item.count = min(max(_number(facts.get("colspan"), 1), 1), 1_000)  # as many as HTML allows
            self.boxes.append(item.cell)

    def _close(self, item: Element) -> None:
        self.number[item.tag] -= 1
        if item.cell is not None:
            self.boxes.pop()
            self.tables[-1][-1] += [item.cell.text().split("\n"), *[[""]] * (item.count - 1)]
        elif item.rows is not None:
            self.tables.pop()
            for line in _columns(item.rows):
                self.boxes[-1].write(line, item.indent, raw=True)
                self.boxes[-1].gap(1)
        if item.tag in BLOCKS and not item.gone:
            self.boxes[-1].gap(2 if item.tag in SPACED and not (item.tag in LISTS and self.number["li"]) else 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            # Inline elements end within their block, blocks within their table cell, parts of tables anywhere.
            anywhere = tag in FENCES | ROW_GROUPS | INVISIBLE or tag == "tr"
            self._end_nearest({tag}, set() if anywhere else FENCES if tag in BLOCKS else BLOCKS | CELLS)

    def handle_data(self, text: str) -> None:
        if self.open[-1].tag == "head" and text.strip():
            self._close(self.open.pop())
        item = self.open[-1]
        if item.gone or not item.seen or item.rows is not None and not text.strip():
            return
        if self.number["pre"] or self.number["textarea"]:
            for k, line in enumerate(text.split("\n")):
                if k:
                    self.boxes[-1].breaks += 1
                if line.strip():
                    self.boxes[-1].write(line.rstrip("\r"), item.indent, raw=True)
        else:
            self.boxes[-1].write(text, item.indent)

    def finish(self) -> str:
        self.close()
        while len(self.open) > 1:
            self._close(self.open.pop())
        return self.boxes[0].text()


def _columns(rows: list[list[list[str]]]) -> Iterator[str]:
    """Lines of a table whose cells are lists of lines."""
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for k, cell in enumerate(row):
            widths[k] = max(widths[k], min(WIDEST_COLUMN, max(map(len, cell))))
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            line = "  ".join((cell[k] if k < len(cell) else "").ljust(width) for cell, width in zip(row, widths, strict=False)).rstrip()
            if line:
                yield line


def visible_text(html: str | None) -> str:
    page = Page()
    page.feed(html or "")
    return page.finish()


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Visible text of every page: id, text.

    Null, empty and invisible pages have an empty text; whatever the markup,
    all text that no rule hides is kept, in its order.  Rows may repeat.
    """

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "html"):
                yield pa.record_batch({"id": rows.column("id"), "text": pa.array(map(visible_text, rows.column("html").to_pylist()), pa.string())})

    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    return rows.mapInArrow(draw, f"id {rows.schema['id'].dataType.simpleString()}, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumnRenamed("id", "page_id")
