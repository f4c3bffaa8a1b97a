"""Visible text of HTML pages, laid out as a browser would show it.

A tree builder adds the tags that authors may leave out: an opening ``li``, ``p``,
``td`` or the like closes the one before it, a cell outside a row gets a row, the
head ends at the first thing that may not stand in it, and a closing tag closes
whatever is still open inside. Hidden elements (scripts, styles, the head, and those marked
hidden) are left out; everything else is kept, navigation included.

Blocks start on lines of their own and paragraphs are set apart by an empty
line. List items get a bullet or their number and are indented by depth; cells of
a table are padded to the width of their column. ``pre`` keeps its white space,
elsewhere runs of white space become one space.

NULL gives NULL; a page without visible text gives an empty text. Broken markup
never fails: what cannot be a tag is text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript title svg object iframe canvas audio video datalist".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure".split())
BLOCKS = PARAGRAPHS | frozenset(
    "html body div section article aside nav header footer main address form fieldset li dt dd tr caption figcaption details summary hr".split())
#: An opening tag closes these, up to the nearest of the fences.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
}
FENCES = frozenset("table td th caption button".split())
#: What may stand in the head; any other tag and any text ends it.
IN_HEAD = frozenset("base basefont bgsound link meta title script style noscript noframes template".split())
SECTIONS = frozenset("thead tbody tfoot".split())
CELLS = frozenset("td th".split())
TABLE_PARTS = SECTIONS | CELLS | frozenset("caption colgroup col tr".split())
#: Rows and cells inside these do not belong to the table around them.
SEALED = frozenset("template noscript iframe svg".split())
MAX_DEPTH = 256
_HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")


class Node:
    """An element with its children, which are nodes or texts."""

    __slots__ = ("tag", "hidden", "start", "span", "children")

    def __init__(self, tag: str, hidden: bool = False, start: int = 1, span: tuple[int, int] = (1, 1)):
        """``start`` is a list's first number, ``span`` the columns and rows that a cell covers."""
        self.tag, self.hidden, self.start, self.span, self.children = tag, hidden, start, span, []


def _number(text: str | None, least: int, most: int) -> int:
    """An attribute's whole number, at most ``most``; 1 where it has none."""
    digits = (text or "").strip(" \t\n\r\f")[:12]
    return min(int(digits), most) if digits.isdecimal() and int(digits) >= least else 1


class TreeBuilder(HTMLParser):
    """Builds a tree from tags, with those that are implied."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        #: A hidden element that opened below MAX_DEPTH, and how many of its kind are open in it.
        self.sunk, self.nested = "", 0

    def _close(self, tags: set[str] | frozenset[str], fences: set[str] | frozenset[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return
            if self.open[depth].tag in fences:
                return

    def _enter_table(self, tag: str) -> bool:
        """Close what is open in the innermost table up to where ``tag`` belongs; False outside tables."""
        depth = next((d for d in range(len(self.open) - 1, 0, -1) if self.open[d].tag == "table" or self.open[d].tag in SEALED), 0)
        if self.open[depth].tag == "table":
            for outer in (SECTIONS, {"tr"}) if tag in CELLS else (SECTIONS,) if tag == "tr" else ():
                if depth + 1 < len(self.open) and self.open[depth + 1].tag in outer:
                    depth += 1
            del self.open[depth + 1 :]
            if tag in CELLS and self.open[depth].tag != "tr":
                self._add(Node("tr"))
        return depth > 0

    def _add(self, node: Node) -> None:
        self.open[-1].children.append(node)
        if node.tag not in VOID and len(self.open) < MAX_DEPTH:
            self.open.append(node)
        elif node.tag not in VOID and node.hidden:
            self.sunk, self.nested = node.tag, 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.sunk:
            if not (self.sunk == "p" and tag in BLOCKS):  # a block ends an open paragraph
                self.nested += tag == self.sunk
                return
            self.sunk = ""
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            if tag in ("html", "head"):
                return
            self.open.pop()
        if tag == "form" and self.open[-1].tag in SECTIONS | {"table", "tr"}:
            return  # a form between the parts of a table holds none of them
        if not (tag in TABLE_PARTS and self._enter_table(tag)) and tag in CLOSES:
            self._close(*CLOSES[tag])
        if tag in BLOCKS:
            self._close({"p"}, FENCES)
        values = dict(attrs)
        hidden = tag in HIDDEN or "hidden" in values or bool(_HIDING.search(values.get("style") or ""))
        start = values.get("start") or ""
        span = (_number(values.get("colspan"), 1, 1000), _number(values.get("rowspan"), 0, 65_534)) if tag in CELLS else (1, 1)
        self._add(Node(tag, hidden, int(start) if start.isdecimal() and len(start) < 10 else 1, span))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.sunk:
            self.nested -= tag == self.sunk
            if not self.nested:
                self.sunk = ""
            return
        if tag == "p" and all(n.tag != "p" for n in self.open):
            self.open[-1].children.append(Node("p"))
        elif tag in SEALED:
            self._close({tag}, set())
        else:
            self._close({tag}, FENCES - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else {"table"} - {tag})

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """HTML has no marked sections: they are comments up to the next ``>``."""
        return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        if self.sunk:
            return
        if self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self.open.pop()
        self.open[-1].children.append(data)


class _Lines:
    """Collects text as lines, with white space collapsed and one empty line at most between blocks."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.gap = False

    def add(self, text: str) -> None:
        self.parts.append(text)

    def end_line(self, gap: bool = False) -> None:
        line = _SPACE.sub(" ", "".join(self.parts)).strip(" ")
        self.parts = []
        if line:
            self.put([line])
        self.gap |= gap

    def put(self, lines: list[str]) -> None:
        """Add finished lines, after the empty line that a block asked for."""
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines += lines


def _parts(table: Node) -> Iterator[Node | str]:
    """What stands in a table, with the contents of its sections in their place."""
    for child in table.children:
        if isinstance(child, Node) and child.tag in SECTIONS:
            if not child.hidden:
                yield from _parts(child)
        else:
            yield child


def _placed(rows: list[Node]) -> list[dict[int, tuple[str, int]]]:
    """For each row the text of its cells and how many columns each covers, by the column where it begins."""
    out, taken = [], {}  # taken: columns that cells of earlier rows reach into, with the row after their last
    for n, row in enumerate(rows):
        line, at = {}, 0
        for cell in row.children:
            element = isinstance(cell, Node)
            if cell.hidden if element else not cell.strip():
                continue
            columns, deep = cell.span if element else (1, 1)
            while taken.get(at, 0) > n:
                at += 1
            line[at] = " ".join(filter(None, layout(cell))) if element else cell.strip(), columns
            if deep != 1:  # 0 reaches to the end of the table
                taken.update(dict.fromkeys(range(at, at + columns), n + deep if deep else len(rows)))
            at += columns
        out.append(line)
    return out


def _table(node: Node) -> list[str]:
    """Rows as lines, cells aligned by column; what stands outside rows comes first.

    A cell that covers several columns or rows leaves the others of them empty.
    """
    rows, loose = [], Node("div")
    for part in _parts(node):
        if isinstance(part, Node) and part.tag == "tr":
            if not part.hidden:
                rows.append(part)
        else:
            loose.children.append(part)
    cells = _placed(rows)
    begins = sorted({at for row in cells for at in row})
    column = {at: n for n, at in enumerate(begins)}  # columns in which no cell begins take no room
    widths = [0] * len(begins)
    sized = [(bisect_left(begins, at + columns) - column[at], column[at], len(text)) for row in cells for at, (text, columns) in row.items()]
    for covered, first, size in sorted(sized):  # a wide cell makes its last column wider where it must
        last = first + covered - 1
        widths[last] = max(widths[last], size - sum(widths[first:last]) - 2 * (last - first))
    places = [0, *accumulate(width + 2 for width in widths)]
    lines = []
    for row in cells:
        line = ""
        for at, (text, _) in sorted(row.items()):
            line = line.ljust(places[column[at]]) + text
        lines.append(line.rstrip())
    return [*layout(loose), *(line for line in lines if line)]


def _walk(node: Node, out: _Lines) -> None:
    number = node.start
    for child in node.children:
        if isinstance(child, str):
            out.add(child)
        elif child.hidden:
            continue
        elif child.tag == "br":
            out.end_line()
        elif child.tag in BLOCKS:
            apart = child.tag in PARAGRAPHS and node.tag != "li"
            out.end_line(apart)
            if child.tag == "table":
                out.put(_table(child))
            elif child.tag == "pre":
                out.put(_verbatim(child).strip("\n").split("\n"))
            elif child.tag == "li":
                mark = f"{number}. " if node.tag == "ol" else "- "
                number += 1
                if lines := layout(child):
                    out.put([(mark if n == 0 else " " * len(mark) if line else "") + line for n, line in enumerate(lines)])
            else:
                _walk(child, out)
            out.end_line(apart)
        else:
            _walk(child, out)


def _verbatim(node: Node) -> str:
    return "".join(c if isinstance(c, str) else "\n" if c.tag == "br" else "" if c.hidden else _verbatim(c) for c in node.children)


def layout(node: Node) -> list[str]:
    """The visible text below ``node`` as lines."""
    out = _Lines()
    _walk(node, out)
    out.end_line()
    return out.lines


def render(html: str) -> str:
    """The visible text of a page."""
    builder = TreeBuilder()
    end = html.rfind(">") + 1  # no tag ends after this, so the rest is text
    builder.feed(html[:end])
    if not builder.rawdata.startswith("<!--"):  # an open comment hides the rest
        builder.close()
        builder.handle_data(unescape(html[end:].partition("<!--")[0]))
    return "\n".join(layout(builder.root))


def extract_text(pages: DataFrame, html: str = "html", output: str = "text") -> DataFrame:
    """Replace the column ``html`` by ``output``, the page's visible text; other columns stay.

    ``output`` must be a new name or that of ``html``, so that no other column is lost.
    """
    if output != html and output.lower() in map(str.lower, pages.columns):
        raise ValueError(f"the pages have a column {output} already: name another for the text")
    names = [*(c for c in pages.columns if c not in (html, output)), html]
    rows = pages.select(*names)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [render(t.as_py()) if t.is_valid else None for t in batch.column(len(names) - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*names[:-1], output])

    schema = rows.withColumnRenamed(html, output).withColumn(output, F.col(output).cast("string")).schema
    return rows.mapInArrow(convert, schema)
