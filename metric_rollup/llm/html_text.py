"""The visible text of web pages, laid out as a browser would show it.

A page is read into a tree: missing end tags are implied, stray ones ignored. Each element is laid
out when it ends, from what its children gave: blocks stand on lines of their own, paragraphs apart
by an empty line, list items behind their marker, and table cells in aligned columns. What a reader
can't see (scripts, hidden elements, closed dialogs) gives nothing; nothing visible is left out.

An empty page, and one without visible text, gives an empty text. A tag that the page's end cuts off
gives nothing, as in a browser.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metric_rollup.llm.frames import slices, take

#: Name and value of an attribute. A quote delimits a value only where the value begins.
ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+|(?=>))|(?!\s*+=))"""
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/>]*+)((?:[\s/]++|{ATTRIBUTE})*+)>|</?[a-z].*|<[!?/][^>]*+>?", re.A | re.I | re.S
)
ATTRIBUTES = re.compile(ATTRIBUTE, re.A)
#: Attributes that decide whether and where an element is seen.
TELLING = re.compile("hidden|style|open|span|start|value", re.A | re.I)
NUMBER = re.compile(r"\s*([-+]?\d{1,9})", re.A)
COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
DECLARATION = re.compile(r"""(?:^|;)\s*([-\w]+)\s*:((?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|\([^)]*(?:\)|\Z)|[^;])*+)""")
SPACE = re.compile(r"[ \t\n\r\f]+")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title iframe noembed noframes xmp".split())
UNSEEN = set(
    "head script style template title noscript iframe noembed noframes datalist object audio video canvas "
    "defs desc metadata symbol".split()
)
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure form fieldset hr".split())
#: Any other start tag ends an open head.
IN_HEAD = set("base link meta noframes noscript script style template title".split())
BLOCKS = APART | set(
    "html body address article aside center dd details dialog dir div dt figcaption footer header hgroup "
    "legend li main menu nav section summary caption search option optgroup text".split()
)
#: A start tag ends an open element of these kinds, but not beyond the element that holds them.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}),
} | dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption", "colgroup"}, {"table"}))
#: Elements that an end tag doesn't reach out of.
SCOPES = {"table", "td", "th", "caption", "template", "object"}


class Block(str):
    """Laid-out lines of their own; `apart` asks for an empty line around them."""

    apart = False


class Cell(str):
    """A laid-out table cell that takes up so many columns and rows."""

    columns = rows = 1


class Row(list):
    """The laid-out cells of a table row."""


class Element:
    """An open element: what its children gave so far.

    `unseen` takes all its children along; text that is only `blank` keeps its place, and a child
    can be visible again.
    """

    __slots__ = ("tag", "attributes", "unseen", "blank", "pre", "parts", "items")

    def __init__(self, tag: str, found: dict[str, str], unseen: bool = False, blank: bool = False, pre: bool = False):
        self.tag, self.attributes, self.unseen, self.blank, self.pre, self.parts = tag, found, unseen, blank, pre, []
        self.items = number(found, "start", 1) - 1


def number(found: dict[str, str], name: str, default: int) -> int:
    """The whole number that an attribute begins with."""
    match = NUMBER.match(found.get(name, ""))
    return int(match[1]) if match else default


def flow(parts: list) -> str:
    """Lay out text and blocks below each other."""
    out, line, gap = [], [], 0  # gap: line ends still due before what comes next

    def put(text: str, apart: bool) -> None:
        nonlocal gap
        if text:
            if out:
                out.append("\n" * max(gap, 2 if apart else 1))
            out.append(text)
            gap = 2 if apart else 1

    for part in [*parts, Block()]:
        if isinstance(part, Row):
            part = Block("  ".join(part))
        if isinstance(part, Block):
            if line:
                text = "".join(line)
                if "\0" not in text:
                    text = "\n".join(SPACE.sub(" ", x).strip(" ") for x in text.split("\1"))
                else:  # preformatted text stands between zero bytes
                    text = "".join(x if i % 2 else SPACE.sub(" ", x).replace("\1", "\n") for i, x in enumerate(text.split("\0")))
                put(text.strip("\n"), False)
                line = []
            put(part, part.apart)
        else:
            line.append(part)
    return "".join(out)


def table(parts: list) -> str:
    """Lay out rows with their cells in aligned columns, and whatever else stands in the table."""
    rows = [p for p in parts if isinstance(p, Row)]
    taken: dict[int, tuple[int, int]] = {}  # by first column: end and last row of cells that reach down
    places = []
    for i, row in enumerate(rows):
        places.append([])
        at = 0
        for cell in row:
            while at in taken and taken[at][1] >= i:
                at = taken[at][0]
            places[-1].append(at)
            if cell.rows > 1:
                taken[at] = at + cell.columns, i + cell.rows - 1
            at += cell.columns
    columns = sorted({at for row in places for at in row})
    widths: dict[tuple[int, int], int] = {}  # by first column and the next one after the cell
    for row, ats in zip(rows, places):
        for cell, at in zip(row, ats):
            span = bisect_left(columns, at), bisect_left(columns, at + cell.columns)
            widths[span] = max(widths.get(span, 0), *map(len, cell.split("\n")))
    starts = [0] * (len(columns) + 1)
    for (first, after), width in sorted(widths.items(), key=lambda x: x[0][::-1]):
        starts[after] = max(starts[after], starts[first] + width + 2)
    offset = dict(zip(columns, starts))
    out: list = []
    laid = iter(places)
    for part in parts:
        if isinstance(part, Row):
            lines: list[str] = []
            for cell, at in zip(part, next(laid)):
                for i, line in enumerate(cell.split("\n")):
                    lines += [""] * (i == len(lines))
                    if line:
                        lines[i] = lines[i].ljust(offset[at]) + line
            part = Block("\n".join(lines) if any(lines) else "")
        out.append(part)
    return flow(out)


def close(element: Element, parent: Element) -> None:
    """Lay out an element that ends and hand the result to its parent."""
    tag, parts = element.tag, element.parts
    if element.unseen:
        return
    if tag in ("td", "th"):
        if parent.tag == "tr":
            cell = Cell(flow(parts))
            cell.columns = min(max(number(element.attributes, "colspan", 1), 1), 1000)
            cell.rows = number(element.attributes, "rowspan", 1) or 65534  # zero: all rows below
            parent.parts.append(cell)
            return
        parts = [Block(flow(parts))]
    elif tag == "tr":
        parts = [p for p in parts if not isinstance(p, Cell)] + [Row(p for p in parts if isinstance(p, Cell))]
    elif tag in BLOCKS:
        text = table(parts) if tag == "table" else flow(parts)
        if tag == "li":
            parent.items = number(element.attributes, "value", parent.items + 1)
        if tag == "li" and text:
            mark = f"{parent.items}. " if parent.tag == "ol" else "- "
            text = mark + text.replace("\n", "\n" + " " * len(mark))
        elif tag in ("dd", "blockquote") and text:
            text = "  " + text.replace("\n", "\n  ")
        block = Block(text)
        block.apart = tag in APART and not (tag in ("ul", "ol") and parent.tag == "li")
        parts = [block]
    parent.parts += parts


def attributes(source: str) -> dict[str, str]:
    """The attributes in a start tag by lower-case name; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for attribute in ATTRIBUTES.findall(source):
        name, _, value = attribute[1:].partition("=")
        value = value.strip(" \t\n\r\f")
        found.setdefault((attribute[0] + name).rstrip().lower(), html.unescape(value[1:-1] if value[:1] in ("'", '"') else value))
    return found


def declarations(style: str) -> dict[str, str]:
    """The values that hold in a style attribute: the last of each property, or the last important one."""
    found: dict[str, str] = {}
    important = set()
    for name, value in DECLARATION.findall(COMMENT.sub(" ", style.lower())):
        value, mark, _ = value.partition("!")
        if mark or name not in important:
            found[name] = value.strip()
        if mark:
            important.add(name)
    return found


def opened_in(parent: Element, tag: str, source: str) -> Element:
    """The element that a start tag with these attributes opens."""
    found = attributes(source) if TELLING.search(source) else {}
    style = declarations(found["style"]) if "style" in found else {}
    unseen = (
        parent.unseen or tag in UNSEEN or "hidden" in found or style.get("display") == "none"
        or tag == "dialog" and "open" not in found
    )
    visibility = style.get("visibility", "inherit")
    blank = visibility in ("hidden", "collapse") or parent.blank and visibility not in ("visible", "initial")
    return Element(tag, found, unseen, blank, parent.pre or tag in ("pre", "textarea", "xmp"))


def visible_text(page: str) -> str:
    """The visible text of a page."""
    page = page.replace("\0", "�").replace("\1", "�").replace("\r\n", "\n")
    stack, opened, at = [Element("", {})], Counter(), 0

    def end(depth: int) -> None:
        while len(stack) > depth:
            opened[stack[-1].tag] -= 1
            close(stack.pop(), stack[-1])

    def text(chunk: str) -> None:
        if stack[-1].tag == "head" and chunk.strip(" \t\n\r\f"):
            end(len(stack) - 1)
        top = stack[-1]
        if chunk and not top.unseen and not top.blank and (top.tag not in ("table", "tr", "tbody", "thead", "tfoot", "ul", "ol") or not chunk.isspace()):
            chunk = html.unescape(chunk) if "&" in chunk else chunk
            if top.tag == "tr":
                chunk = Block(SPACE.sub(" ", chunk).strip())
            top.parts.append(f"\0{chunk}\0" if top.pre else chunk)

    while m := MARKUP.search(page, at):
        text(page[at:m.start()])
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            for depth in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[depth].tag == tag:
                    end(depth)
                    break
                if stack[depth].tag in SCOPES and tag not in ("table", "tr", "tbody", "thead", "tfoot"):
                    break
            continue
        if stack[-1].tag == "head" and tag not in IN_HEAD:
            end(len(stack) - 1)
        if tag in ENDS:
            ended, holder = ENDS[tag]
        elif tag in BLOCKS:
            ended, holder = {"p"}, SCOPES | {"li", "dd", "dt", "button", "svg"}
        else:
            ended, holder = (), ()
        depth = len(stack)
        for i in range(len(stack) - 1, 0, -1) if any(opened[t] for t in ended) else ():
            if stack[i].tag in holder:
                break
            if stack[i].tag in ended:
                depth = i
        end(depth)
        top = stack[-1]
        if tag == "br" and not top.unseen:
            top.parts.append("\0\n\0" if top.pre else "\1")
        elif tag in VOID or opened["svg"] and m[3].endswith("/"):
            if tag == "hr":
                top.parts.append(Block())
        else:
            opened[tag] += 1
            stack.append(opened_in(top, tag, m[3]))
            if tag in RAW:
                stop = re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.I).search(page, at)
                text(page[at:stop.start()])
                at = stop.end()
                end(len(stack) - 1)
    text(page[at:])
    end(1)
    return flow(stack[0].parts).replace("\xa0", " ")


@F.arrow_udf(T.StringType())
def page_text(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """`visible_text` of each page; null stays null."""
    for batch in pages:
        yield pa.array([None if p is None else visible_text(p) for part in slices(batch) for p in part], pa.string())


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the visible text of every page; a null page has null text."""
    return take(pages, "page_id", "url", "html").select("page_id", "url", page_text("html").alias("text"))


def pages_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of all pages."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
