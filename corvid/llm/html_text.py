"""Visible text of HTML pages, laid out as a browser would: blocks, lists and aligned table cells.

Start tags open elements of a tree and close what HTML lets authors leave open (a
new ``li`` ends the last one, a block ends a paragraph).  An element renders itself
into lines when it closes and hands them to the element around it, so pages may be
nested to any depth.

What is hidden follows the page's own ``style`` attributes and elements, as far as these name
a tag, class or id without regard to the elements around it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = set("head script style title template noscript noembed noframes iframe object audio video canvas svg datalist".split())
IN_HEAD = set("head title meta link style script base noscript template".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure fieldset menu".split())
BLOCKS = SPACED | set(
    "html body div section article header footer nav main aside form address figcaption li dt dd hr details summary "
    "center dialog search legend option optgroup caption thead tbody tfoot tr td th".split()
)
#: Elements that a start tag ends, and those that it doesn't look beyond.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}), "optgroup": ({"optgroup", "option"}, {"select"}),
} | {t: ({"thead", "tbody", "tfoot", "caption"}, {"table"}) for t in ("thead", "tbody", "tfoot")}
ENDS_PARAGRAPH = BLOCKS - {"html", "body", "option", "optgroup", "td", "th", "tr", "thead", "tbody", "tfoot", "caption"}
PARAGRAPH_SCOPE = {"td", "th", "table", "caption", "button", "object", "template", "html"}

TOKEN = re.compile(
    r"<!--(?:>|->|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?)*+)(?:>|\Z)", re.S
)
ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"']+))?")
STYLE = re.compile(r"<style(?=[\s/>])[^>]*>(.*?)(?:</style|\Z)", re.S | re.I)
RULE = re.compile(r"(@[^{}]*\{(?:[^{}]*\{[^{}]*\})*[^{}]*\})|([^{}]*)\{([^{}]*)\}")
SELECTOR = re.compile(r"([a-zA-Z][\w-]*|\*)?((?:[.#][\w-]+)*)")
SHOWN = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)\s*(!\s*important)?", re.I)
#: Marks a line whose white space stays as it is.
KEPT = "\x00"
#: Longer lines of a cell are wrapped at white space if another cell follows, as a browser does.
CELL_WIDTH = 60
#: The most columns and rows that HTML lets a cell span.
MOST_COLUMNS, MOST_ROWS = 1_000, 65_534


@dataclass
class Cell:
    lines: list[str]
    columns: int
    rows: int


class Styles:
    """Which elements a page's style rules show or hide."""

    def __init__(self, html: str):
        #: Declarations by a part of the selector (a class, an id, or the tag), with the selector's other parts.
        self.rules: dict[str, list[tuple[int, int, set[str], str]]] = {}
        for sheet in STYLE.findall(html):
            for order, (_, selectors, declarations) in enumerate(RULE.findall(re.sub(r"/\*.*?(?:\*/|\Z)", " ", sheet, flags=re.S))):
                if SHOWN.search(declarations):
                    for selector in selectors.split(","):
                        if (found := SELECTOR.fullmatch(selector.strip())) and found[0]:
                            parts = {*re.findall(r"[.#][\w-]+", found[2]), *([found[1].lower()] if found[1] else [])} - {"*"}
                            rank = sum(100 if p[0] == "#" else 10 if p[0] == "." else 1 for p in parts)
                            self.rules.setdefault(max(parts, default="*"), []).append((rank, order, parts, declarations))

    def of(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """``display`` and ``visibility`` of an element, as far as anything sets them; the last and most important rule wins."""
        found = [(-1, 0, "display:none")] if "hidden" in attributes else []
        if self.rules:
            own = {tag, *(f".{c}" for c in attributes.get("class", "").split()), "#" + attributes.get("id", "")}
            found += [(rank, i, d) for part in (*own, "*") for rank, i, parts, d in self.rules.get(part, ()) if parts <= own]
        found.sort()
        values, important = {}, set()
        for declarations in (*(d for *_, d in found), attributes.get("style", "")):
            for name, value, urgent in SHOWN.findall(declarations):
                name = name.lower()
                if urgent or name not in important:
                    values[name] = value.lower()
                    important |= {name} if urgent else set()
        return values


def _span(attributes: dict[str, str], name: str, most: int) -> int:
    value = attributes.get(name, "")
    return min(int(value), most) if re.fullmatch(r"[1-9]\d{0,8}", value) else most if name == "rowspan" and value == "0" else 1


class Element:
    """An open element; blocks gather ``lines``, inline elements write to the block around them.

    A ``gone`` element is left out with all it holds.  In an unseen one (``hidden``), elements may be visible again.
    """

    def __init__(self, tag: str, attributes: dict[str, str], parent: Element | None, styles: dict[str, str]):
        self.tag = tag
        self.block = self if tag in BLOCKS or parent is None else parent.block
        self.gone = tag in UNSEEN or styles.get("display") == "none" or parent is not None and parent.gone
        seen = styles.get("visibility", "inherit")
        self.unseen = parent is not None and parent.unseen if seen in ("inherit", "unset") else seen in ("hidden", "collapse")
        self.hidden = self.gone or self.unseen
        self.keeps_space = tag in ("pre", "textarea", "xmp") or parent is not None and parent.keeps_space
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.rows: list[list[Cell]] = []
        self.gap = False
        start = attributes.get("start", "")
        self.number = int(start) if re.fullmatch(r"-?\d{1,9}", start) else 1
        value = attributes.get("value", "")
        self.value = int(value) if re.fullmatch(r"-?\d{1,9}", value) else None
        self.spans = _span(attributes, "colspan", MOST_COLUMNS), _span(attributes, "rowspan", MOST_ROWS)

    def end_line(self) -> None:
        """Move the inline text so far into lines, with a blank line before it if one is due."""
        text = "".join(self.inline)
        self.inline.clear()
        self.add([
            x.replace(KEPT, "").rstrip() if KEPT in x else re.sub(" {2,}", " ", x).strip(" ") for x in text.split("\n")
        ])

    def add(self, lines: list[str], spaced: bool = False) -> None:
        while lines and not lines[0]:
            lines = lines[1:]
        while lines and not lines[-1]:
            lines = lines[:-1]
        if lines:
            self.lines += [""] * bool(self.lines and (self.gap or spaced)) + lines
            self.gap = spaced


def _placed(rows: list[list[Cell]]) -> list[dict[int, list[str]]]:
    """The lines of each row's cells by column; cells of earlier rows may reach into a row."""
    placed, taken = [], {}
    for row in rows:
        taken = {column: left - 1 for column, left in taken.items() if left > 1}
        lines, column = {}, 0
        for cell in row:
            while column in taken:
                column += 1
            lines[column] = cell.lines
            if cell.rows > 1:
                taken |= dict.fromkeys(range(column, column + cell.columns), cell.rows)
            column += cell.columns
        placed.append(lines)
    return placed


def _wrapped(line: str) -> list[str]:
    """Pieces of a line that fit in a cell; a longer word stays whole."""
    indent = re.match(r" *", line)[0]
    return re.findall(rf"\S.{{0,{CELL_WIDTH - 1}}}(?=\s|\Z)|\S+", line) if len(line) > CELL_WIDTH else [indent + line[len(indent):]]


def aligned(rows: list[list[Cell]]) -> list[str]:
    """The rows of a table: every column as wide as its widest cell, two spaces apart, cells of several lines side by side."""
    placed = [row for row in _placed(rows) if any(map(any, row.values()))]
    widths = dict.fromkeys(sorted({column for row in placed for column in row}), 0)
    for row in placed:
        last = max(column for column, lines in row.items() if any(lines))
        for column, lines in row.items():
            if column < last:
                row[column] = [piece for line in lines for piece in _wrapped(line)]
            widths[column] = max(widths[column], *(min(len(x), CELL_WIDTH) for x in row[column]), 0)
    starts, start = {}, 0
    for column, width in widths.items():
        starts[column], start = start, start + width + 2
    found = []
    for row in placed:
        for pieces in zip_longest(*row.values(), fillvalue=""):
            line = ""
            for column, piece in zip(row, pieces):
                if piece:
                    line = (line + "  " if len(line) + 2 > starts[column] and line else line.ljust(starts[column])) + piece
            found.append(line.rstrip())
    return found


def _close(element: Element, parent: Element) -> None:
    """Render a closed block into the block around it."""
    if element.block is not element:
        return
    element.end_line()
    around, tag, lines = parent.block, element.tag, element.lines
    if element.gone:
        return
    if tag in ("tr", "thead", "tbody", "tfoot") and not lines:
        around.rows += element.rows
        return
    if element.rows:
        lines = lines + aligned(element.rows)
    if tag in ("td", "th"):
        if not around.rows:
            around.rows.append([])
        around.rows[-1].append(Cell(lines, *element.spans))
        return
    around.end_line()
    if tag == "li" and element.value is not None:
        around.number = element.value
    if tag == "li" and lines:
        mark = f"{around.number}. " if around.tag == "ol" else "- "
        around.number += 1
        lines = [mark + lines[0], *(" " * len(mark) * bool(x) + x for x in lines[1:])]
    elif tag in ("dd", "blockquote"):
        lines = ["  " * bool(x) + x for x in lines]
    nested = tag in ("ul", "ol", "menu") and around.tag == "li"
    around.add(lines, tag in SPACED and not nested)


def visible_text(html: str) -> str:
    """The text a reader of the page sees."""
    styles, stack, is_open = Styles(html), [Element("html", {}, None, {})], Counter()

    def close_to(depth: int) -> None:
        while len(stack) > depth:
            is_open[stack[-1].tag] -= 1
            _close(stack.pop(), stack[-1])

    def close_open(tags: set[str], scope: set[str]) -> None:
        if not any(is_open[t] for t in tags):
            return None
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                return close_to(depth)
            if stack[depth].tag in scope:
                return None

    def write(text: str) -> None:
        top = stack[-1]
        if text.strip() and top.tag == "head":
            close_to(len(stack) - 1)
            top = stack[-1]
        if not top.hidden and text:
            text = unescape(text).replace(KEPT, "")
            if top.keeps_space:
                top.block.inline.append(KEPT + text.replace("\r\n", "\n").replace("\n", f"\n{KEPT}"))
            else:
                top.block.inline.append(re.sub(r"[ \t\n\r\f]+", " ", text))

    at = 0
    while token := TOKEN.search(html, at):
        write(html[at:token.start()])
        at = token.end()
        if token[2] is None:
            continue
        tag = token[2].lower()
        if token[1]:
            if tag not in ("html", "body"):
                close_open({tag}, {"table"} if tag not in ("table", "html") else set())
            continue
        if tag in ("html", "body"):
            close_open({"head"}, set())
            continue
        if stack[-1].tag == "head" and tag not in IN_HEAD:
            close_to(len(stack) - 1)
        if tag in ENDS_PARAGRAPH:
            close_open({"p"}, PARAGRAPH_SCOPE)
        if tag in ENDS:
            close_open(*ENDS[tag])
        if tag == "br":
            stack[-1].block.inline.append("" if stack[-1].hidden else "\n")
        elif tag == "hr":
            stack[-1].block.end_line()
        elif tag not in VOID:
            attributes = {}
            if len(token[3]) > 1:
                attributes = {k.lower(): unescape(v.strip("\"'")) for k, v in reversed(ATTRIBUTE.findall(token[3]))}
            stack.append(Element(tag, attributes, stack[-1], styles.of(tag, attributes)))
            is_open[tag] += 1
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(html, at)
                write(html[at:end.start() if end else len(html)])
                at = end.start() if end else len(html)
    write(html[at:])
    close_to(1)
    stack[0].end_line()
    return "\n".join(stack[0].lines + aligned(stack[0].rows))


def extract_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` with the visible text of each page in ``text_column`` instead of its HTML.

    Hidden elements, scripts, styles and the head are left out; nothing else is.
    Paragraphs and headings stand between blank lines, list items carry a mark, and
    the cells of a table are aligned.  Broken markup never fails.  A null page has
    an empty text.  A column named like the new one is replaced; repeated rows stay,
    and an empty table gives an empty one.
    """
    kept = pages.drop(*{text_column} - {html_column})

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [visible_text(h.as_py() or "") for h in batch.column(html_column)]
            yield batch.drop_columns([html_column]).append_column(text_column, pa.array(texts, pa.string()))

    others = [f for f in kept.schema if f.name != html_column]
    return kept.mapInArrow(render, StructType([*others, StructField(text_column, StringType())]))
