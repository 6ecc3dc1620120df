"""Read one statistics table out of one stored HTML page.

This is the per-page helper that the extraction job runs inside Spark tasks
(see ``hoopframe.operators.extract``); it depends on the standard library
only.  It builds a small element tree with the standard ``html.parser``
tokenizer, tolerating what real pages do: unclosed ``<td>``/``<tr>``/``<p>``,
entities, large inline scripts and markup hidden in comments (which is never
searched, because comments are not elements).

Rules, in order:

1. Optionally the first ``<tr>`` of the page whose class list holds
   ``over_header`` is removed, wherever it is.
2. Every ``<tr>`` of the page whose class list holds ``thead`` is removed;
   the ``<thead>`` element itself stays.
3. The first element whose id equals the target id is located; the table is
   the first ``<table>`` at or under it.
4. Header rows are the ``<thead>`` rows, else the leading body rows made only
   of ``<th>`` cells.  Data rows are the body rows, then the footer rows.
5. Cell text drops ``display:none`` content, ``<script>`` and ``<style>``;
   ``<br>`` and whitespace runs become one space; the text is trimmed and
   empty text is None.  Hidden cells and rows keep their place without text.
   ``colspan``/``rowspan`` copy text into all covered cells of the same
   section; a ``rowspan`` that reaches past the last row adds rows.  Short
   rows are padded with None.
   A table of more than ``MAX_CELLS`` cells, which only a senseless span can
   give, is not laid out and counts as not found.
6. Names: a single header row gives its texts, ``Unnamed: i`` where blank;
   several rows join their non-blank texts with ``_``; no header row gives
   ``0``, ``1``, ...  A repeated name gets ``.1``, ``.2``, ...
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import takewhile

VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SECTION_TAGS = ("thead", "tbody", "tfoot")
CELL_TAGS = ("td", "th")
TABLE_PARTS = frozenset(("table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption", "colgroup"))
SKIPPED_TEXT_TAGS = frozenset(("script", "style", "template"))

#: The reader gives up on a table that its spans blow up beyond this.
MAX_CELLS = 5_000_000

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_SPACES = re.compile(r"\s+")


class TableTooLarge(ValueError):
    """The spans of a table cover more than ``MAX_CELLS`` cells."""


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def iter(self):
        """All elements at or under this one, in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            for child in reversed(node.children):
                if isinstance(child, Element):
                    stack.append(child)

    def detach(self) -> None:
        if self.parent is not None:
            self.parent.children = [c for c in self.parent.children if c is not self]
            self.parent = None


class _TreeBuilder(HTMLParser):
    """Element tree with the implied end tags that table markup relies on."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]
        self.comments: list[str] = []

    # -- helpers ---------------------------------------------------------
    def _find_open(self, wanted, stop) -> int:
        """Index in the stack of the innermost open element in ``wanted``, not crossing ``stop``."""
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in wanted:
                return i
            if tag in stop:
                return -1
        return -1

    def _close_to(self, index: int) -> None:
        if index > 0:
            del self.stack[index:]

    def _implied_close(self, tag: str) -> None:
        if tag in CELL_TAGS:
            self._close_to(self._find_open(CELL_TAGS, ("tr", "table")))
        elif tag == "tr":
            self._close_to(self._find_open(("tr",), ("table", "thead", "tbody", "tfoot")))
        elif tag in SECTION_TAGS:
            self._close_to(self._find_open(SECTION_TAGS, ("table",)))
        elif tag == "p":
            self._close_to(self._find_open(("p",), ("table", "td", "th", "div")))

    # -- tokenizer callbacks ----------------------------------------------
    def _open(self, tag: str, attrs, self_closing: bool) -> None:
        values: dict = {}
        for key, value in attrs:
            values.setdefault(key, "" if value is None else value)
        self._implied_close(tag)
        parent = self.stack[-1]
        element = Element(tag, values, parent)
        parent.children.append(element)
        if tag not in VOID_TAGS and not self_closing:
            self.stack.append(element)

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, False)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, tag in VOID_TAGS)

    def handle_endtag(self, tag):
        if tag in TABLE_PARTS:
            index = self._find_open((tag,), () if tag == "table" else ("table",))
        else:
            index = self._find_open((tag,), ("table", "td", "th"))
        self._close_to(index)

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def handle_comment(self, data):
        self.comments.append(data)

    def parse_html_declaration(self, i):
        # Browsers read every marked section, such as <![endif]>, as a comment.
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)


def parse_html(html: str) -> Element:
    return _parse(html).root


def _parse(html: str) -> _TreeBuilder:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder


# ----------------------------------------------------------------------------
# Cells and rows


def _hidden(element: Element) -> bool:
    return bool(_HIDDEN_STYLE.search(element.attrs.get("style") or ""))


def cell_text(cell: Element) -> str | None:
    """The text of a cell; a hidden cell, or one in a hidden row, has none."""
    if cell.parent is not None and cell.parent.tag == "tr" and _hidden(cell.parent):
        return None
    parts: list[str] = []
    stack: list = [cell]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            parts.append(node)
        elif node.tag == "br":
            parts.append(" ")
        elif node.tag not in SKIPPED_TEXT_TAGS and not _hidden(node):
            stack.extend(reversed(node.children))
    text = _SPACES.sub(" ", "".join(parts)).strip()
    return text or None


def _span(cell: Element, name: str) -> int:
    raw = (cell.attrs.get(name) or "").strip()
    try:
        value = int(raw) if raw else 1
    except ValueError:
        digits = re.match(r"\d+", raw)
        value = int(digits.group()) if digits else 1
    return max(value, 1)


def table_rows(table: Element) -> list[tuple[str, Element]]:
    """(section, tr) pairs of this table in document order, nested tables excluded."""
    rows: list[tuple[str, Element]] = []
    stack = [(child, "tbody") for child in reversed(table.children)]
    while stack:
        node, section = stack.pop()
        if not isinstance(node, Element) or node.tag == "table":
            continue
        if node.tag == "tr":
            rows.append((section, node))
        else:
            inner = node.tag if node.tag in SECTION_TAGS else section
            stack.extend((child, inner) for child in reversed(node.children))
    return rows


def _header_rows(sections: dict[str, list[Element]]) -> list[Element]:
    """The rows of the table's head, else the leading body rows made only of header cells."""
    if sections["thead"]:
        return sections["thead"]
    leading = takewhile(lambda tr: row_cells(tr) and all(c.tag == "th" for c in row_cells(tr)), sections["tbody"])
    return list(leading)


def _sections(table: Element) -> dict[str, list[Element]]:
    sections: dict[str, list[Element]] = {"thead": [], "tbody": [], "tfoot": []}
    for section, tr in table_rows(table):
        sections[section].append(tr)
    return sections


def row_cells(tr: Element) -> list[Element]:
    return [c for c in tr.children if isinstance(c, Element) and c.tag in CELL_TAGS]


def expand_spans(rows: list[list[tuple[str | None, int, int]]]) -> list[list[str | None]]:
    """Lay out one section's cells on a grid, copying spanned text.

    Each row is a list of ``(text, rowspan, colspan)``.  Text carried down by
    a rowspan takes the first free position at or after its column; carried
    text that is still due after a row ends is placed at the row's end, and
    rows that exist only because of a rowspan are emitted after the section.
    """
    grid: list[list[str | None]] = []
    placed = 0

    def count(cells: int) -> None:
        nonlocal placed
        placed += cells
        if placed > MAX_CELLS:
            raise TableTooLarge

    carried: list[tuple[int, str | None, int]] = []  # (column, text, rows still due)
    for cells in rows:
        line: list[str | None] = []
        due = sorted(carried, key=lambda item: item[0])
        next_carried: list[tuple[int, str | None, int]] = []

        def place_due(up_to: int) -> None:
            while due and due[0][0] <= up_to:
                _, text, left = due.pop(0)
                if left > 1:
                    next_carried.append((len(line), text, left - 1))
                line.append(text)

        for text, rowspan, colspan in cells:
            place_due(len(line))
            count(colspan)
            for _ in range(colspan):
                if rowspan > 1:
                    next_carried.append((len(line), text, rowspan - 1))
                line.append(text)
        place_due(1 << 30)
        grid.append(line)
        carried = next_carried
    while carried:
        count(len(carried))
        line = []
        next_carried = []
        for _, text, left in sorted(carried, key=lambda item: item[0]):
            if left > 1:
                next_carried.append((len(line), text, left - 1))
            line.append(text)
        grid.append(line)
        carried = next_carried
    return grid


def column_names(header: list[list[str | None]], width: int) -> list[str]:
    if not header:
        names = [str(i) for i in range(width)]
    elif len(header) == 1:
        row = header[0]
        names = [(row[i] if i < len(row) and row[i] else f"Unnamed: {i}") for i in range(width)]
    else:
        names = []
        for i in range(width):
            levels = [r[i] for r in header if i < len(r) and r[i]]
            names.append("_".join(levels) if levels else f"Unnamed: {i}")
    seen: set[str] = set()
    unique = []
    for name in names:
        if name in seen:
            k = 1
            while f"{name}.{k}" in seen:
                k += 1
            name = f"{name}.{k}"
        seen.add(name)
        unique.append(name)
    return unique


# ----------------------------------------------------------------------------
# One page


def _owner_table(element: Element) -> Element | None:
    node = element.parent
    while node is not None and node.tag != "table":
        node = node.parent
    return node


def extract_page(html: str, target_id: str, drop_first_over_header: bool = False, cells: bool = True) -> dict:
    """Everything the extraction job reports about one page.

    Returns a dict with ``found``, ``table_id``, ``n_body_rows`` (rows in the
    body and footer before any removal), ``removed`` (page-wide ``thead``
    rows), ``kept_rows``, ``had_over``, ``own`` (the first ``over_header``
    row belonged to the target table), ``header_levels`` (header rows left
    once that row is removed), ``columns`` and ``rows`` (lists of cell texts,
    rectangular).  Without ``cells`` the last two stay empty.
    """
    root = parse_html(html)
    elements = list(root.iter())
    target = next((e for e in elements if e.attrs.get("id") == target_id), None)
    table = None
    if target is not None:
        table = next((e for e in target.iter() if e.tag == "table"), None)

    trs = [e for e in elements if e.tag == "tr"]
    over = next((tr for tr in trs if "over_header" in tr.classes()), None)
    repeated = [tr for tr in trs if "thead" in tr.classes()]
    n_body_before = 0
    if table is not None:
        n_body_before = sum(1 for section, _ in table_rows(table) if section != "thead")

    own = over is not None and table is not None and _owner_table(over) is table
    if drop_first_over_header and over is not None:
        over.detach()
    header_levels = len(_header_rows(_sections(table))) if table is not None else 0
    for tr in repeated:
        tr.detach()

    result = {
        "found": table is not None,
        "table_id": table.attrs.get("id") if table is not None else None,
        "n_body_rows": n_body_before,
        "removed": len(repeated),
        "kept_rows": 0,
        "had_over": over is not None,
        "own": own,
        "header_levels": header_levels,
        "columns": [],
        "rows": [],
    }
    if table is None:
        return result

    sections = _sections(table)
    result["kept_rows"] = len(sections["tbody"]) + len(sections["tfoot"])
    if not cells:
        return result

    try:
        result["columns"], result["rows"] = lay_out(sections)
    except TableTooLarge:
        result["found"] = False
    return result


def lay_out(sections: dict[str, list[Element]]) -> tuple[list[str], list[list[str | None]]]:
    """The column names of a table and its data rows, all as long as the names."""
    head = _header_rows(sections)
    body = sections["tbody"] if sections["thead"] else sections["tbody"][len(head) :]

    def grid(trs: list[Element]) -> list[list[str | None]]:
        return expand_spans([[(cell_text(c), _span(c, "rowspan"), _span(c, "colspan")) for c in row_cells(tr)] for tr in trs])

    header = grid(head)
    data = grid(body) + grid(sections["tfoot"])
    width = max([len(r) for r in header] + [len(r) for r in data] + [0])
    if width * len(data) > MAX_CELLS:
        raise TableTooLarge
    return column_names(header, width), [r + [None] * (width - len(r)) for r in data]


# ----------------------------------------------------------------------------
# Tables found by what stands in their header


def find_by_header(html: str, needed: frozenset[str], known: frozenset[str], cells: bool = True) -> dict:
    """The table whose header has all ``needed`` names and the most ``known`` ones, whatever its id.

    Comments are read as markup too, because pages hide tables in them until a
    script shows them.  Of equally good tables one outside comments wins, then
    the first.  Rows of class ``thead`` are removed first, as in
    ``extract_page``.  Returns ``found, table_id, in_comment, n_known, n_rows``
    (body and footer rows) and ``columns, rows``, which stay empty without
    ``cells``.
    """
    page = _parse(html)
    roots = [(page.root, False)] + [(parse_html(c), True) for c in page.comments if "<table" in c.lower()]
    best = None
    for root, in_comment in roots:
        elements = list(root.iter())
        for tr in elements:
            if tr.tag == "tr" and "thead" in tr.classes():
                tr.detach()
        for table in elements:
            if table.tag != "table":
                continue
            sections = _sections(table)
            names = {cell_text(c) for tr in _header_rows(sections) for c in row_cells(tr)}
            if needed <= names and (best is None or len(known & names) > best[0]):
                best = len(known & names), table, in_comment, sections
    nothing = {"found": False, "table_id": None, "in_comment": None, "n_known": 0, "n_rows": 0, "columns": [], "rows": []}
    if best is None:
        return nothing
    n_known, table, in_comment, sections = best
    try:
        columns, rows = lay_out(sections) if cells else ([], [])
    except TableTooLarge:
        return nothing
    n_rows = len(sections["tbody"]) + len(sections["tfoot"])
    return {
        "found": True, "table_id": table.attrs.get("id"), "in_comment": in_comment, "n_known": n_known, "n_rows": n_rows,
        "columns": columns, "rows": rows,
    }
