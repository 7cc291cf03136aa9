"""Extract the text a browser would display from HTML, formatted as blocks, lists and aligned tables."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from hedgerow.llm.batches import with_kernel_columns
from hedgerow.llm.expressions import normalize_text
from hedgerow.llm.html_style import HIDDEN_CSS_VALUES, StyleSheet
from hedgerow.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    TABLE_PARTS,
    Element,
    parse_html,
)

# From the browser default style sheet: elements that are never rendered, preserve whitespace, or have margins.
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe noembed noframes noscript rp script style template title video".split()
)
_PREFORMATTED = frozenset("listing pre textarea xmp".split())
_MARGIN_TAGS = (
    HEADINGS
    | LISTS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
_LINE_BREAKING_TAGS = BLOCKS | TABLE_PARTS | {"option", "textarea"}

_WHITE_SPACE = " \t\n\f"
_UNCOLLAPSED_SPACE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")

# Cells and columns beyond these limits are written in full but do not widen others, to avoid excessive padding.
_MAX_COLUMN_WIDTH = 60
_MAX_SPANNED_COLUMNS = 32


def extract_text(pages: DataFrame) -> DataFrame:
    """Append the ``title`` and visible ``text`` of each full ``html`` page, replacing any columns with those names.

    Blocks start on a new line, and paragraphs, headings, lists and tables are separated by a blank line. List items get
    bullets or numbers and are indented by depth. Table cells are padded into columns separated by `` | ``.
    Scripts, styles, comments, closed dialogs and details are excluded, as is anything hidden by the ``hidden``
    attribute, an inline style or a simple rule in an embedded style sheet. External style sheets are not fetched.
    Navigation and footers are kept because they are visible.

    A null or empty page produces empty text. The title is null if missing; if there are several, the first is used.
    Rows are rendered independently with no shuffle, so duplicates are preserved, other columns may be null, and empty
    input gives empty output.
    """

    def render_batch(html_batch: pa.Array) -> list:
        return list(zip(*map(render_html, html_batch.to_pylist())))

    return with_kernel_columns(
        pages, normalize_text("html"), render_batch, "title string, text string"
    )


def render_html(markup: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    root = parse_html(markup)
    layout = _TextLayout(StyleSheet(_iter_raw_texts(root, "style")))
    layout.render(root, _InheritedStyle())
    titles = (" ".join(title.split()) for title in _iter_raw_texts(root, "title"))
    return next(titles, None), "\n".join(layout.lines())


class _InheritedStyle(NamedTuple):
    """Style properties that an element inherits from its parent."""

    visible: bool = True
    preformatted: bool = False


class _TextLayout:
    """Text layout buffer. Line breaks and spaces are deferred until the next write so that adjacent ones collapse."""

    def __init__(self, sheet: StyleSheet):
        self._sheet = sheet
        self._pieces: list[str] = []
        self._breaks, self._space = 0, False
        self._indent, self._first_line_indent = "", ""
        self._item_numbers: list[int | None] = []

    def lines(self) -> list[str]:
        return [line.rstrip(" ") for line in "".join(self._pieces).split("\n")]

    def render(self, node: Element | str, style: _InheritedStyle) -> None:
        if isinstance(node, str):
            if style.visible:
                (
                    self._write_lines(node.split("\n"))
                    if style.preformatted
                    else self._write_flowing(node)
                )
            return
        declarations = self._sheet.declarations(node)
        if _is_hidden(node, declarations):
            return
        style = _inherit_style(style, node, declarations)
        margin = self._margin(node.tag, declarations.get("display", ""))
        self._breaks = max(self._breaks, margin)
        self._render_content(node, style)
        self._breaks = max(self._breaks, margin)

    def _margin(self, tag: str, display: str) -> int:
        """Return the number of line breaks before and after an element."""
        if display.startswith("inline"):
            return 0
        if tag in _MARGIN_TAGS:
            return 1 if tag in LISTS and self._item_numbers else 2
        return int(
            tag in _LINE_BREAKING_TAGS
            or display in ("block", "flex", "grid", "list-item", "table")
        )

    def _render_content(self, element: Element, style: _InheritedStyle) -> None:
        tag = element.tag
        attributes = element.attributes
        children = element.children
        if tag == "br":
            self._breaks += 1
        elif tag == "input":
            if attributes.get("type", "").lower() not in (
                "checkbox",
                "hidden",
                "password",
                "radio",
            ):
                self.render(f" {attributes.get('value', '')} ", style)
        elif tag == "table":
            self._render_table(element, style)
        elif tag in LISTS:
            self._item_numbers.append(
                _parse_int_attribute(element, "start", 1) if tag == "ol" else None
            )
            self._render_indented(children, style, "")
            self._item_numbers.pop()
        elif tag == "li":
            self._render_indented(children, style, self._item_marker(element))
        elif tag in ("blockquote", "dd"):
            self._render_indented(children, style, "  ")
        else:
            is_collapsed = tag == "details" and "open" not in attributes
            for child in children:
                if (
                    not is_collapsed
                    or isinstance(child, Element)
                    and child.tag == "summary"
                ):
                    self.render(child, style)

    def _item_marker(self, item: Element) -> str:
        if not self._item_numbers or self._item_numbers[-1] is None:
            return "* "
        number = _parse_int_attribute(item, "value", self._item_numbers[-1])
        self._item_numbers[-1] = number + 1
        return f"{number}. "

    def _render_indented(
        self, children: list, style: _InheritedStyle, marker: str
    ) -> None:
        """Render the children with ``marker`` before the first line and a hanging indent of the same width."""
        outer_indent = self._indent
        self._indent, self._first_line_indent = (
            outer_indent + " " * len(marker),
            self._first_line_indent + marker,
        )
        for child in children:
            self.render(child, style)
        self._indent, self._first_line_indent = (
            outer_indent,
            self._first_line_indent[: len(outer_indent)],
        )

    def _render_table(self, table: Element, style: _InheritedStyle) -> None:
        rows: list[list[_Cell]] = []
        self._gather_rows(table, style, rows)
        self._breaks = max(self._breaks, 1)
        cells = [cell for row in rows for cell in row]
        if any("" in cell.lines[1:] for cell in cells):
            # Multi-paragraph cells indicate a layout table. Stack them so their sentences do not interleave.
            for cell in cells:
                self._breaks = max(self._breaks, 2)
                self._write_lines(cell.lines)
        else:
            self._write_lines(list(_format_table(rows)))

    def _gather_rows(
        self, parent: Element, style: _InheritedStyle, rows: list[list["_Cell"]]
    ) -> None:
        """Render each cell separately into ``rows``. Captions and content outside cells go before the table."""
        for child in parent.children:
            if isinstance(child, str) or not (
                child.tag in CELLS | ROW_GROUPS or child.tag in ("form", "tr")
            ):
                self.render(child, style)
            elif not _is_hidden(child, declarations := self._sheet.declarations(child)):
                child_style = _inherit_style(style, child, declarations)
                if child.tag == "tr" or not rows:
                    rows.append([])
                if child.tag in CELLS:
                    cell_layout = _TextLayout(self._sheet)
                    cell_layout.render(child, child_style)
                    colspan = min(
                        max(_parse_int_attribute(child, "colspan", 1), 1),
                        _MAX_SPANNED_COLUMNS,
                    )
                    rows[-1].append(
                        _Cell(
                            cell_layout.lines(),
                            colspan,
                            _parse_int_attribute(child, "rowspan", 1),
                        )
                    )
                else:
                    self._gather_rows(child, child_style, rows)

    def _write_flowing(self, text: str) -> None:
        self._space |= text.startswith(tuple(_WHITE_SPACE))
        if stripped := text.strip(_WHITE_SPACE):
            self._write(_UNCOLLAPSED_SPACE.sub(" ", stripped))
            self._space = text.endswith(tuple(_WHITE_SPACE))

    def _write_lines(self, lines: list[str]) -> None:
        for index, line in enumerate(lines):
            # A leading line break is already included in the block's margin.
            self._breaks += (
                index > 1 or index == 1 and not (lines[0] == "" and self._breaks > 1)
            )
            if line:
                self._write(line)

    def _write(self, text: str) -> None:
        if not self._pieces:
            self._pieces.append(self._first_line_indent)
        elif self._breaks:
            self._pieces.append("\n" * self._breaks + self._first_line_indent)
        elif self._space:
            self._pieces.append(" ")
        self._pieces.append(text)
        self._breaks, self._space, self._first_line_indent = 0, False, self._indent


class _Cell(NamedTuple):
    lines: list[str]
    columns: int
    rows: int


def _format_table(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield a table's aligned lines. A spanning cell is written in its first grid slot and leaves the rest blank."""
    grid = []
    widths = defaultdict(int)
    occupied_until = {}
    for row_idx, row in enumerate(rows):
        slots: list[list[str]] = []
        for cell in row:
            while occupied_until.get(len(slots), 0) > row_idx:
                slots.append([])
            column = len(slots)
            widths[column] = max(
                widths[column],
                min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH),
            )
            spanned = range(column, min(column + cell.columns, _MAX_SPANNED_COLUMNS))
            occupied_until |= dict.fromkeys(spanned, row_idx + cell.rows)
            slots += [cell.lines if spanned else [" ".join(cell.lines)]] + [[]] * (
                len(spanned) - 1
            )
        grid.append(slots)
    for slots in grid:
        for line in range(max(map(len, slots), default=0)):
            texts = [
                "".join(lines[line : line + 1])
                for lines in slots[: _MAX_SPANNED_COLUMNS if line else None]
            ]
            while texts and not texts[-1]:
                texts.pop()
            if texts:
                yield " | ".join(
                    text + " " * (widths[column] - _display_width(text))
                    for column, text in enumerate(texts)
                )


def _display_width(text: str) -> int:
    """Return the number of columns that ``text`` occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _is_hidden(element: Element, declarations: dict[str, str]) -> bool:
    if (
        element.tag in _NON_RENDERED_TAGS
        or element.tag == "dialog"
        and "open" not in element.attributes
    ):
        return True
    return (
        declarations.get("display", "none" if "hidden" in element.attributes else "")
        == "none"
    )


def _inherit_style(
    style: _InheritedStyle, element: Element, declarations: dict[str, str]
) -> _InheritedStyle:
    if "visibility" in declarations:
        style = style._replace(
            visible=declarations["visibility"] not in HIDDEN_CSS_VALUES["visibility"]
        )
    if "white-space" in declarations or element.tag in _PREFORMATTED:
        style = style._replace(
            preformatted=declarations.get("white-space", "pre").startswith("pre")
        )
    return style


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _iter_raw_texts(element: Element, tag: str) -> Iterator[str]:
    """Yield the text of the page's titles or style sheets, skipping those limited to print or specific screens."""
    for child in element.children:
        if isinstance(child, str) or child.tag in ("svg", "template"):
            continue
        if child.tag != tag:
            yield from _iter_raw_texts(child, tag)
        elif child.attributes.get("media", "").strip().lower() in ("", "all", "screen"):
            yield "".join(child.children)
