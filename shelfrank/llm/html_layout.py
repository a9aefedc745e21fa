"""Render an HTML element tree as plain text with a browser-like layout."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from shelfrank.llm.html_tree import BLOCKS, HEADINGS, LISTS, PREFORMATTED, Element

# Elements that the user-agent stylesheet hides or replaces, and blocks with a default margin.
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "symbol template title video".split()
)
_MARGIN_TAGS = frozenset("blockquote dl figure hr p table".split()).union(
    HEADINGS, LISTS, PREFORMATTED
)
_BLOCK_LEVEL_TAGS = BLOCKS | {"caption", "legend", "option"}
_ROW_GROUP_ORDER = {"caption": 0, "thead": 1, "tbody": 2, "tfoot": 3}

# Cap padding to keep the output size proportional to the input. Text is never truncated.
_MAX_INDENT = 64
_MAX_COLUMN_WIDTH = 60
_MAX_ALIGNED_WIDTH = 400
_MAX_SPAN = 64

_COLUMN_GAP = 2
_SPACES = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")

# Children are rendered by trampolined generators, so deep nesting cannot overflow the call stack.
_Steps = Iterator["_Steps"]


def render_text(root: Element) -> str:
    """Render visible text with blocks on separate lines, list markers and aligned table columns."""
    buffer = _TextBuffer()
    stack = [_render_children(root, _RenderContext(buffer))]
    while stack:
        if (child_steps := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(child_steps)
    return "\n".join(buffer.finish())


class _TextBuffer:
    """A line buffer that collapses spaces and margins by deferring them until text follows."""

    def __init__(self):
        self.indent = 0
        self.marker = ""
        self._lines: list[str] = []
        self._parts: list[str] = []
        self._wants_space = self._wants_margin = False

    def write(self, text: str) -> None:
        text = _SPACES.sub(" ", text)
        self._wants_space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._put(stripped)
            self._wants_space = text.endswith(" ")

    def write_verbatim(self, text: str) -> None:
        for i, line in enumerate(text.split("\n")):
            if i:
                self.break_line()
            if line:
                self._put(line)

    def break_line(self) -> None:
        if self._parts or (self._lines and not self._wants_margin):
            self._lines.append("".join(self._parts).replace("\xa0", " ").rstrip())
        self._parts = []

    def end_block(self, with_margin: bool) -> None:
        if self._parts:
            self.break_line()
        self._wants_margin |= with_margin

    def finish(self) -> list[str]:
        self.end_block(False)
        non_empty = [i for i, line in enumerate(self._lines) if line]
        return self._lines[non_empty[0] : non_empty[-1] + 1] if non_empty else []

    def _put(self, text: str) -> None:
        if not self._parts:
            if self._wants_margin and self._lines and self._lines[-1]:
                self._lines.append("")
            self._parts.append(self.marker.rjust(min(self.indent, _MAX_INDENT)))
        elif self._wants_space:
            self._parts.append(" ")
        self._parts.append(text)
        self.marker, self._wants_space, self._wants_margin = "", False, False


@dataclass
class _Numbering:
    """A list counter. `number` is the next item's number, or None for an unordered list."""

    number: int | None = None
    step: int = 1

    def marker(self, item: Element) -> str:
        if self.number is None:
            return "* "
        number = _get_int_attribute(item, "value", self.number)
        self.number = number + self.step
        return f"{number}. "


class _RenderContext(NamedTuple):
    """Rendering state that an element inherits from its ancestors."""

    canvas: _TextBuffer
    is_visible: bool = True
    is_verbatim: bool = False
    numbering: _Numbering | None = None


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def _render_children(parent: Element, context: _RenderContext) -> _Steps:
    children = parent.children
    if parent.tag == "details" and "open" not in parent.attributes:
        children = [
            child for child in children if getattr(child, "tag", None) == "summary"
        ][:1]
    write = (
        context.canvas.write_verbatim if context.is_verbatim else context.canvas.write
    )
    for child in children:
        if not isinstance(child, str):
            yield _render_element(child, context)
        elif context.is_visible:
            write(child)


def _render_element(element: Element, parent_context: _RenderContext) -> _Steps:
    context, is_block = _resolve_style(element, parent_context)
    tag, buffer = element.tag, parent_context.canvas
    if context is None:
        return
    if tag == "br":
        buffer.break_line()
    elif not is_block and tag != "table":
        yield from _render_children(element, context)
    else:
        with_margin = tag in _MARGIN_TAGS and not (tag in LISTS and context.numbering)
        buffer.end_block(with_margin)
        if tag in LISTS:
            context = context._replace(numbering=_get_list_numbering(element))
        marker = (
            (context.numbering or _Numbering()).marker(element) if tag == "li" else ""
        )
        indent = 2 if tag in ("blockquote", "dd") and not buffer.marker else len(marker)
        buffer.indent, buffer.marker = buffer.indent + indent, buffer.marker + marker
        yield from (_render_table if tag == "table" else _render_children)(
            element, context
        )
        buffer.end_block(with_margin)
        buffer.indent, buffer.marker = (
            buffer.indent - indent,
            buffer.marker.removesuffix(marker),
        )


def _resolve_style(
    element: Element, context: _RenderContext
) -> tuple[_RenderContext | None, bool]:
    """Return the element's render context (None if not displayed) and whether it is block-level."""
    tag, attributes = element.tag, element.attributes
    is_block = tag in _BLOCK_LEVEL_TAGS
    is_hidden = "hidden" in attributes or (tag == "dialog" and "open" not in attributes)
    if tag in PREFORMATTED or tag == "textarea":
        context = context._replace(is_verbatim=True)
    for declaration in (
        attributes["style"].lower().split(";") if "style" in attributes else ()
    ):
        name, _, value = map(
            str.strip, declaration.replace("!important", "").partition(":")
        )
        if name == "display" and value:
            is_hidden = value == "none"
            is_block = not value.startswith(("inline", "contents"))
        elif name == "visibility" and value in ("visible", "hidden", "collapse"):
            context = context._replace(is_visible=value == "visible")
        elif name == "white-space":
            context = context._replace(
                is_verbatim=value.startswith(("pre", "break-spaces"))
            )
    return None if is_hidden or tag in _HIDDEN_TAGS else context, is_block


def _get_list_numbering(element: Element) -> _Numbering:
    if element.tag != "ol":
        return _Numbering()
    if "reversed" not in element.attributes:
        return _Numbering(_get_int_attribute(element, "start", 1))
    n_items = sum(getattr(child, "tag", None) == "li" for child in element.children)
    return _Numbering(_get_int_attribute(element, "start", n_items), -1)


def _get_int_attribute(element: Element, name: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(name, ""))
    return int(match[1]) if match else default


def _iter_displayed_elements(
    elements: list[Element], parent_context: _RenderContext
) -> Iterator[tuple[Element, _RenderContext]]:
    for element in elements:
        if context := _resolve_style(element, parent_context)[0]:
            yield element, context


def _render_table(table: Element, context: _RenderContext) -> _Steps:
    rows: list[list[_Cell]] = []
    sections = sorted(table.children, key=lambda section: _ROW_GROUP_ORDER[section.tag])
    for section, section_context in _iter_displayed_elements(sections, context):
        if section.tag == "caption":
            yield _render_element(section, context)
            continue
        rowspan_ends: dict[int, int] = {}
        for row_idx, (row, row_context) in enumerate(
            _iter_displayed_elements(section.children, section_context)
        ):
            rows.append([])
            column = 0
            for cell, cell_context in _iter_displayed_elements(
                row.children, row_context
            ):
                while rowspan_ends.get(column, 0) > row_idx:
                    column += 1
                colspan, rowspan = (
                    min(max(1, _get_int_attribute(cell, name, 1)), _MAX_SPAN)
                    for name in ("colspan", "rowspan")
                )
                buffer = _TextBuffer()
                yield _render_children(
                    cell, cell_context._replace(canvas=buffer, numbering=None)
                )
                rows[-1].append(
                    _Cell(
                        column, colspan, [line.expandtabs() for line in buffer.finish()]
                    )
                )
                rowspan_ends.update(
                    dict.fromkeys(range(column, column + colspan), row_idx + rowspan)
                )
                column += colspan
    starts = _column_starts([cell for row in rows for cell in row])
    context.canvas.write_verbatim(
        "\n".join(line for row in rows for line in _render_row(row, starts))
    )


def _column_starts(cells: list[_Cell]) -> list[int]:
    """Return each column's smallest start offset that fits all cells ending before it."""
    cells_by_end_column = defaultdict(list)
    for cell in cells:
        if cell.lines:
            cells_by_end_column[cell.column + cell.span].append(cell)
    starts = [0]
    for column in range(1, max(cells_by_end_column, default=0)):
        ends = [
            starts[cell.column]
            + min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH)
            + _COLUMN_GAP
            for cell in cells_by_end_column[column]
        ]
        starts.append(min(max([starts[-1], *ends]), _MAX_ALIGNED_WIDTH))
    return starts


def _render_row(cells: list[_Cell], starts: list[int]) -> list[str]:
    height = max((len(cell.lines) for cell in cells), default=0)
    parts = [[] for _ in range(height)]
    widths = [0] * height
    for cell in cells:
        for i, line in enumerate(cell.lines):
            gap = max(starts[cell.column] - widths[i], _COLUMN_GAP if widths[i] else 0)
            parts[i] += [" " * gap, line]
            widths[i] += gap + _display_width(line)
    return ["".join(line) for line in parts]


def _display_width(line: str) -> int:
    """Return the width of a line in monospace columns."""
    if line.isascii():
        return len(line)
    base_chars = [char for char in line if not unicodedata.combining(char)]
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)
