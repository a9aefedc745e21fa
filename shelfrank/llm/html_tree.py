"""Lenient HTML parser that builds an element tree, inserting the tags implied by the standard."""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape

# Element categories of the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("thead tbody tfoot".split())
PREFORMATTED = frozenset("listing plaintext pre xmp".split())
BLOCKS = frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr li main nav p search section summary table".split()
).union(HEADINGS, LISTS, PREFORMATTED)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_TABLE_CONTAINER_TAGS = ROW_GROUPS | {"table", "tr"}
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "tr"}
_SCOPE_TAGS = frozenset(
    "applet button caption marquee object table td template th".split()
)

# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "a": (["a"], _SCOPE_TAGS),
    "button": (["button"], _SCOPE_TAGS),
    "dd": (["dd", "dt"], _SCOPE_TAGS | {"dl"}),
    "dt": (["dd", "dt"], _SCOPE_TAGS | {"dl"}),
    "li": (["li"], _SCOPE_TAGS | LISTS),
    "optgroup": (["optgroup"], ["select"]),
    "option": (["option"], ["select"]),
    "rp": (["rp", "rt"], ["ruby"]),
    "rt": (["rp", "rt"], ["ruby"]),
}

# Matches a tag, comment or declaration, any of which may be truncated at the end of the input.
_MARKUP = re.compile(
    r"""<(?:
        (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
        | !-- (?: -?> | .*? (?: --!?> | \Z ) )
        | [!?/] [^>]*+ >?
    )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_ENTITY = re.compile(r"&#\d{100,};?")


class Element:
    """An HTML element with a tag, attributes and children (elements or text strings)."""

    __slots__ = ("attributes", "children", "is_closed", "tag")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag = tag
        self.attributes = attributes
        self.children: list[Element | str] = []
        self.is_closed = False


def parse(html: str) -> Element:
    """Parse HTML into an element tree. Accepts any string and runs in linear time."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, pos):
        builder.add_text(_decode_entities(html[pos : markup.start()]))
        pos = markup.end()
        slash, tag, attr_text = markup.groups()
        if slash:
            builder.end(tag.lower())
        elif tag:
            tag = tag.lower()
            if builder.start(tag, attr_text) and (
                end_pattern := _RAW_TEXT_ENDS.get(tag)
            ):
                end_match = end_pattern.search(html, pos)
                raw = html[pos : end_match.start() if end_match else None]
                builder.add_text(
                    _decode_entities(raw) if tag in ("textarea", "title") else raw
                )
                pos += len(raw)
            elif tag == "plaintext":
                builder.add_text(html[pos:])
                return builder.root
    builder.add_text(_decode_entities(html[pos:]))
    return builder.root


class _TreeBuilder:
    """Builds the tree from a stack of open elements, indexed by tag to avoid stack scans."""

    def __init__(self):
        self.root = Element("html", {})
        self._stack = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def add_text(self, text: str) -> None:
        if text:
            self._append(text)

    def start(self, tag: str, attr_text: str) -> bool:
        """Handle a start tag and return whether its element was left open."""
        # Head elements are invisible on their own, so text after an unclosed <head> is body text.
        if tag in ("html", "head", "colgroup"):
            return False
        if tag in _TABLE_PARTS and not self._make_room_in_table(tag):
            return False
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._close(["p"], _SCOPE_TAGS)
            if tag in HEADINGS and self._stack[-1].tag in HEADINGS:
                self._keep(len(self._stack) - 1)
        if tag == "table" and self._stack[-1].tag in _TABLE_CONTAINER_TAGS:
            self._close(["table"], [])
        self_closing = attr_text.endswith("/") and (
            tag == "svg" or self._nearest(["svg", "math"])
        )
        element = Element(tag, _parse_attributes(attr_text) if attr_text else {})
        if tag in _VOID_TAGS or self_closing:
            self._append(element)
            return False
        self._open(element)
        return True

    def end(self, tag: str) -> None:
        if tag == "body":
            return
        if tag == self._stack[-1].tag and len(self._stack) > 1:
            self._keep(len(self._stack) - 1)
        elif tag in ("br", "p"):
            if not self._close([tag], _SCOPE_TAGS):
                self._append(Element(tag, {}))
        elif tag in _TABLE_PARTS or tag in ("table", "template"):
            self._close([tag], [] if tag == "template" else ["table", "template"])
        elif tag in BLOCKS or tag in _SCOPE_TAGS:
            scope_tags = _SCOPE_TAGS | LISTS if tag == "li" else _SCOPE_TAGS
            self._close(HEADINGS if tag in HEADINGS else [tag], scope_tags)
        elif (depth := self._nearest([tag])) > self._nearest(_SCOPE_TAGS):
            if depth > self._nearest(BLOCKS):
                self._keep(depth)
            else:
                # A nested block is still open, so defer popping the inline element until it closes.
                self._stack[depth].is_closed = True
                self._depths[tag].pop()

    def _make_room_in_table(self, tag: str) -> bool:
        """Apply the end and start tags implied by a table part. Return False outside a table."""
        table_depth = self._nearest(["table"])
        if table_depth <= self._nearest(["template"]):
            return False
        parent_tags = (
            _TABLE_CONTAINER_TAGS if tag in CELLS else ROW_GROUPS if tag == "tr" else []
        )
        self._keep(max(table_depth, self._nearest(parent_tags)) + 1)
        if parent_tags and self._stack[-1].tag == "table":
            self._open(Element("tbody", {}))
        if tag in CELLS and self._stack[-1].tag != "tr":
            self._open(Element("tr", {}))
        return True

    def _append(self, child: Element | str) -> None:
        parent = self._stack[-1]
        if (
            parent.tag not in _TABLE_CONTAINER_TAGS
            or getattr(child, "tag", None) in _TABLE_PARTS
        ):
            parent.children.append(child)
        else:
            # Foster parenting: move non-cell content before the table (its parent's last child).
            self._stack[self._nearest(["table"]) - 1].children.insert(-1, child)

    def _open(self, element: Element) -> None:
        self._append(element)
        self._depths[element.tag].append(len(self._stack))
        self._stack.append(element)

    def _nearest(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element in `tags`, or 0 if none is open."""
        return max(
            [depths[-1] for depths in map(self._depths.get, tags) if depths], default=0
        )

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        depth = self._nearest(tags)
        in_scope = depth > 0 and depth >= self._nearest(scope_tags)
        if in_scope:
            self._keep(depth)
        return in_scope

    def _keep(self, depth: int) -> None:
        while len(self._stack) > depth or self._stack[-1].is_closed:
            element = self._stack.pop()
            if not element.is_closed:
                self._depths[element.tag].pop()


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse attributes into a dict, keeping the first value of a duplicate name."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(text))
    }


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_ENTITY.sub("\ufffd", text)) if "&" in text else text
