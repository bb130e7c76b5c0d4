"""A lenient HTML parser that builds a DOM tree with text and link counts for every node."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories from the HTML standard.
CONTAINERS = set(
    """article aside body center details dialog div fieldset footer form header main menu nav
    section td""".split()
)
TEXT_BLOCKS = set(
    """address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p pre
    summary ul""".split()
)
BLOCKS = CONTAINERS | TEXT_BLOCKS | {"table", "tbody", "tfoot", "th", "thead", "tr"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}

# Maps a start tag to the open elements it implicitly closes and the elements that bound its scope.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCKS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Character references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,}")

TEXT = "#text"


@dataclass(eq=False)
class Node:
    """An element or text node. Counts are aggregated over its subtree."""

    tag: str
    parent: Node | None
    names: str = ""  # class, id and role attribute values
    text: str = ""
    hidden: bool = False
    children: list[Node] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    paragraphs: int = 0  # direct ``p`` children only
    density: float = 0.0
    density_sum: float = 0.0


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", None)]
        # The stack of open elements, rooted at the body, and their stack positions by tag.
        self._path = self.nodes[:]
        self._open: defaultdict[str, list[int]] = defaultdict(list)

    def _add(self, node: Node) -> Node:
        node.parent.children.append(node)
        self.nodes.append(node)
        return node

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none."""
        return max([self._open[tag][-1] for tag in tags if self._open[tag]], default=0)

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str] = ()) -> None:
        """Close the innermost element matching ``tags`` and its descendants.

        Does nothing if one of ``scope_tags`` is still open inside it.
        """
        depth = self._innermost(tags)
        if depth and (
            depth == len(self._path) - 1 or depth >= self._innermost(scope_tags)
        ):
            while len(self._path) > depth:
                self._open[self._path.pop().tag].pop()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a browser does. The base class fails on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in BLOCKS:
            self._close({"p"})
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        node = self._add(Node(tag, self._path[-1], hidden=tag in _NON_CONTENT_TAGS))
        node.parent.paragraphs += tag == "p"
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                node.names += f" {value}"
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                node.hidden = True
        if tag not in _VOID_TAGS:
            self._open[tag].append(len(self._path))
            self._path.append(node)

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            self._close(
                {tag}, () if tag in BLOCKS or tag in _NON_CONTENT_TAGS else CONTAINERS
            )
        elif tag in ("p", "br"):
            self._add(Node("br", self._path[-1]))

    def handle_data(self, data: str) -> None:
        chars = len(data.strip())
        link_chars = chars if self._open["a"] else 0
        self._add(
            Node(TEXT, self._path[-1], text=data, chars=chars, link_chars=link_chars)
        )


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, starting with the body. Accepts any string."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("&#xFFFD", html))
    # The parser buffers an unterminated trailing tag or comment, which close() would emit as text.
    if not builder.rawdata.startswith("<"):
        builder.close()
    return builder.nodes


def count(nodes: list[Node]) -> None:
    """Aggregate character, tag and link counts bottom-up, excluding hidden nodes."""
    for node in reversed(nodes):
        if node.tag != TEXT:
            node.chars = node.link_chars = node.tags = node.link_tags = 0
            for child in node.children:
                if not child.hidden:
                    node.chars += child.chars
                    node.link_chars += child.link_chars
                    node.tags += child.tags + (child.tag != TEXT)
                    node.link_tags += child.link_tags + (child.tag == "a")
