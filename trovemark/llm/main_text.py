"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Prose has many characters per tag and few links. Each node gets a link-adjusted text density, and
the node with the highest sum of child densities is taken as the core of the article. The minimum
density on the path from there to the body is the threshold for including other content.

Density alone cannot distinguish an article from a long user comment or notice. Boilerplate that is
identifiable from the markup is therefore hidden first, suspected comment lists are down-weighted,
and text under the headline is preferred.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemark.llm.corpus import or_empty
from trovemark.llm.html_tree import (
    BLOCKS,
    CONTAINERS,
    TEXT,
    TEXT_BLOCKS,
    Node,
    count,
    parse,
)
from trovemark.llm.slabs import Columns, map_batches, to_numpy

_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
# Keywords in classes, ids and ARIA roles that indicate boilerplate.
_BOILERPLATE_NAMES = set(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog discussion foot
    footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies reply share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
# A name such as "has-sidebar" describes the layout, not the element.
_LAYOUT_NAME = re.compile(r"\b(?:has|no|with|without)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_ARTICLE_TAGS = {"article", "main"}
# Blocks that are included regardless of density when they appear under the article's headline.
_ARTICLE_CONTENT_TAGS = TEXT_BLOCKS | {"table"}

# A block below the density threshold is a link list if links exceed this fraction of its text.
_LINK_LIST_SHARE = 0.5
# Fraction of the peak density sum that an unrelated block needs to count as a continuation.
_CONTINUATION_SHARE = 0.6
# Fraction of the peak density sum that the text under a headline needs to count as the article.
_HEADLINE_SHARE = 0.25
# Maximum length of a comment label, such as an author name or date.
_LABEL_CHARS = 60
# Maximum length of an unmarked advert within an article.
_ADVERT_CHARS = 160
# Weight in the density sums for nodes in a suspected list of comments or teasers.
_ROW_WEIGHT = 0.1


def _path_to_body(node: Node | None) -> Iterator[Node]:
    while node is not None:
        yield node
        node = node.parent


def _boilerplate_markers(node: Node) -> set[str]:
    words = _NAME_WORD.findall(_LAYOUT_NAME.sub("", node.names)) if node.names else ()
    return _BOILERPLATE_NAMES.intersection(map(str.lower, words)) | (
        _BOILERPLATE_TAGS & {node.tag}
    )


def _visible_text_children(node: Node) -> list[Node]:
    return [child for child in node.children if child.chars and not child.hidden]


def _unwrap_children(node: Node) -> list[Node]:
    """Return the visible children with text, descending through single-child wrappers."""
    children = [node]
    while len(children) == 1 and children[0].children:
        children = _visible_text_children(children[0])
    return children


def _same_tag_and_names(left: Node, right: Node) -> bool:
    return (left.tag, left.names) == (right.tag, right.names)


def _is_comment(node: Node) -> bool:
    """Check if a container starts with a short label that is not a heading or plain paragraph."""
    label, *rest = _visible_text_children(node) or [node]
    if node.tag not in CONTAINERS or not rest or label.chars > _LABEL_CHARS:
        return False
    matches_next_sibling = (
        _same_tag_and_names(label, rest[0]) and 2 * label.link_chars < label.chars
    )
    return not (matches_next_sibling or label.tag in TEXT_BLOCKS and not label.tags)


def _may_be_comment(node: Node) -> bool:
    """Check if a container or list item starts with a short byline tag or ends in a short link."""
    if (
        node.tag not in CONTAINERS
        and node.tag != "li"
        or len(children := _unwrap_children(node)) < 2
    ):
        return False
    first, last = children[0], children[-1]
    has_byline = first.tag != TEXT and (first.tag not in BLOCKS or first.link_chars > 0)
    return (
        has_byline
        and first.chars <= _LABEL_CHARS
        or last.link_chars == last.chars <= _LABEL_CHARS
    )


def _is_entry_list(node: Node, is_entry: Callable[[Node], bool]) -> bool:
    """Check if an element consists of multiple matching entries and at most a short caption."""
    if node.tags < 2 or len(children := _visible_text_children(node)) < 2:
        return False
    entry_lengths = [child.chars for child in children if is_entry(child)]
    return len(entry_lengths) > 1 and node.chars - sum(entry_lengths) <= _LABEL_CHARS


def _hide_boilerplate(nodes: list[Node]) -> None:
    """Hide boilerplate elements, except the article's own header and wrappers around the article."""
    body = nodes[0]
    article_ancestors = set()
    article_descendants = set()
    for node in reversed(nodes):
        if node.tag in ("h1", "main") or node in article_ancestors:
            article_ancestors.update((node, node.parent))
    for node in nodes[1:]:
        if node.parent.tag in _ARTICLE_TAGS or node.parent in article_descendants:
            article_descendants.add(node)
        if node.parent.hidden:
            node.hidden = True
        elif node.tag != TEXT and (markers := _boilerplate_markers(node)):
            has_most_text = (
                2 * (node.chars - node.link_chars) > body.chars - body.link_chars
            )
            is_wrapper = has_most_text and node in article_ancestors
            is_page_form = markers == {"form"} and node.chars == body.chars
            is_article_header = (
                markers == {"header"}
                and node in article_descendants
                and node in article_ancestors
            )
            node.hidden |= not (is_wrapper or is_page_form or is_article_header)
        elif (
            body in article_ancestors
            and node not in article_ancestors
            and node.tag != "article"
        ):
            node.hidden |= _is_entry_list(node, _is_comment)


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, penalised by link density. Zero denominators are treated as 1."""
    if not node.chars:
        return 0.0
    tag_count = node.tags or 1
    node_link_term = node.chars / (node.chars - node.link_chars or 1) * node.link_chars
    page_link_term = (body.link_chars or 1) / body.chars * node.chars
    inverse_link_ratio = (
        node.chars / (node.link_chars or 1) * tag_count / (node.link_tags or 1)
    )
    # Clamp the base to at least ln(e + 1): a base near 1 would give unbounded density to short
    # texts on a page without links.
    base = math.log(max(node_link_term + page_link_term, 1) + math.e)
    return node.chars / tag_count * math.log(inverse_link_ratio, base)


def _sum_densities(visible_nodes: list[Node]) -> None:
    body, entry_list_nodes = visible_nodes[0], set()
    body.density = composite_density(body, body)
    for node in visible_nodes[1:]:
        node.density = composite_density(node, body)
        if node.parent in entry_list_nodes or _is_entry_list(node, _may_be_comment):
            entry_list_nodes.add(node)
        node.parent.density_sum += node.density * (
            _ROW_WEIGHT if node in entry_list_nodes else 1
        )


def _find_densest_nodes(visible_nodes: list[Node]) -> dict[Node, Node]:
    """Map each subtree to its node with the highest density sum; descendants win ties."""
    peaks = {node: node for node in visible_nodes}
    for node in reversed(visible_nodes[1:]):
        if peaks[node].density_sum >= peaks[node.parent].density_sum:
            peaks[node.parent] = peaks[node]
    return peaks


def _find_heading_subtrees(tag: str, visible_nodes: list[Node]) -> Iterator[Node]:
    """Yield the smallest subtree below the body containing each ``tag`` heading and other prose."""
    path = visible_nodes[:1]
    for node in visible_nodes[1:]:
        while path[-1] is not node.parent:
            path.pop()
        path.append(node)
        if node.tag == tag and node.chars:
            depth = bisect_left(
                path,
                -node.chars,
                key=lambda ancestor: ancestor.link_chars - ancestor.chars,
            )
            if depth > 1:
                yield path[depth - 1]


def _find_article_scope(visible_nodes: list[Node], peaks: dict[Node, Node]) -> Node:
    """Return the subtree of the highest-level heading with enough prose, or else the body."""
    body = visible_nodes[0]
    for tag in ("h1", "h2"):
        scope = max(
            _find_heading_subtrees(tag, visible_nodes),
            key=lambda node: peaks[node].density_sum,
            default=None,
        )
        if (
            scope
            and peaks[scope].density_sum >= _HEADLINE_SHARE * peaks[body].density_sum
        ):
            return scope
    return body


def _is_paragraph(node: Node) -> bool:
    """Check if a node contains a single block of text, regardless of its tags."""
    return node.chars > 0 and not any(
        child.tag in BLOCKS for child in _unwrap_children(node)
    )


def _find_content_container(peak: Node) -> Node:
    """Return the peak's container, or its parent if matching sibling divs act as paragraphs."""
    container = next(node for node in _path_to_body(peak) if node.tag in CONTAINERS)
    if container.tag == "div" and container.parent.parent and _is_paragraph(container):
        siblings = (
            n
            for n in container.parent.children
            if n is not container and _same_tag_and_names(n, container)
        )
        if any(map(_is_paragraph, siblings)):
            return container.parent
    return container


def _select_content_nodes(visible_nodes: list[Node]) -> tuple[set[Node], float]:
    """Return the subtrees that contain the article, and the density threshold."""
    peaks = _find_densest_nodes(visible_nodes)
    scope = _find_article_scope(visible_nodes, peaks)
    peak = peaks[scope]
    path = list(_path_to_body(_find_content_container(peak)))
    threshold = min(node.density for node in path)
    if article := next((node for node in path if node.tag == "article"), None):
        return {article}, threshold

    content_nodes = {path[0]}
    scope_ancestors = set(_path_to_body(scope.parent))
    for current, parent in zip(path, path[1:]):
        for sibling in parent.children:
            same_markup = _same_tag_and_names(sibling, current) and (
                sibling.names or sibling.tag == "section"
            )
            is_dense = sibling.density_sum >= _CONTINUATION_SHARE * peak.density_sum
            is_text_block = sibling.tag in TEXT_BLOCKS and not _is_entry_list(
                sibling, _may_be_comment
            )
            is_continuation = (
                is_dense or is_text_block
            ) and sibling.density >= threshold
            has_content_tag = sibling.tag in (
                _ARTICLE_CONTENT_TAGS if scope.parent else ("h1",)
            )
            is_content = (
                same_markup
                or parent not in scope_ancestors
                and (is_continuation or has_content_tag)
            )
            if is_content and sibling is not current:
                content_nodes.add(sibling)
    return content_nodes, threshold


def _has_no_text_blocks(node: Node) -> bool:
    """Check that no direct child is a paragraph, list, table or other non-container block."""
    return all(
        child.tag not in BLOCKS or child.tag in CONTAINERS for child in node.children
    )


def _is_noise(node: Node, threshold: float) -> bool:
    """Check if a low-density block is a link list, or a div with no text blocks among paragraphs."""
    if (
        node.tag not in CONTAINERS
        and node.tag not in ("ul", "ol")
        or node.density >= threshold
    ):
        return False
    if node.link_chars > _LINK_LIST_SHARE * node.chars:
        return True
    return (
        node.tag == "div" and node.parent.paragraphs > 0 and _has_no_text_blocks(node)
    )


def _hide_adverts(parent: Node) -> None:
    """Hide short divs with a trailing link and no text blocks, unless the prose shares their markup."""
    markup_counts = Counter((child.tag, child.names) for child in parent.children)
    for node in _visible_text_children(parent):
        if node.tag == "div" and node.chars <= min(_ADVERT_CHARS, parent.chars / 2):
            last = _unwrap_children(node)[-1]
            is_unique = markup_counts[node.tag, node.names] == 1
            differs_from_prose = _has_no_text_blocks(node) and (
                is_unique or parent.paragraphs > 0
            )
            node.hidden |= differs_from_prose and last.link_chars == last.chars


def _render_text(body: Node, content_nodes: set[Node], threshold: float) -> str:
    parts: list[str] = []
    stack: list[tuple[Node | None, bool]] = [(body, False)]
    while stack:
        node, in_content = stack.pop()
        if node is None or node.tag in BLOCKS or node.tag == "br":
            parts.append(" ")
        if node is None or node.hidden or _is_noise(node, threshold):
            continue
        in_content |= node in content_nodes
        if in_content:
            parts.append(node.text)
            if node.link_tags:
                _hide_adverts(node)
        if node.tag in BLOCKS:
            stack.append((None, False))
        stack.extend((child, in_content) for child in reversed(node.children))
    return " ".join("".join(parts).split())


def extract_article_text(html: str) -> str:
    """Return a page's article text in document order, with whitespace collapsed to single spaces."""
    nodes = parse(html)
    count(nodes)
    _hide_boilerplate(nodes)
    visible_nodes = [node for node in nodes if not node.hidden]
    count(visible_nodes)
    body = visible_nodes[0]
    if body.chars == body.link_chars:
        return ""
    _sum_densities(visible_nodes)
    return _render_text(body, *_select_content_nodes(visible_nodes))


def _extract_batch(slab: pa.RecordBatch) -> Columns:
    return {"text": [extract_article_text(html) for html in to_numpy(slab["html"])]}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and ``n_chars`` for each row of ``pages``.

    Pages are processed independently without a shuffle, so null ids and duplicate rows pass through.
    Null or empty HTML, and pages with only links and boilerplate, produce an empty string. Unclosed
    tags are closed much as in a browser, and there is no limit on page length or nesting depth.
    """
    raw = pages.select(
        F.col("page_id").cast("bigint"), "url", or_empty("html").alias("html")
    )
    extracted = map_batches(
        raw, _extract_batch, "page_id bigint, url string, text string"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))
