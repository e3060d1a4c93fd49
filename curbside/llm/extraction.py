"""Main content extraction from web pages by scoring DOM elements.

Each paragraph is scored by its length and comma count, and the score propagates to its nearest ancestors with
decreasing weights. A container's score is discounted by its link density. The highest-scoring container is kept,
along with any siblings that have a comparable score or look like prose.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column

from curbside.llm.page_tree import HEADING_TAGS, Block, Element, parse_page
from curbside.llm.texts import decoded, map_texts

ANCESTOR_WEIGHTS = (1.0, 1 / 2, 1 / 6, 1 / 9)
"""Weights for propagating a paragraph's score to its container, the container's parent, and so on."""

SIBLING_SCORE_RATIO = 0.2
"""Fraction of the best container's score that a sibling needs in order to be kept."""

MAX_LINK_DENSITY = 0.5
"""Containers inside the article with a higher link density are treated as navigation."""

_MIN_PROSE_LENGTH = 80
_ARTICLE_BONUS = 25.0

# Elements that hold one paragraph, and elements that only group the items of a list, table or quotation.
_PARAGRAPH_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "li",
    "dt",
    "dd",
    "caption",
    "figcaption",
    "address",
    "summary",
}
_GROUPING_TAGS = frozenset(
    {"ul", "ol", "dl", "table", "thead", "tbody", "tfoot", "tr", "blockquote", "figure"}
)
_CELL_TAGS = frozenset({"td", "th"})


def main_text(html: Column | str) -> Column:
    """Extract a page's article as plain text, one block per line, in document order.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are removed.
    Character references are decoded, and whitespace within a block is collapsed. There is no limit on page length or
    nesting depth, and malformed HTML is repaired where possible. Ties go to the first container. Null, empty pages
    and pages without an article return an empty string.
    """
    return map_texts(
        html,
        lambda pages: [_extract_article_text(page) for page in decoded(pages)],
        "string",
    )


def _extract_article_text(html: str) -> str:
    elements, blocks = parse_page(html)
    if not blocks:
        return ""
    scores = _score_containers(elements, blocks)
    best = max(scores, key=lambda element: (scores[element], -element.number))
    if best.link_density > MAX_LINK_DENSITY and not best.marks_article:
        return ""

    root = _expand_container(best)
    content_elements = {root, *_select_content_siblings(root, scores, scores[best])}
    for element in elements:
        if element.parent in content_elements and not _is_link_list(element):
            content_elements.add(element)
    return "\n".join(
        block.text for block in blocks if block.element in content_elements
    )


def _score_containers(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, float]:
    containers: dict[Element, Element] = {}
    for element in elements:
        is_container = (
            element.tag not in _PARAGRAPH_TAGS and element.tag not in _GROUPING_TAGS
        )
        containers[element] = element if is_container else containers[element.parent]

    raw_scores: Counter[Element] = Counter()
    for block in blocks:
        commas = block.text.count(",") + block.text.count("，") + block.text.count("、")
        score = (
            min(len(block.text) / 25, 1) + commas + min(len(block.text) / 100, 3)
        ) * (1 - block.link_density)
        container = containers[
            block.element.parent if block.element.tag in _CELL_TAGS else block.element
        ]
        for weight in ANCESTOR_WEIGHTS:
            raw_scores[container] += score * weight
            if (container := container.parent) is None:
                break
    return {
        element: (score + _ARTICLE_BONUS * element.marks_article)
        * (1 - element.link_density)
        for element, score in raw_scores.items()
    }


def _expand_container(container: Element) -> Element:
    """Expand a container to its enclosing ``article``, falling back to the outermost wrapper that adds no text."""
    for ancestor in container.lineage():
        if ancestor.tag == "article":
            return ancestor
    root = container
    while (
        root.parent is not None
        and root.parent.length == root.length
        and not root.is_landmark
    ):
        root = root.parent
    return root


def _select_content_siblings(
    root: Element, scores: dict[Element, float], best_score: float
) -> list[Element]:
    if root.parent is None:
        return []

    def is_content(sibling: Element) -> bool:
        if root.is_landmark and sibling.tag != root.tag:
            return False
        if sibling.tag in _PARAGRAPH_TAGS or sibling.tag in _GROUPING_TAGS:
            is_preceding_heading = (
                sibling.tag in HEADING_TAGS and sibling.number < root.number
            )
            return sibling.link_density < 0.25 and (
                is_preceding_heading or sibling.length >= _MIN_PROSE_LENGTH
            )
        are_paragraphs = (
            root.tag == "div" and not root.children and not sibling.children
        )
        is_series = root.classes or root.tag == "section" or are_paragraphs
        has_same_markup = (sibling.tag, sibling.classes, sibling.names) == (
            root.tag,
            root.classes,
            root.names,
        )
        if is_series and has_same_markup and not root.is_landmark:
            return not _is_link_list(sibling)
        return max(scores.get(inner, 0.0) for inner in sibling.unwrapped()) >= max(
            10.0, SIBLING_SCORE_RATIO * best_score
        )

    return [
        sibling
        for sibling in root.parent.children
        if sibling.length and is_content(sibling)
    ]


def _is_link_list(element: Element) -> bool:
    """Return whether an element is a list of links. A paragraph qualifies only if it is almost entirely link text."""
    if (
        element.tag in HEADING_TAGS
        or element.tag in _CELL_TAGS
        or element.tag in ("li", "tr")
    ):
        return False
    return element.link_density > (
        0.9 if element.tag in _PARAGRAPH_TAGS else MAX_LINK_DENSITY
    )
