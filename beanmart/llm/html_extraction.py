"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors with decaying weights.
An element's score is discounted by its link density. The highest-scoring container is selected, along with
any siblings that appear to continue its content.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from beanmart.llm.expressions import null_to_empty, with_struct_fields
from beanmart.llm.html_tree import HEADING_TAGS, TextBlock, Element, PageTree

# Fraction of a paragraph's score added to its container, the container's parent, and so on.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)

# Score multiplier for containers marked up as an article or as content.
CONTENT_BONUS = 2.0

# Thresholds for keeping a sibling: its fraction of the best score or, for a standalone paragraph, its length.
SIBLING_SCORE_RATIO = 0.2
SIBLING_CHARS_THRESHOLD = 80

# A container with multiple links and a link density above this is treated as a menu, even inside the article.
MENU_LINK_DENSITY = 0.7

# Content in a wrapper with a layout-related name is used only if it outscores the rest of the page by this factor.
WRAPPED_SCORE_RATIO = 5.0

# A sibling shorter than this is treated as a notice if it has a button, an input field or a copyright line.
NOTICE_CHARS = 400
_COPYRIGHT_LINE_PATTERN = re.compile(
    r"©|(?:copyright|\(c\)) (?:©|\(c\)|\d{4})", re.IGNORECASE
)

# Bylines and reply links that identify a user comment, and their maximum nesting depth within it.
_COMMENT_LINE_PATTERN = re.compile(
    r"reply|(?:\S+ ){1,3}(?:says|wrote|commented|replied):", re.IGNORECASE
)
_COMMENT_DEPTH = 4

_TEXT_TAGS = HEADING_TAGS | {"blockquote", "ol", "p", "pre", "ul"}


def extract_main_text(
    pages: DataFrame, *, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Add each page's article as ``text_column``, excluding menus, headers, footers, sidebars, ads, forms and comments.

    Character references are decoded, whitespace is collapsed, and blocks are joined with spaces in document order.
    Malformed or deeply nested markup is parsed on a best-effort basis, and ties go to the first container. A null
    page, or one without an article, yields an empty string. Rows are processed independently, so there is no shuffle.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article(page.as_py().decode(errors="replace")) for page in batch),
            pa.string(),
        )

    text = arrow_udf(extract_batch, "string")(null_to_empty(html_column).cast("binary"))
    return with_struct_fields(pages, struct(text.alias(text_column)))


def extract_article(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = PageTree(html)
    best = _find_best_container(page)
    if page.has_wrapped_content and not any(
        element.is_content for element in _iter_ancestors(best)
    ):
        unwrapped_page = PageTree(html, open_wrappers=True)
        if _score(
            candidate := _find_best_container(unwrapped_page)
        ) > WRAPPED_SCORE_RATIO * _score(best):
            page, best = unwrapped_page, candidate
    if _score(best) <= 0:
        return ""
    selected = _include_siblings(_expand_to_article(best), page.elements, _score(best))
    for element in page.elements:
        if element.parent in selected and not _is_menu(element):
            selected.add(element)
    return " ".join(block.text for block in page.blocks if block.owner in selected)


def _iter_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def _find_best_container(page: PageTree) -> Element:
    page.blocks = _remove_comment_blocks(page)
    _propagate_scores(page)
    return max(page.elements, key=_score)


def _remove_comment_blocks(page: PageTree) -> list[TextBlock]:
    """Return the blocks outside unmarked user comments.

    Comments are detected as siblings with the same tag and classes that each have a byline or a reply link.
    """
    h1_containers = {
        element
        for h1 in page.elements
        if h1.tag == "h1"
        for element in _find_comment_candidates(h1)
    }
    cues = [
        block.owner
        for block in page.blocks
        if _COMMENT_LINE_PATTERN.fullmatch(block.text)
    ]
    chains = [
        [
            element
            for element in _find_comment_candidates(cue)
            if element not in h1_containers
        ]
        for cue in cues
    ]
    sibling_groups = defaultdict(set)
    for element in (element for chain in chains for element in chain):
        sibling_groups[element.parent, element.tag, element.classes].add(element)
    repeated = {
        element
        for group in sibling_groups.values()
        if len(group) > 1
        for element in group
    }
    comments = {
        element
        for chain in chains
        for element in islice(filter(repeated.__contains__, chain), 1)
    }
    for element in page.elements:
        if element.parent in comments:
            comments.add(element)
    return [block for block in page.blocks if block.owner not in comments]


def _find_comment_candidates(element: Element) -> list[Element]:
    """Return the nearest enclosing containers that could be a comment, innermost first."""
    ancestors = islice(_iter_ancestors(element), _COMMENT_DEPTH)
    return [
        ancestor
        for ancestor in ancestors
        if ancestor.has_blocks and ancestor.tag in ("article", "div", "li")
    ]


def _propagate_scores(page: PageTree) -> None:
    for block in page.blocks:
        owner, length = block.owner, len(block.text)
        owner.chars += length
        owner.link_chars += block.link_chars
        owner.notice_cues += bool(_COPYRIGHT_LINE_PATTERN.match(block.text))
        comma_count = sum(map(block.text.count, ",，、"))
        block_score = (min(length / 25, 1) + min(length / 100, 3) + comma_count) * (
            1 - block.link_chars / length
        )
        container = (
            owner
            if owner.has_blocks or (owner.is_content and owner.tag != "p")
            else owner.parent or owner
        )
        for weight, ancestor in zip(
            ANCESTOR_WEIGHTS, _iter_ancestors(container), strict=False
        ):
            ancestor.points += block_score * weight
    for element in reversed(page.elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.links += element.links
        element.parent.notice_cues += element.notice_cues


def _link_density(element: Element) -> float:
    return element.link_chars / max(element.chars, 1)


def _is_menu(element: Element) -> bool:
    return element.links > 1 and _link_density(element) > MENU_LINK_DENSITY


def _score(element: Element) -> float:
    return (
        element.points
        * (CONTENT_BONUS if element.is_content else 1)
        * (1 - _link_density(element))
    )


def _expand_to_article(container: Element) -> Element:
    """Return the enclosing ``<article>``, falling back to the outermost wrapper that adds no text."""
    if article := next(
        (element for element in _iter_ancestors(container) if element.tag == "article"),
        None,
    ):
        return article
    return [
        element
        for element in _iter_ancestors(container)
        if element.chars == container.chars
    ][-1]


def _include_siblings(
    container: Element, elements: list[Element], best_score: float
) -> set[Element]:
    """Return the container, the siblings that continue it, and any headings and short paragraphs between them."""
    siblings = [
        node
        for node in elements
        if node is container or (node.parent is container.parent and node.chars)
    ]
    indices = [
        i
        for i, node in enumerate(siblings)
        if node is container or _is_continuation(node, container, best_score)
    ]
    between = {
        node for node in siblings[indices[0] : indices[-1]] if node.tag in _TEXT_TAGS
    }
    return {container} | {
        node
        for node in between.union(siblings[i] for i in indices)
        if not _is_menu(node)
    }


def _is_continuation(sibling: Element, container: Element, best_score: float) -> bool:
    """Return whether a sibling of the best container belongs to the same article."""
    if sibling.notice_cues and sibling.chars < NOTICE_CHARS:
        return False
    has_high_score = _score(sibling) >= SIBLING_SCORE_RATIO * best_score
    is_similar = (sibling.tag, sibling.classes) == (container.tag, container.classes)
    if container.tag in ("article", "main"):
        return has_high_score and is_similar
    is_prose = sibling.tag == "h1" or (
        sibling.tag == "p" and sibling.chars >= SIBLING_CHARS_THRESHOLD
    )
    return (
        has_high_score
        or (is_similar and bool(container.classes))
        or (is_prose and _link_density(sibling) < 0.25)
    )
