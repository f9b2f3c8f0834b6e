"""Extract the main article text from web pages by scoring their element trees.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors
with a weight that decays with distance. An element's score is discounted by its link density. The
article consists of the highest-scoring container and any siblings that continue its content.
"""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casario.llm.arrays import map_slices, to_numpy
from casario.llm.corpus import sanitize_text
from casario.llm.html_tree import HEADING_TAGS, TextBlock, Element, parse_html

# Fraction of a paragraph's score propagated to its parent, grandparent and so on.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)

# Length at which a paragraph gets its full base point. It also gets one point per 100 characters,
# capped at three.
FULL_PARAGRAPH_CHARS = 25

# Bonus for elements marked up as content, and the score multiplier for text under the headline.
CONTENT_BONUS = 25
HEADLINE_FACTOR = 3

MAX_LINK_DENSITY = 0.5
MAX_BYLINE_CHARS = 60

# A sibling continues the article if its own paragraphs reach both this minimum score and this
# fraction of the best container's score.
MIN_SIBLING_SCORE = 10
SIBLING_SCORE_RATIO = 0.2

# Tags treated as article content rather than as containers.
_PROSE_TAGS = HEADING_TAGS | frozenset("blockquote dl figure ol p pre table ul".split())
_ITEM_TAGS = frozenset("dd dt figcaption li tbody thead tr".split())
_CELL_TAGS = frozenset(("td", "th"))


def extract_main_text(pages_df: DataFrame, html_column: str = "html") -> DataFrame:
    """Add a `text` column containing each page's article, one text block per line.

    Character references are decoded and whitespace within a block is collapsed to a single space.
    Null or empty HTML and pages without an article produce an empty string. Malformed, deeply nested
    and very long pages are parsed in full, and score ties go to the first container. Rows are
    processed independently without a shuffle, so ids and duplicate rows do not affect the result.
    Empty input returns no rows.
    """

    def extract_slice(html_array: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article(html) for html in to_numpy(html_array)], pa.string()
        )

    @F.arrow_udf("string")
    def extract_udf(html_array: pa.Array) -> pa.Array:
        return map_slices(extract_slice, html_array)

    return pages_df.withColumn("text", extract_udf(sanitize_text(html_column)))


def extract_article(html: str) -> str:
    """Extract the article text from a single HTML page."""
    elements, blocks = parse_html(html)
    _annotate_landmarks(elements)
    blocks = _remove_boilerplate(elements, blocks)
    _propagate_scores(elements, blocks)
    top_candidate = max(elements, key=_score_element)
    if not _score_element(top_candidate):
        return ""

    selected = set(_select_with_siblings(_expand_to_container(top_candidate), elements))
    for element in elements:
        if element.parent in selected and not _is_link_list(element):
            selected.add(element)
    return "\n".join(block.text for block in blocks if block.element in selected)


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _annotate_landmarks(elements: list[Element]) -> None:
    for element in reversed(elements[1:]):
        element.parent.paragraphs += element.paragraphs + (element.tag == "p")
        element.parent.has_headline |= element.has_headline or element.tag == "h1"
        element.parent.has_main |= element.has_main or element.tag == "main"


def _remove_boilerplate(
    elements: list[Element], blocks: list[TextBlock]
) -> list[TextBlock]:
    """Filter out text blocks inside menus, notices, comments and other boilerplate."""
    majority_threshold = max(elements[0].paragraphs / 2, 1)
    boilerplate, in_article = set(_find_comments_and_teasers(elements, blocks)), set()
    for element in elements:
        # Some sites wrap the whole page in a form, or in an element named after its sidebar.
        is_wrapper = element.has_main or (
            element.has_headline and element.paragraphs > majority_threshold
        )
        if element.parent in boilerplate or (element.is_furniture and not is_wrapper):
            boilerplate.add(element)
        if element.parent in in_article or (
            element.tag == "article" and element not in boilerplate
        ):
            in_article.add(element)
    # Keep the headline even when it is inside the article's own header.
    boilerplate -= {element for element in in_article if element.tag == "h1"}
    return [block for block in blocks if block.element not in boilerplate]


def _find_comments_and_teasers(
    elements: list[Element], blocks: list[TextBlock]
) -> Iterator[Element]:
    """Yield unlabeled comments and teasers, detected as similar siblings that each have a byline."""
    with_byline = set()
    for element, text, link_chars in blocks:
        is_prose = (
            element.tag in _PROSE_TAGS
            or element.tag in _ITEM_TAGS
            or element.tag in _CELL_TAGS
        )
        if len(text) <= MAX_BYLINE_CHARS and (link_chars == len(text) or not is_prose):
            with_byline.add(element if element.has_blocks else element.parent.block)
    sibling_groups = defaultdict(list)
    for element in elements:
        if element.paragraphs and element.tag in ("article", "div", "li"):
            sibling_groups[element.parent, element.tag, element.names].append(element)
    for group in sibling_groups.values():
        is_post = (
            node in with_byline and node.paragraphs <= 3 and not node.has_headline
            for node in group
        )
        if len(group) > 1 and all(is_post):
            yield from group


def _propagate_scores(elements: list[Element], blocks: list[TextBlock]) -> None:
    for element, text, link_chars in blocks:
        element.chars += len(text)
        element.link_chars += link_chars
        comma_count = sum(map(text.count, ",，、،"))
        score = (
            min(len(text) / FULL_PARAGRAPH_CHARS, 1)
            + min(len(text) / 100, 3)
            + comma_count
        )
        # Bare text between block elements counts as a paragraph of its enclosing element.
        is_container = element.has_blocks or (
            element.is_content and element.tag not in _PROSE_TAGS
        )
        container = element if is_container else element.parent
        if container.has_headline:
            score *= HEADLINE_FACTOR
        container.own_points += score
        for weight, ancestor in zip(
            ANCESTOR_SCORE_WEIGHTS, _iter_self_and_ancestors(container)
        ):
            ancestor.points += weight * score
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _score_element(element: Element) -> float:
    if not element.points:
        return 0.0
    bonus = CONTENT_BONUS * element.is_content
    if element.tag == "article" and element.has_headline:
        bonus *= HEADLINE_FACTOR
    elif element.tag != "article":
        # Page-level wrappers also have content-like names, but no paragraphs of their own.
        bonus *= element.own_points / element.points
    return (element.points + bonus) * max(1 - element.link_chars / element.chars, 0)


def _is_link_list(element: Element) -> bool:
    """Check whether a container is mostly links. Paragraphs and items, which may be one link, are exempt."""
    tag = element.tag
    if (
        element.block is not element
        or tag == "p"
        or tag in HEADING_TAGS | _ITEM_TAGS | _CELL_TAGS
    ):
        return False
    return element.link_chars > MAX_LINK_DENSITY * element.chars


def _expand_to_container(candidate: Element) -> Element:
    """Expand a candidate such as a list, table or section to its enclosing content container."""
    candidate = next(
        (
            element
            for element in _iter_self_and_ancestors(candidate)
            if element.tag == "article"
        ),
        candidate,
    )
    while candidate.parent and candidate.tag != "article":
        is_container = (
            candidate.block is candidate
            and candidate.tag not in _PROSE_TAGS
            and candidate.tag not in _ITEM_TAGS
        )
        if is_container and candidate.parent.chars > candidate.chars:
            break
        candidate = candidate.parent
    return candidate


def _select_with_siblings(
    container: Element, elements: list[Element]
) -> Iterator[Element]:
    yield container
    min_score = max(MIN_SIBLING_SCORE, SIBLING_SCORE_RATIO * container.points)
    # When the markup delimits the article, only siblings with matching markup can continue it.
    is_open_ended = container.tag not in ("article", "main")
    for element in elements:
        if (
            element.parent is container.parent
            and element.link_chars < MAX_LINK_DENSITY * element.chars
        ):
            same_markup = (element.tag, element.names) == (
                container.tag,
                container.names,
            )
            meets_score = element.own_points >= min_score
            in_flow = element.tag in _PROSE_TAGS or (
                same_markup and (container.names or container.tag == "section")
            )
            is_continuation = (
                (meets_score or in_flow)
                if is_open_ended
                else (meets_score and same_markup)
            )
            if is_continuation or (element.tag == "h1" and not container.has_headline):
                yield element
