"""Parse possibly malformed HTML into an element tree and a list of text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements, which delimit text blocks.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)

# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to (tags it implicitly closes, boundary tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "a": ({"a"}, BLOCK_TAGS),
}

# Elements whose content is never rendered as page text.
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Tags, ARIA roles and class or id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation"
    " search".split()
)
_BOILERPLATE_WORD_PATTERN = re.compile(
    r"ads?|alert|aside|consent|copyright|disclaimer|discussion|foot|gdpr|legal|login|masthead|modal"
    r"|nav|overlay|pager|pagination|popup|promos?|rail|repl(?:y|ies)|respond|share|sharing|side"
    r"|signup|social|toolbar|topbar"
    r"|(?:adsby|advert|banner|breadcrumb|comment(?!ary)|cookie|disqus|footer|header|menu|navbar"
    r"|navigation|newsletter|notice|notification|recommend|related|sidebar|sponsor|subscri"
    r"|widget)\w*"
)

# Inline elements that are stripped from a block's text when flagged as boilerplate. <pre> blocks
# are exempt because syntax highlighters use the same class names (e.g. "comment").
_INLINE_BOILERPLATE_TAGS = frozenset("a ins small span".split())

# Class, id, role or itemprop tokens that indicate the main content.
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Modifier and taxonomy classes (e.g. "has-sidebar"), which do not describe the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. Aggregates over its descendant blocks are populated during scoring."""

    tag: str
    parent: "Element | None"
    names: frozenset[str] = frozenset()
    """Tokens from the class, id and itemprop attributes."""
    is_furniture: bool = False
    is_content: bool = False
    is_unseen: bool = False
    is_link: bool = False
    block: "Element | None" = None
    """The nearest block-level ancestor, or the element itself if it is a block."""
    has_blocks: bool = False
    has_headline: bool = False
    has_main: bool = False
    paragraphs: int = 0
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0
    own_points: float = 0.0
    """The portion of `points` contributed by paragraphs directly inside this element."""


class TextBlock(NamedTuple):
    """The text between two block boundaries, with whitespace collapsed."""

    element: Element
    text: str
    link_chars: int


def parse_html(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return the elements (parents before children) and visible text blocks in document order."""
    parser = _TreeBuilder()
    parser.feed(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = Element("", None, has_blocks=True)
        root.block = root
        self.elements, self.blocks = [root], []
        self._current = root
        self._open = Counter()
        self._parts = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            # A single <br> counts as whitespace; two consecutive ones end the block.
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
        if tag in BLOCK_TAGS and not self._current.is_unseen:
            self.end_block()
            if self._current.block.tag == "p":
                self._close_through(self._current.block)
        if tag in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[tag])
        if tag not in _VOID_TAGS:
            self._current = _create_element(tag, dict(attrs), self._current)
            self.elements.append(self._current)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("body", "html"):
            # An inline end tag cannot close a block that was opened after its start tag.
            boundary_tags = (
                ()
                if tag in BLOCK_TAGS or tag in _INVISIBLE_TAGS or "-" in tag
                else BLOCK_TAGS
            )
            self._close_nearest(
                HEADING_TAGS if tag in HEADING_TAGS else {tag}, boundary_tags
            )

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._current.is_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(TextBlock(self._current.block, text, self._link_chars))
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _close_nearest(self, tags: set[str], boundary_tags: set[str]) -> None:
        if any(self._open[tag] for tag in tags):
            element = self._current
            while element.tag not in tags and element.tag not in boundary_tags:
                element = element.parent
            if element.tag in tags:
                self._close_through(element)

    def _close_through(self, element: Element) -> None:
        if self._current.block is not element.parent.block:
            self.end_block()
        while self._current is not element.parent:
            self._open[self._current.tag] -= 1
            self._current = self._current.parent


def _create_element(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> Element:
    element = Element(tag, parent)
    element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
    element.is_unseen = parent.is_unseen or tag in _INVISIBLE_TAGS
    element.is_furniture = tag in _BOILERPLATE_TAGS
    element.is_content = tag in ("article", "main")
    if attributes and tag not in ("html", "body"):
        attr_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "itemprop")
        )
        tokens = frozenset(
            map(
                str.lower,
                _NAME_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", attr_text)),
            )
        )
        element.names = tokens
        role = attributes.get("role")
        element.is_furniture |= role in _BOILERPLATE_ROLES
        element.is_furniture |= any(map(_BOILERPLATE_WORD_PATTERN.fullmatch, tokens))
        element.is_content |= role in _CONTENT_WORDS or bool(tokens & _CONTENT_WORDS)
        element.is_unseen |= (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
            or (
                element.is_furniture
                and tag in _INLINE_BOILERPLATE_TAGS
                and parent.block.tag != "pre"
            )
        )
    if tag in BLOCK_TAGS and not element.is_unseen:
        element.block = element
        parent.block.has_blocks = True
    else:
        element.block = parent.block
    return element
