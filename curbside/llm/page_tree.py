"""Parse a web page into block elements and paragraphs, removing boilerplate identified by its markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# HTML tags grouped by layout role.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header iframe label menu nav noscript object script select style svg "
    "template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes, since HTML allows their end tags to be omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# ARIA roles and class/id keywords that distinguish boilerplate from article content.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disclaimer footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
_LAYOUT_WORDS = frozenset({"has", "no", "with", "without"})
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_TRUNCATED_MARKUP_PATTERN = re.compile(r"<[A-Za-z/!?]")
# Python rejects integers with thousands of digits. Truncating to eight significant digits gives the same character.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A block element. ``classes`` is the raw class attribute, and ``names`` holds the words in its classes and id.

    The lengths count the characters of all paragraphs in its subtree, excluding boilerplate.
    """

    tag: str
    number: int
    parent: Element | None
    classes: str = ""
    names: frozenset[str] = frozenset()
    is_suspect: bool = False
    children: list[Element] = field(default_factory=list)
    length: int = 0
    link_length: int = 0

    @property
    def link_density(self) -> float:
        """The fraction of the text that is inside links."""
        return self.link_length / max(self.length, 1)

    @property
    def is_landmark(self) -> bool:
        """Whether the tag explicitly delimits the article (``article`` or ``main``)."""
        return self.tag in ("article", "main")

    @property
    def marks_article(self) -> bool:
        """Whether the tag, class or id indicates article content."""
        return self.is_landmark or not self.names.isdisjoint(_ARTICLE_WORDS)

    def lineage(self) -> Iterator[Element]:
        """Yield this element and its ancestors, nearest first."""
        element = self
        while element is not None:
            yield element
            element = element.parent

    def unwrapped(self) -> Iterator[Element]:
        """Yield this element and each descendant that contains all of its text."""
        element = self
        while element is not None:
            yield element
            element = next(
                (child for child in element.children if child.length == self.length),
                None,
            )


@dataclass(frozen=True)
class Block:
    """A paragraph: the text between two block boundaries or double line breaks, with single spaces."""

    element: Element
    text: str
    link_length: int

    @property
    def link_density(self) -> float:
        """The fraction of the text that is inside links."""
        return self.link_length / len(self.text)


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the block elements and paragraphs of a page, both in document order.

    Drops content that is hidden or has a boilerplate tag or role. Also drops forms and elements with a boilerplate
    class or id, unless they wrap the page's ``main`` element or headline, as whole-page forms and layouts do.
    """
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html))
    builder.close()
    elements = builder.elements

    has_article = any(element.is_landmark for element in elements)
    wrappers: set[Element | None] = set()
    for element in reversed(elements):
        is_headline = element.tag == "h1" and (
            element.parent.marks_article
            or not has_article
            and _is_in_content_container(element)
        )
        if element in wrappers or element.tag == "main" or is_headline:
            wrappers.update((element, element.parent))
    dropped: set[Element] = set()
    for element in elements:
        if element.parent in dropped or (
            element.is_suspect and element not in wrappers
        ):
            dropped.add(element)

    blocks = [block for block in builder.blocks if block.element not in dropped]
    for block in blocks:
        block.element.length += len(block.text)
        block.element.link_length += block.link_length
    for element in reversed(elements[1:]):
        element.parent.length += element.length
        element.parent.link_length += element.link_length
    return elements, blocks


def _is_in_content_container(headline: Element) -> bool:
    container = headline.parent
    return (container.tag == "form" or not container.is_suspect) and len(
        container.children
    ) > 2


class _TreeBuilder(HTMLParser):
    """Collects elements and paragraphs from ``HTMLParser`` events, in time linear in the page size."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body", 0, None)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open: list[tuple[str, bool]] = []
        self._open_counts: Counter[str] = Counter()
        self._muted = 0
        self._pieces: list[str] = []
        self._link_length = 0
        self._in_link = False
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(self._current.tag)
        if tag == "br":
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return

        attributes = {name: value or "" for name, value in attrs}
        names = _class_and_id_words(attributes)
        maybe_boilerplate = tag == "form" or not names.isdisjoint(_BOILERPLATE_WORDS)
        skip_text = (
            tag in _BOILERPLATE_TAGS
            or _is_hidden(attributes)
            or (maybe_boilerplate and tag not in _BLOCK_TAGS)
        )
        if tag in _BLOCK_TAGS:
            effective_tag = "main" if attributes.get("role") == "main" else tag
            classes = attributes.get("class", "")
            self._current = Element(
                effective_tag,
                len(self.elements),
                self._current,
                classes,
                names,
                maybe_boilerplate,
            )
            self._current.parent.children.append(self._current)
            self.elements.append(self._current)
        if tag == "a":
            self._in_link = "href" in attributes
        self._open.append((tag, skip_text))
        self._open_counts[tag] += 1
        self._muted += skip_text

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        closed_tag = None
        while closed_tag != tag and self._open_counts[tag]:
            closed_tag, skip_text = self._open.pop()
            self._open_counts[closed_tag] -= 1
            self._muted -= skip_text
            self._in_link &= closed_tag != "a"
            if closed_tag in _BLOCK_TAGS:
                self._end_block()
                self._current = self._current.parent

    def handle_data(self, data: str) -> None:
        if not self._muted:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._in_link:
                self._link_length += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the standard library raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, discarding any truncated tag or comment at the end of the page."""
        if _TRUNCATED_MARKUP_PATTERN.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._current, text, min(self._link_length, len(text)))
            )
        self._pieces, self._link_length = [], 0


def _class_and_id_words(attributes: dict[str, str]) -> frozenset[str]:
    """Return the words in an element's classes and id, skipping layout modifiers such as ``has-sidebar``."""
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    split_names = [
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)] for name in names
    ]
    return frozenset(
        word
        for words in split_names
        if _LAYOUT_WORDS.isdisjoint(words)
        for word in words
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in _BOILERPLATE_ROLES
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
