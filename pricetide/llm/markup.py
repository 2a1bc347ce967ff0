"""Parse possibly malformed HTML into a tree of block elements and text blocks."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import takewhile
from typing import NamedTuple

_MAX_DEPTH = 48

# Elements that start a new text block, grouped by whether they mostly contain other blocks or text.
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav section "
    "table tbody td tfoot thead tr".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr legend li ol p pre summary "
    "th ul".split()
)
# Elements whose content is excluded from the page text.
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE)
    for tag in "audio button canvas iframe noscript script select style svg template textarea title video".split()
}
# Inline elements that may be hidden or contain an advert.
_INLINE_TAGS = frozenset("a b em i ins small span strong".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"tr", "td", "th"}
# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice popup "
    "promo related replies share sidebar social sponsor sponsored subscribe".split()
)
# Keywords after these words describe an element's contents or topic rather than its role, e.g. "has-comments".
_QUALIFIERS = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z])")
# Words with more than one digit are treated as generated identifiers and ignored.
_NAME_WORD = re.compile(r"(?<![a-z0-9])([a-z]+)\d?(?![a-z0-9])")


class Block(NamedTuple):
    """A whitespace-normalised text block, with its index in the page and its link character count."""

    number: int
    text: str
    link_chars: int


@dataclass(slots=True)
class Element:
    """A block element. ``label`` combines its tag with the words in its class, id and role attributes."""

    tag: str
    label: str
    is_furniture: bool = False
    children: list = field(default_factory=list)
    prose_chars: int = 0
    has_headline: bool = False


def _tokenise(page: str) -> Iterator[tuple[str, str | None, str | None]]:
    """Yield each text segment with the following tag and that tag's attributes (``None`` for end tags)."""
    position, unclosed_tags = 0, set()
    while match := _MARKUP.search(page, position):
        text = page[position : match.start()]
        position = match.end()
        slash, tag, attributes = match.groups()
        tag = tag and tag.lower()
        if (
            tag in _SKIPPED_TAG_END_PATTERNS
            and tag not in unclosed_tags
            and not slash
            and not attributes.endswith("/")
        ):
            if end_match := _SKIPPED_TAG_END_PATTERNS[tag].search(page, position):
                position = end_match.end()
            elif tag in ("script", "style"):
                position = len(page)
            else:
                unclosed_tags.add(tag)
        yield text, tag, None if slash else attributes
    yield page[position:], None, None


def _unescape(text: str) -> str:
    # Very long numeric references can exceed Python's integer parsing limit, and are not valid characters anyway.
    return html.unescape(
        re.sub(r"&#\d{99,};?", "\ufffd", text) if "&#" in text else text
    )


def _build_element(tag: str, attributes: str, in_article: bool) -> Element:
    label_words = set()
    boilerplate_markers = {tag} & _BOILERPLATE_TAGS
    is_hidden = False
    for name, value in _ATTRIBUTE.findall(attributes):
        if (name := name.lower()) in ("class", "id", "role"):
            for token_words in map(
                _NAME_WORD.findall, _CAMEL_CASE_BOUNDARY.sub("-", value).lower().split()
            ):
                label_words.update(token_words)
                boilerplate_markers |= _BOILERPLATE_WORDS.intersection(
                    takewhile(lambda word: word not in _QUALIFIERS, token_words)
                )
        is_hidden |= (
            name == "hidden"
            or name == "style"
            and "display:none" in value.lower().replace(" ", "")
        )
    if in_article:
        boilerplate_markers.discard("header")
    return Element(
        tag,
        ".".join([tag, *sorted(label_words)] + ["hidden"] * is_hidden),
        is_hidden or bool(boilerplate_markers),
    )


class _PageParser:
    def __init__(self):
        self.root = Element("page", "page")
        self.blocks = []
        self._open = [self.root]
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        self._muted = []
        self._has_article_begun = False

    def read(self, page: str) -> None:
        for text, tag, attributes in _tokenise(page):
            if text and not self._muted:
                self._parts.append(_unescape(text))
                self._link_chars += len(text) * self._in_link
            if tag in _BLOCK_TAGS:
                self._end_block()
                if attributes is None:
                    self._end(tag)
                elif tag != "hr":
                    self._start(tag, attributes)
            elif tag:
                self._inline(tag, attributes)
        self._end_block()
        while len(self._open) > 1:
            self._pop()

    def _inline(self, tag: str, attributes: str | None) -> None:
        if tag == "br":
            self._parts.append(" ")
        elif tag == "a":
            self._in_link = attributes is not None and "href" in attributes.lower()
        if attributes is None:
            if tag in self._muted[-1:]:
                self._muted.pop()
        # Inside <pre>, classes such as "comment" are only syntax highlighting.
        elif tag in _INLINE_TAGS and not self._open_tags["pre"]:
            if (
                self._muted
                or attributes
                and _build_element(tag, attributes, True).is_furniture
            ):
                self._muted.append(tag)

    def _end_block(self) -> None:
        if self._parts and (
            text := b" ".join("".join(self._parts).encode().split()).decode().strip()
        ):
            block = Block(len(self.blocks), text, min(self._link_chars, len(text)))
            self.blocks.append(block)
            self._open[-1].children.append(block)
            self._open[-1].prose_chars += len(text) - block.link_chars
        self._parts, self._link_chars, self._muted = [], 0, []

    def _start(self, tag: str, attributes: str) -> None:
        while self._open[-1].tag == "p" or self._open[
            -1
        ].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._pop()
        in_article = self._open_tags["article"] > 0
        element = _build_element(
            tag, attributes, in_article or self._open_tags["main"] > 0
        )
        element.has_headline = tag in ("h1", "main")
        # Treat a nested <article> that follows the outer article's paragraphs as a reader comment.
        self._has_article_begun = in_article and (self._has_article_begun or tag == "p")
        element.is_furniture |= tag == "article" and self._has_article_begun
        if len(self._open) < _MAX_DEPTH:
            self._open[-1].children.append(element)
        elif not element.is_furniture:
            element.children = self._open[-1].children
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(remaining, 0):
            self._pop()

    def _pop(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self._open[-1].prose_chars += element.prose_chars
        self._open[-1].has_headline |= element.has_headline
        self._in_link = False


def parse_page(page: str) -> tuple[Element, list[Block]]:
    """Return a page's root element and ordered text blocks. Text beyond the depth limit is attached to an ancestor."""
    parser = _PageParser()
    parser.read(page)
    return parser.root, parser.blocks
