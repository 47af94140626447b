"""Split an HTML page into leaf blocks: runs of visible text between block-level tags."""

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

ARTICLE, FURNITURE = "article", "furniture"

# The block-level elements of HTML.
BLOCK_TAGS = (
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p"
    " pre section summary table tbody td tfoot th thead tr ul"
).split()
TAG_IDS = {tag: tag_id for tag_id, tag in enumerate(BLOCK_TAGS)}

# Elements whose content is not parsed as markup, and elements whose content is not extracted.
_RAW_TEXT_TAGS = ("script", "style", "title", "textarea")
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Landmarks: tags and class/id/role keywords that mark an element as article or boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_COMMENT_WORDS = frozenset("comment comments discussion replies reply respond".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS.union(
    _ADVERT_WORDS,
    "alert aside banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies"
    " copyright disclaimer foot footer gdpr header login masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup recommended related share sharing side sidebar signup"
    " social subscribe toolbar topbar widget".split(),
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())

# Every branch also matches at the end of the input, so malformed markup is never rescanned.
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
# A character reference far outside the Unicode range, which may exceed Python's int digit limit.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD_PATTERN = re.compile(r"\b(?:has|no|with)[-_]\S+|([A-Z]?[a-z]+|[A-Z]+)")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element that spans the page's blocks from ``first`` to ``stop`` (exclusive).

    Some sites wrap the whole page in a form, or name the page wrapper after its sidebar. Such an
    element looks like boilerplate, so ``may_wrap`` flags that it could still contain the article.
    """

    tag: str
    parent: "Element | None"
    landmark: str | None
    may_wrap: bool
    first: int
    stop: int = 0


class Block(NamedTuple):
    text: str
    link_chars: int
    element: Element


class Page(NamedTuple):
    """A parsed page. ``elements`` are in document order, so parents precede their children."""

    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str | None, blind_to: Container[str] = ()) -> Page:
    """Parse a whole page into blocks, tolerating malformed HTML.

    Landmarks whose type is in ``blind_to`` are treated as plain divs. In each block, character
    references are decoded and whitespace is trimmed and collapsed to single spaces.
    """
    html = html or ""
    builder = _PageBuilder(blind_to)
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            builder.add_text(html[pos : match.start()])
        pos = match.end()
        is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            builder.end_tag(tag.lower())
        elif tag and (tag := tag.lower()) in _RAW_TEXT_END_PATTERNS:
            pos = (
                pos
                if attributes.endswith("/")
                else _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
            )
        elif tag:
            builder.start_tag(tag, attributes)
    builder.add_text(html[pos:])
    return builder.finish()


class _PageBuilder:
    """Tracks the stack of open block-level and skipped elements. Skipped ones have no ``Element``."""

    def __init__(self, blind_to: Container[str]) -> None:
        self._blind_to = blind_to
        self._page = Page([], [Element("body", None, None, True, 0)])
        self._open: list[tuple[str, Element | None]] = [("", self._page.elements[0])]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._link_depth = 0

    def add_text(self, text: str) -> None:
        if self._open[-1][1] is not None:
            self._pieces.append(
                unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", text))
            )
            self._link_chars += len(self._pieces[-1].strip()) if self._link_depth else 0

    def start_tag(self, tag: str, attribute_text: str) -> None:
        if tag == "a":
            self._link_depth = (
                len(self._open) if "href" in attribute_text.lower() else 0
            )
        elif tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in _NON_TEXT_TAGS and not attribute_text.endswith("/"):
            self._push(tag, None)
        elif tag in ("span", "ins"):
            if self._open_counts.get(tag) or _is_inline_boilerplate(
                _parse_attributes(attribute_text)
            ):
                self._push(tag, None)
        elif tag in TAG_IDS and tag != "body":
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self._end_block()
            self._push(tag, self._new_element(tag, attribute_text))

    def end_tag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        elif self._open_counts.get(tag):
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def finish(self) -> Page:
        while self._open:
            self._pop()
        return self._page

    def _new_element(self, tag: str, attribute_text: str) -> Element | None:
        parent = self._open[-1][1]
        attributes = _parse_attributes(attribute_text)
        if parent is None or (attributes and _is_hidden(attributes)):
            return None
        words = _extract_name_words(tag, attributes) if attributes else set()
        landmark = _classify_landmark(tag, words)
        if landmark in self._blind_to:
            tag, landmark = "div", None
        may_wrap = tag in ("div", "form") and not words & _COMMENT_WORDS
        self._page.elements.append(
            Element(tag, parent, landmark, may_wrap, len(self._page.blocks))
        )
        return self._page.elements[-1]

    def _push(self, tag: str, element: Element | None) -> None:
        self._open.append((tag, element))
        self._open_counts[tag] += 1

    def _pop(self) -> str:
        self._end_block()
        tag, element = self._open.pop()
        self._open_counts[tag] -= 1
        if element is not None:
            element.stop = len(self._page.blocks)
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return tag

    def _end_block(self) -> None:
        if self._pieces and (element := self._open[-1][1]) is not None:
            if text := " ".join("".join(self._pieces).split()):
                self._page.blocks.append(
                    Block(text, min(self._link_chars, len(text)), element)
                )
            self._pieces, self._link_chars = [], 0


def _parse_attributes(text: str) -> dict[str, str]:
    return (
        {name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(text)}
        if text
        else {}
    )


def _is_inline_boilerplate(attributes: dict[str, str]) -> bool:
    return _is_hidden(attributes) or bool(
        _extract_name_words("span", attributes) & _ADVERT_WORDS
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _extract_name_words(tag: str, attributes: dict[str, str]) -> set[str]:
    # Ignore a heading's id: it usually repeats the heading text and says nothing about its role.
    attribute_names = ("class", "role") if tag[0] == "h" else ("class", "id", "role")
    joined_values = " ".join(attributes.get(name, "") for name in attribute_names)
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(joined_values)}


def _classify_landmark(tag: str, words: set[str]) -> str | None:
    if tag in ("article", "main"):
        return FURNITURE if tag == "article" and words & _COMMENT_WORDS else ARTICLE
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        return FURNITURE
    return ARTICLE if words & _ARTICLE_WORDS else None
