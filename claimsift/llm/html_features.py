"""Compute features for each leaf block from its ancestor tags, page position and text."""

from bisect import bisect_right
from collections import Counter
from enum import IntEnum
from itertools import accumulate

import numpy as np

from claimsift.llm.html_blocks import (
    ARTICLE,
    BLOCK_TAGS,
    FURNITURE,
    TAG_IDS,
    Element,
    Page,
)


class Zone(IntEnum):
    """A block's classification according to the page's landmarks."""

    UNMARKED = 0
    IN_ARTICLE = 1
    BESIDE_ARTICLE = 2
    IN_FURNITURE = 3


class RelativePosition(IntEnum):
    """A block's position relative to a page region. The region may span the whole page."""

    OUTSIDE = 0
    INSIDE = 1
    WHOLE_PAGE = 2


# The number of values of each categorical block feature. The core is the container with the most
# body text. One additional feature, ``ancestors``, is a bitmask with one bit per tag.
FEATURE_CARDINALITIES = {
    "zone": len(Zone),
    "in_core": len(RelativePosition),
    "under_headline": len(RelativePosition),
    "link_share": 4,
    "container_share": 5,
    "words": 7,
    "ends_sentence": 2,
    "has_copyright": 2,
    "tag": len(BLOCK_TAGS),
}
FEATURE_COLUMNS = (*FEATURE_CARDINALITIES, "ancestors")
INDICATOR_OFFSETS = dict(
    zip(
        FEATURE_COLUMNS,
        accumulate(FEATURE_CARDINALITIES.values(), initial=0),
        strict=True,
    )
)
NUM_INDICATORS = 2 * (INDICATOR_OFFSETS["ancestors"] + len(BLOCK_TAGS))

_REGION_COLUMN_INDICES = [
    FEATURE_COLUMNS.index("zone"),
    FEATURE_COLUMNS.index("under_headline"),
]
_CONTAINER_TAGS = frozenset("article aside div footer form header main nav td".split())
_CONTAINER_SHARE_BINS = (0.05, 0.2, 0.5, 0.8)
_LINK_SHARE_BINS = (0.01, 0.35, 0.75)
_WORD_COUNT_BINS = (2, 4, 8, 16, 32, 64)
# Element score multiplier, applied once for containing a headline and once for being an <article>.
_PROMINENCE = 3


def block_features(page: Page) -> np.ndarray:
    """Return a feature matrix with one row of ``FEATURE_COLUMNS`` per block."""
    if not page.blocks:
        return np.zeros((0, len(FEATURE_COLUMNS)), np.int64)
    layout = _Layout(page)
    rows = []
    for block_index, (text, link_chars, element) in enumerate(page.blocks):
        container_share = (
            layout.container_chars[layout.container[element]] / layout.running_chars
        )
        rows.append(
            (
                layout.zone(block_index),
                layout.place(block_index, layout.core),
                layout.place(block_index, layout.headline_part),
                bisect_right(_LINK_SHARE_BINS, link_chars / len(text)),
                bisect_right(_CONTAINER_SHARE_BINS, container_share),
                bisect_right(_WORD_COUNT_BINS, text.count(" ") + 1),
                text[-1] in ".!?…。”",
                "©" in text,
                TAG_IDS[element.tag],
                layout.ancestors[element],
            )
        )
    return np.array(rows, np.int64)


def one_hot_encode(features: np.ndarray) -> np.ndarray:
    """Encode each row of ``FEATURE_COLUMNS`` as ``NUM_INDICATORS`` binary indicators.

    The second half repeats the first for blocks with no landmark or layout signal, and is zero
    otherwise. This lets the model give more weight to the tags and text of those blocks.
    """
    matrix = np.zeros((len(features), NUM_INDICATORS // 2), np.float32)
    np.put_along_axis(
        matrix,
        features[:, :-1] + [INDICATOR_OFFSETS[name] for name in FEATURE_CARDINALITIES],
        1,
        axis=1,
    )
    matrix[:, INDICATOR_OFFSETS["ancestors"] :] = (
        features[:, -1:] >> np.arange(len(BLOCK_TAGS)) & 1
    )
    is_unstructured = (
        features[:, _REGION_COLUMN_INDICES]
        == [Zone.UNMARKED, RelativePosition.WHOLE_PAGE]
    ).all(axis=1, keepdims=True)
    return np.hstack([matrix, matrix * is_unstructured])


def same_region_as_previous(features: np.ndarray) -> np.ndarray:
    """Return a mask of the blocks that are in the same page region as the previous block."""
    return ~np.diff(features[:, _REGION_COLUMN_INDICES], axis=0, prepend=-1).any(axis=1)


def _contains_block(element: Element | None, block_index: int) -> bool:
    return element is not None and element.first <= block_index < element.stop


def _within(prefix_sums: list[int], element: Element) -> int:
    return prefix_sums[element.stop] - prefix_sums[element.first]


def _is_container(element: Element) -> bool:
    """Return whether an element is a layout container, not a text section or one-block wrapper."""
    if element.parent is None:
        return True
    is_top_section = element.tag == "section" and element.parent.parent is None
    return (
        element.tag in _CONTAINER_TAGS or is_top_section
    ) and element.stop - element.first > 1


class _Layout:
    """Locates a page's body (running) text: the text that is neither a link nor boilerplate."""

    def __init__(self, page: Page) -> None:
        self._blocks = blocks = page.blocks
        self._headlines = [
            0,
            *accumulate(block.element.tag == "h1" for block in blocks),
        ]
        non_link_chars = [len(block.text) - block.link_chars for block in blocks]
        self._inherit(page.elements, [0, *accumulate(non_link_chars)])

        body_chars = [
            n * (block.element not in self._furniture)
            for n, block in zip(non_link_chars, blocks)
        ]
        self._running = [0, *accumulate(body_chars)]
        self.running_chars = max(self._running[-1], 1)
        self.container_chars: Counter[Element] = Counter()
        for num_chars, block in zip(body_chars, blocks):
            self.container_chars[self.container[block.element]] += num_chars
        self.core, _ = max(
            self.container_chars.items(), key=lambda pair: self._weigh(*pair)
        )

        candidates = [
            element for element in page.elements if self._may_be_article(element)
        ]
        self._article = max(
            reversed(candidates),
            key=lambda e: self._weigh(e, _within(self._running, e)),
            default=None,
        )
        self._loose_headline = self._headline_before(self._article or self.core)
        self.headline_part = self.core
        while self.headline_part and not _within(self._headlines, self.headline_part):
            self.headline_part = self.headline_part.parent
        if self.headline_part in (None, page.elements[0]):
            self.headline_part = self.core

    def zone(self, block_index: int) -> Zone:
        element = self._blocks[block_index].element
        in_article = _contains_block(self._article, block_index)
        # The article's own header is boilerplate, except for the headline.
        no_prior_headline = (
            in_article
            and self._headlines[block_index] == self._headlines[self._article.first]
        )
        if element in self._furniture and not (
            no_prior_headline and element.tag == "h1"
        ):
            return Zone.IN_FURNITURE
        if self._article is None:
            return Zone.UNMARKED
        return (
            Zone.IN_ARTICLE
            if in_article or block_index == self._loose_headline
            else Zone.BESIDE_ARTICLE
        )

    def place(self, block_index: int, region: Element) -> RelativePosition:
        if region.stop - region.first == len(self._blocks):
            return RelativePosition.WHOLE_PAGE
        return (
            RelativePosition.INSIDE
            if _contains_block(region, block_index)
            or block_index == self._loose_headline
            else RelativePosition.OUTSIDE
        )

    def _inherit(self, elements: list[Element], char_prefix_sums: list[int]) -> None:
        root = elements[0]
        dominant_elements = [
            element
            for element in elements
            if 2 * _within(char_prefix_sums, element) > char_prefix_sums[-1]
        ]
        wrappers, contains_article = set(), False
        for element in reversed(dominant_elements):
            contains_article |= (
                element.landmark == ARTICLE or _within(self._headlines, element) > 0
            )
            if contains_article and element.may_wrap:
                wrappers.add(element)

        self.ancestors, self.container, self._furniture = {root: 0}, {root: root}, set()
        for element in elements[1:]:
            parent = element.parent
            self.ancestors[element] = self.ancestors[parent] | 1 << TAG_IDS[parent.tag]
            self.container[element] = (
                parent if _is_container(parent) else self.container[parent]
            )
            is_boilerplate = element.landmark == FURNITURE and element not in wrappers
            if is_boilerplate or parent in self._furniture:
                self._furniture.add(element)

    def _may_be_article(self, element: Element) -> bool:
        """Return whether an element is a candidate for the main article.

        A landmark alone is not enough: teasers and single paragraphs often have article-like names.
        """
        if element.landmark != ARTICLE or element.tag not in (
            *_CONTAINER_TAGS,
            "section",
        ):
            return False
        is_explicit_article = (
            element.tag == "article" and _within(self._headlines, element) > 0
        )
        return _within(self._running, element) > (
            0 if is_explicit_article else self.running_chars / 2
        )

    def _headline_before(self, body: Element) -> int | None:
        """Return the index of the headline just before ``body``, if ``body`` contains none."""
        if not _within(self._headlines, body):
            for block_index in reversed(range(body.first)):
                if (
                    element := self._blocks[block_index].element
                ) not in self._furniture:
                    return block_index if element.tag == "h1" else None
        return None

    def _weigh(self, element: Element, num_chars: int) -> int:
        num_signals = (_within(self._headlines, element) > 0) + (
            element.tag == "article"
        )
        return num_chars * _PROMINENCE**num_signals
