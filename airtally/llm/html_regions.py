"""Detect page regions: boilerplate, the densest text container and its enclosing article."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

from airtally.llm.html_blocks import CONTENT, HEADER, MIXED, Block, Element, Page

# Headings that end the article. The rest of their container is treated as boilerplate.
_POST_ARTICLE_PATTERN = re.compile(
    r"(?:\d+ |reader |user )?(?:comments?|replies|responses)(?: \(\d+\))?:?"
    r"|leave a (?:comment|reply)|related(?: articles| posts| stories)?:?"
    r"|you (?:may|might) also like|most (?:popular|read)",
    re.IGNORECASE,
)
# Score multiplier for a container with a headline inside it or up to this many blocks before it.
_HEADLINE_FACTOR, _HEADLINE_REACH = 3, 3


class Regions:
    """Per-block lists of containers (`holders`) and of membership in each region type."""

    def __init__(self, page: Page):
        self._blocks = blocks = page.blocks
        self._prose = [0, *accumulate(block.prose for block in blocks)]
        self._paragraphs = [
            0,
            *accumulate(block.element.tag == "p" for block in blocks),
        ]
        self._top_headings = [
            0,
            *accumulate(block.element.tag == "h1" for block in blocks),
        ]
        self.holders = [_find_container(block) for block in blocks]

        content_elements = list(filter(self._is_content, page.marked))
        self.in_content = self._covered(
            (elem.first, elem.end) for elem in content_elements
        )
        self.is_headline = self._find_headlines(page.marked, content_elements)
        self._headlines = [0, *accumulate(self.is_headline)]
        boilerplate_spans = (
            (elem.first, elem.end) for elem in page.marked if self._is_furniture(elem)
        )
        post_article_spans = [*self._afterwords(), *self._replies(content_elements)]
        self.in_furniture = self._covered([*boilerplate_spans, *post_article_spans])

        densest = self._densest()
        self.in_densest = self._covered(_get_spans_with_siblings(densest, self.holders))
        enclosing_elements = [
            elem
            for elem in content_elements
            if densest and elem.first <= densest.first and densest.end <= elem.end
        ]
        article = max(
            enclosing_elements,
            key=lambda elem: (elem.tag == "article", elem.depth),
            default=None,
        )
        self.in_article = self.in_content
        if article:
            headline_spans = self._headline_before(article)
            self.in_article = self._covered(
                [*_get_spans_with_siblings(article, content_elements), *headline_spans]
            )

    def _is_content(self, element: Element) -> bool:
        """Return whether an element is content. A `MIXED` element needs an h1 and a paragraph."""
        if element.role == MIXED:
            return bool(
                _sum_over_element(element, self._top_headings)
                and _sum_over_element(element, self._paragraphs)
            )
        return element.role == CONTENT

    def _find_headlines(
        self, marked_elements: list[Element], content_elements: list[Element]
    ) -> list[bool]:
        """Flag h1 blocks and, if they are all site titles, the first h2 that starts any content."""
        is_headline = [block.element.tag == "h1" for block in self._blocks]
        in_header = self._covered(
            (elem.first, elem.end) for elem in marked_elements if elem.role == HEADER
        )
        block_flags = zip(is_headline, self.in_content, in_header)
        if not any(
            is_h1 and (is_content or not is_header)
            for is_h1, is_content, is_header in block_flags
        ):
            start_indices = (elem.first for elem in content_elements)
            if h2_indices := [
                i for i in start_indices if self._blocks[i].element.tag == "h2"
            ]:
                is_headline[min(h2_indices)] = True
        return is_headline

    def _is_furniture(self, element: Element) -> bool:
        """Return whether an element is boilerplate, exempting page wrappers and article headers."""
        has_headline = _sum_over_element(element, self._headlines) > 0
        text_ratio = _sum_over_element(element, self._prose) / (self._prose[-1] or 1)
        is_wrapper = (has_headline and text_ratio > 0.6) or (
            element.tag == "form" and text_ratio > 0.95
        )
        if self._is_content(element) or element.tag == "main" or is_wrapper:
            return False
        return element.role != HEADER or not (
            self.in_content[element.first] and has_headline
        )

    def _replies(self, content_elements: list[Element]) -> Iterator[tuple[int, int]]:
        """Yield comment and teaser spans: nested articles after the outer article's paragraphs."""
        articles = (elem for elem in content_elements if elem.tag == "article")
        outer = None
        for article in sorted(articles, key=lambda elem: (elem.first, elem.depth)):
            is_nested = outer and article.end <= outer.end
            follows_paragraph = (
                is_nested
                and self._paragraphs[article.first] > self._paragraphs[outer.first]
            )
            if follows_paragraph and not _sum_over_element(article, self._headlines):
                yield article.first, article.end
            else:
                outer = article

    def _afterwords(self) -> Iterator[tuple[int, int]]:
        for i, block in enumerate(self._blocks):
            if block.element.tag in (
                "h2",
                "h3",
                "h4",
                "h5",
            ) and _POST_ARTICLE_PATTERN.fullmatch(block.text):
                yield i, self.holders[i].end

    def _densest(self) -> Element | None:
        text_lengths = Counter()
        for block, container, is_boilerplate in zip(
            self._blocks, self.holders, self.in_furniture
        ):
            text_lengths[container] += 0 if is_boilerplate else block.prose

        def score_container(container: Element) -> tuple[bool, float]:
            window_start = max(container.first - _HEADLINE_REACH, 0)
            factor = (
                _HEADLINE_FACTOR
                if self._headlines[container.end] > self._headlines[window_start]
                else 1
            )
            return (
                bool(text_lengths[container] and self.in_content[container.first]),
                factor * text_lengths[container],
            )

        return max(text_lengths, key=score_container, default=None)

    def _headline_before(self, article: Element) -> list[tuple[int, int]]:
        if _sum_over_element(article, self._headlines):
            return []
        preceding_indices = range(
            max(article.first - _HEADLINE_REACH, 0), article.first
        )
        return [(i, i + 1) for i in preceding_indices if self.is_headline[i]]

    def _covered(self, spans: Iterable[tuple[int, int]]) -> list[int]:
        """Count the spans covering each block."""
        deltas = [0] * (len(self._blocks) + 1)
        for start, end in spans:
            deltas[start] += 1
            deltas[end] -= 1
        return list(accumulate(deltas[:-1]))


def _sum_over_element(element: Element, prefix_sums: list[float]) -> float:
    """Sum a per-block value over an element's blocks using its prefix sums."""
    return prefix_sums[element.end] - prefix_sums[element.first]


def _find_container(block: Block) -> Element:
    """Return the block's nearest ancestor that is content or a multi-block non-paragraph."""
    element = block.element
    while element.parent and element.role != CONTENT:
        if element.tag != "p" and element.end - element.first > 1:
            break
        element = element.parent
    return element


def _get_spans_with_siblings(
    element: Element | None, candidates: Iterable[Element]
) -> list[tuple[int, int]]:
    """Return the spans of an element and its matching siblings, as text may be split over them."""
    if element is None:
        return []
    can_match_siblings = element.tag == "section" or (
        element.tag != "article" and element.attributes
    )
    sibling_key = (element.parent, element.tag, element.attributes)
    siblings = {
        elem
        for elem in candidates
        if can_match_siblings
        and (elem.parent, elem.tag, elem.attributes) == sibling_key
    }
    return [(elem.first, elem.end) for elem in siblings | {element}]
