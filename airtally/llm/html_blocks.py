"""Parse possibly malformed HTML into visible text blocks with their positions in the DOM tree."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

CONTENT = "content"
FURNITURE = "furniture"
HEADER = "header"
HIDDEN = "hidden"
# Marked as both content and boilerplate, e.g. `post-meta` or `post comments-open`.
MIXED = "mixed"

# Tag names, grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes. Any block-level tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(["p", *_HEADING_TAGS], {"p", *_HEADING_TAGS}),
}

# Tag names and class, id or role keywords that identify page regions.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert aside banner breadcrumb breadcrumbs byline comment commentlist comments complementary"
    " consent contentinfo cookie cookies copyright crumbs dialog discussion disqus foot footer gdpr"
    " legal login masthead menu meta modal nav navbar navigation newsletter notice overlay pager"
    " pagination popular popup promo rail recommended related replies reply respond responses"
    " search share sharing side sidebar signup skip social subscribe tags toolbar topbar trending"
    " widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post prose story".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifier classes such as `has-sidebar` or `tag-social` do not indicate the element's own role.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|no|with|without|tag|category)[-_]\S*"
)
# Generated names such as `css-1ad2x` can match keywords by accident.
_GENERATED_NAME_PATTERN = re.compile(r"(?<![^\W_])[^\W_]*\d[a-z][^\W_]*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_HINT_PATTERN = re.compile(r"hidden|none|ad|sponsor", re.IGNORECASE)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the block index range `[first, end)`."""

    tag: str
    attributes: str
    role: str | None
    parent: "Element | None"
    depth: int
    first: int
    end: int = 0


class Block(NamedTuple):
    """Text between two block boundaries. `distance` is the DOM distance from the previous block."""

    text: str
    link_share: float
    element: Element
    distance: int

    @property
    def prose(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.link_share)


class Page:
    """A parsed page. `blocks` is in document order, and `marked` lists the elements with a role."""

    def __init__(self, source: str):
        self.blocks: list[Block] = []
        self.marked: list[Element] = []
        self._top = Element("", "", None, None, 0, 0)
        self._open: Counter[str | None] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._lowest = self._hidden = 0
        self._link_holder: Element | None = None

        position = 0
        while match := _MARKUP_PATTERN.search(source, position):
            self._add_text(source[position : match.start()])
            position = match.end()
            closing_slash, name, attributes = match.groups()
            tag = (name or "").lower()
            if closing_slash:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
                position = _END_TAG_PATTERNS[tag].search(source, position).end()
            elif tag:
                self._start_tag(tag, attributes)
        self._add_text(source[position:])
        self._end_block()
        while self._top.parent:
            self._close_top()
        self._top.end = len(self.blocks)

    def _add_text(self, text: str) -> None:
        if text and not self._hidden:
            if "&" in text:
                text = html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", text))
            self._parts.append(text)
            if self._link_holder:
                self._link_chars += len(text.strip())

    def _start_tag(self, tag: str, attributes: str) -> None:
        """Open an element. Inline elements are ignored unless they are links, hidden or ads."""
        is_self_closing = (
            tag in _VOID_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        )
        if tag in _INLINE_TAGS:
            if tag == "a":
                self._link_holder = self._top if "href" in attributes.lower() else None
            is_hidden = (
                _HIDDEN_HINT_PATTERN.search(attributes)
                and _infer_role(tag, attributes) == HIDDEN
            )
            if not (self._hidden or is_hidden):
                return
        role = HIDDEN if tag in _INLINE_TAGS else _infer_role(tag, attributes)
        if tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            self._end_block()
            while tag != "br" and self._top.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close_top()
        if not is_self_closing:
            depth = self._top.depth + 1
            self._top = Element(
                tag, attributes, role, self._top, depth, len(self.blocks)
            )
            self._open[tag] += 1
            self._hidden += role == HIDDEN

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._link_holder = None
        while self._open[tag] and self._close_top() != tag:
            pass
        if tag in ("p", "br"):
            self._end_block()

    def _close_top(self) -> str:
        self._end_block()
        closed, self._top = self._top, self._top.parent
        closed.end = len(self.blocks)
        self._open[closed.tag] -= 1
        self._hidden -= closed.role == HIDDEN
        self._lowest = min(self._lowest, self._top.depth)
        if closed is self._link_holder:
            self._link_holder = None
        if closed.role and closed.end > closed.first:
            self.marked.append(closed)
        return closed.tag

    def _end_block(self) -> None:
        if self._hidden or not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            prev_depth = self.blocks[-1].element.depth if self.blocks else 0
            distance = prev_depth + self._top.depth - 2 * self._lowest
            self.blocks.append(
                Block(text, min(self._link_chars / len(text), 1), self._top, distance)
            )
            self._lowest = self._top.depth
        self._parts, self._link_chars = [], 0


def _infer_role(tag: str, attributes: str) -> str | None:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    has_hidden_style = "style" in attrs and _HIDDEN_STYLE_PATTERN.search(attrs["style"])
    if (
        tag in _NON_TEXT_TAGS
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or has_hidden_style
    ):
        return HIDDEN
    # Ignore heading ids, which repeat the heading text, and body classes, which are page-wide.
    attr_keys = ["class", "role", "itemprop"] + ([] if tag in _HEADING_TAGS else ["id"])
    names = " ".join(attrs[key] for key in attr_keys if key in attrs)
    return None if tag in ("html", "body") else _infer_role_from_names(tag, names)


@lru_cache(maxsize=1024)
def _infer_role_from_names(tag: str, names: str) -> str | None:
    semantic_names = _GENERATED_NAME_PATTERN.sub(
        "", _DESCRIPTIVE_CLASS_PATTERN.sub("", names)
    )
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(semantic_names)}
    if tag in _INLINE_TAGS:
        return HIDDEN if words & _ADVERT_WORDS else None
    if tag in _BOILERPLATE_TAGS:
        return FURNITURE
    is_content = tag in ("article", "main") or words & _CONTENT_WORDS
    if words & _BOILERPLATE_WORDS:
        return MIXED if is_content else FURNITURE
    if tag == "header" or "header" in words:
        return HEADER
    return CONTENT if is_content else None
