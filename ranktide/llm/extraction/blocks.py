"""Parse HTML into leaf blocks: the text segments between block-level element boundaries."""

import functools
import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by layout and parsing behaviour.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes. Any block-level start tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and keywords in class names, ids and ARIA roles, that identify page regions.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond "
    "search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
HEADER_WORDS = frozenset("head header top".split())
CONTENT_WORDS = frozenset("article body content entry main post story text".split())

# Modifier classes such as "has-sidebar" describe what accompanies an element, not its own role.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|no|with|without|category|tag)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Context(NamedTuple):
    """State a node inherits from its ancestors: the nearest block-level tag, ancestor tags and role flags."""

    tag: str = "body"
    ancestors: frozenset[str] = frozenset()
    in_marked_furniture: bool = False
    in_form: bool = False
    in_named_content: bool = False
    in_link: bool = False
    hidden: bool = False

    @property
    def in_furniture(self) -> bool:
        """Whether the markup identifies this node as boilerplate. A form wrapping a whole article does not count."""
        return self.in_marked_furniture or self.in_form

    @property
    def landmark(self) -> int:
        """Content landmark rank: 3 in ``<article>``, 2 in ``<main>``, 1 under a content class, id or role, else 0."""
        return (
            3
            if "article" in self.ancestors
            else 2 if "main" in self.ancestors else int(self.in_named_content)
        )


class Block(NamedTuple):
    """A leaf block's decoded, whitespace-normalised text, its link density and its context."""

    text: str
    link_share: float
    context: Context


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return all visible blocks in document order. Tolerates unclosed and unmatched tags, and never raises."""
    parser = _BlockParser()
    # HTMLParser rejects unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.blocks


@functools.lru_cache(maxsize=4096)
def _child_context(outer: Context, tag: str, names: str, hidden: bool) -> Context:
    """Derive an element's context. Ignore ``names`` on ``<body>`` and ``<main>``, as they describe the whole page."""
    use_names = tag not in ("html", "body", "main")
    words = (
        {word.lower() for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))}
        if use_names
        else set()
    )
    is_content = not words.isdisjoint(CONTENT_WORDS)
    is_page_header = (tag == "header" or not words.isdisjoint(HEADER_WORDS)) and not (
        is_content or outer.landmark
    )
    is_boilerplate = (
        tag in BOILERPLATE_TAGS and tag != "form"
    ) or not words.isdisjoint(BOILERPLATE_WORDS)
    hidden = outer.hidden or hidden or tag in _NON_TEXT_TAGS
    if tag in _INLINE:
        return outer._replace(in_link=outer.in_link or tag == "a", hidden=hidden)
    return Context(
        tag,
        (
            outer.ancestors | {tag}
            if tag.isalnum() and len(outer.ancestors) < 64
            else outer.ancestors
        ),
        (outer.in_marked_furniture and tag != "main")
        or is_boilerplate
        or is_page_header,
        (outer.in_form and tag not in ("article", "main")) or tag == "form",
        outer.in_named_content or is_content,
        outer.in_link,
        hidden,
    )


class _BlockParser(HTMLParser):
    """Streaming parser that tracks only open elements and takes constant time per tag at any nesting depth."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [("", Context())]
        self._open: Counter[str] = Counter()
        self._runs: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._is_border(tag):
            self.end_block()
        if tag not in _INLINE and tag not in _NON_TEXT_TAGS and tag != "br":
            while (
                innermost := self._stack[-1][1].tag
            ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(innermost)
        if tag not in _VOID:
            attributes = {name: value or "" for name, value in attrs}
            names = " ".join(
                attributes[name]
                for name in ("class", "id", "role")
                if name in attributes
            )
            hidden = "hidden" in attributes or bool(
                _HIDING_STYLE.search(attributes.get("style", ""))
            )
            self._stack.append(
                (tag, _child_context(self._stack[-1][1], tag, names, hidden))
            )
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._is_border(tag):
            self.end_block()
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        context = self._stack[-1][1]
        if not context.hidden:
            self._runs.append(data)
            self._link_chars += len(data.strip()) * context.in_link

    def end_block(self) -> None:
        """Flush the text buffered since the last boundary as a block, unless it is only whitespace."""
        if text := " ".join("".join(self._runs).split()):
            self.blocks.append(
                Block(text, min(self._link_chars / len(text), 1.0), self._stack[-1][1])
            )
        self._runs, self._link_chars = [], 0

    def _is_border(self, tag: str) -> bool:
        return (
            tag not in _INLINE
            and tag not in _NON_TEXT_TAGS
            and not self._stack[-1][1].hidden
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        while True:
            open_tag = self._stack[-1][0]
            if tag in _INLINE and self._is_border(open_tag):
                return
            self._stack.pop()
            self._open[open_tag] -= 1
            if open_tag == tag:
                return
