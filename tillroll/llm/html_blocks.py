"""Parse an HTML page into leaf blocks: runs of text not interrupted by a block-level element."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Element categories from the HTML standard.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)

# Start tag -> open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME_PATTERN = re.compile(r"(?<![^\W_])[^\W\d_]*\d+[^\W\d_][^\W_]*")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element, with its class, id and role tokens and totals for its subtree."""

    tag: str
    names: frozenset[str]
    parent: "Element | None"
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    has_title: bool = False


class Block(NamedTuple):
    """A run of text with whitespace collapsed, and its nearest enclosing block-level element."""

    text: str
    link_chars: int
    element: Element


class Page(NamedTuple):
    """A page's blocks in document order, and its block-level elements with parents before children."""

    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse any string as HTML, tolerating unclosed, unmatched and misnested tags."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    for element in reversed(parser.elements):
        if parent := element.parent:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links
            parent.has_title |= element.has_title
    return Page(parser.blocks, parser.elements)


class _OpenTag(NamedTuple):
    tag: str
    element: Element
    in_link: bool
    is_hidden: bool


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("page", frozenset(), None)]
        self._open = [_OpenTag("page", self.elements[0], False, False)]
        self._open_tags: Counter[str] = Counter()
        self._runs: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = (
            tag not in _INLINE_TAGS
            and tag not in _IGNORED_TAGS
            and not self._open[-1].is_hidden
        )
        if tag in _VOID_TAGS:
            if is_block:
                self._runs.append(" ")
            return
        if is_block:
            self._end_block()
            implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
            while (
                parent_tag := self._open[-1].element.tag
            ) == "p" or parent_tag in implied_end_tags:
                self.handle_endtag(parent_tag)
        attributes = {name: value or "" for name, value in attrs}
        _, element, in_link, is_hidden = self._open[-1]
        if is_block:
            element = Element(
                tag, _extract_name_tokens(attributes), element, has_title=tag == "h1"
            )
            self.elements.append(element)
        is_link = tag == "a" and "href" in attributes
        element.links += is_link
        is_hidden = is_hidden or tag in _IGNORED_TAGS or _is_hidden(attributes)
        self._open.append(_OpenTag(tag, element, in_link or is_link, is_hidden))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag in ("p", "br"):
                self._runs.append(" ")
            return
        while True:
            if self._open[-1].element is not self._open[-2].element:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._runs.append(data)
            self._link_chars += len(data.strip()) * self._open[-1].in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Older versions of Python raise on an unknown "<![", which browsers parse as a comment.
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._runs).split()):
            block = Block(
                text, min(self._link_chars, len(text)), self._open[-1].element
            )
            block.element.chars += len(text)
            block.element.link_chars += block.link_chars
            self.blocks.append(block)
        self._runs, self._link_chars = [], 0


def _extract_name_tokens(attributes: dict[str, str]) -> frozenset[str]:
    if not attributes:
        return frozenset()
    raw_names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return frozenset(
        map(
            str.lower,
            _NAME_TOKEN_PATTERN.findall(_GENERATED_NAME_PATTERN.sub(" ", raw_names)),
        )
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
