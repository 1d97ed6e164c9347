"""Parse HTML, including malformed markup, into blocks of visible text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import Self

# HTML tag categories.
_VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
_FORMATTING_TAGS = {*"b big em font i mark s small strike strong sub sup tt u".split()}
_INLINE_TAGS = {
    *"a abbr acronym bdi bdo cite code data del dfn ins kbd label nobr picture q".split(),
    *"rp rt ruby samp span time var".split(),
}
_INVISIBLE_TAGS = {
    *"audio button canvas iframe noscript object script select style svg".split(),
    *"template textarea title video".split(),
}
# These tags are optional in HTML, so a synthetic root element represents them.
_DOCUMENT_TAGS = {"html", "head", "body"}

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element spanning the page's blocks from index `start` to `end` (exclusive).

    `names` contains the values of its class, id and role attributes.
    """

    tag: str
    names: str = ""
    parent: Self | None = field(default=None, repr=False)
    hidden: bool = False
    start: int = 0
    end: int = 0

    def holds(self, other: Self) -> bool:
        """Return whether this element contains all blocks of `other`."""
        return self.start <= other.start and other.end <= self.end


@dataclass(frozen=True)
class Block:
    """Text between two block boundaries. `prose` is the same text with link text removed."""

    text: str
    prose: str
    element: Element


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the non-empty root and block-level elements, parents first, and the text blocks."""
    parser = _BlockParser()
    # The standard parser raises on unknown marked sections, which browsers treat as comments, and
    # on character references with thousands of digits.
    parser.feed(re.sub(r"&#\d{100,};?", "\ufffd", html.replace("<![", "<!_[")))
    parser.close()
    return [
        element for element in parser.elements if element.end > element.start
    ], parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("body")]
        self.blocks: list[Block] = []
        # Stack of open elements, each paired with the block-level element that owns its text.
        self._open = [(self.elements[0], self.elements[0])]
        self._open_tags = Counter()
        self._in_link = False
        self._text, self._prose = [], []

    def handle_starttag(self, tag, attrs):
        if tag in ("br", "hr") and not self._open[-1][0].hidden:
            self._end_block()
        if tag in _VOID_TAGS or tag in _FORMATTING_TAGS or tag in _DOCUMENT_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        hidden = (
            self._open[-1][0].hidden or tag in _INVISIBLE_TAGS or _is_hidden(attributes)
        )
        is_block = not hidden and tag not in _INLINE_TAGS
        if is_block:
            self._end_block()
            while (
                open_tag := self._open[-1][1].tag
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.handle_endtag(open_tag)

        names = " ".join(
            attributes[name] for name in ("class", "id", "role") if name in attributes
        )
        parent = self._open[-1][1]
        element = Element(tag, names, parent, hidden, start=len(self.blocks))
        if is_block:
            self.elements.append(element)
        self._open.append((element, element if is_block else parent))
        self._open_tags[tag] += 1
        if tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag):
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data):
        if not self._open[-1][0].hidden:
            self._text.append(data)
            if not self._in_link:
                self._prose.append(data)

    def close(self):
        # Discard a truncated trailing tag or comment, which would otherwise be emitted as text.
        if re.match("<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        while self._open:
            self._close_innermost()

    def _close_innermost(self) -> str:
        element, block_element = self._open[-1]
        if element is block_element:
            self._end_block()
        element.end = len(self.blocks)
        self._in_link &= element.tag != "a"
        self._open.pop()
        if self._open:
            self._open_tags[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            is_all_prose = len(self._prose) == len(self._text)
            prose = text if is_all_prose else " ".join("".join(self._prose).split())
            self.blocks.append(Block(text, prose, self._open[-1][1]))
        self._text, self._prose = [], []


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
