"""Text line extraction from a single HTML page.

Removes boilerplate identifiable from markup alone: scripts, menus, forms, and elements whose names
suggest adverts or comments. The remaining boilerplate is detected by comparing pages; see
:mod:`modelyard.llm.pages`.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
      | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
_TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | _TABLE_TAGS
    | frozenset(
        """address article aside body center details dialog div fieldset footer form header html main
    menu nav section summary""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dd", "dt"),
    "dd": ("dd", "dt"),
    "a": ("a",),
} | {
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and ARIA roles that are always boilerplate, and class or id keywords that suggest it.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe label menu nav noscript object select svg
    template video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright discussion foot footer masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing
    side sidebar signup social sponsor sponsored subscribe topbar widget""".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())

# Elements nested deeper than this are treated as part of their parent, as in browsers.
_MAX_DEPTH = 256


@dataclass(eq=False)
class Element:
    """An HTML element and its boilerplate classification.

    ``foreign`` marks definite boilerplate, ``suspect`` marks likely boilerplate based on the tag or
    attributes, and ``is_content`` marks elements whose tag or attributes suggest main content.
    """

    tag: str
    parent: Element | None = None
    style: str = ""
    foreign: bool = False
    suspect: bool = False
    is_content: bool = False

    def lineage(self) -> Iterator[Element]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(eq=False)
class Line:
    """The text between two block boundaries, with its enclosing blocks, innermost first."""

    text: str
    link_share: float
    blocks: Sequence[Element]

    @property
    def container(self) -> Element:
        """The innermost enclosing block that is not a prose element."""
        return next(block for block in self.blocks if block.tag not in PROSE_TAGS)


def _build_element(tag: str, attribute_text: str, parent: Element) -> Element:
    is_boilerplate = parent.foreign or tag in _BOILERPLATE_TAGS
    element = Element(tag, parent, foreign=is_boilerplate)
    element.suspect, element.is_content = tag in ("form", "header"), tag in (
        "article",
        "main",
    )
    if is_boilerplate or not attribute_text or tag in ("html", "body"):
        return element
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    element.style = attrs.get("class", "")
    names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    words = set(map(str.lower, _NAME_WORD.findall(_STATE_CLASS.sub("", names))))
    element.is_content |= not words.isdisjoint(_CONTENT_WORDS)
    element.suspect |= "header" in words or not words.isdisjoint(_BOILERPLATE_WORDS)
    element.foreign = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or attrs.get("role") in _BOILERPLATE_ROLES
        or bool(_INVISIBLE_STYLE.search(attrs.get("style", "")))
        or (element.suspect and tag == "span")
    )
    return element


class _PageParser:
    """A lenient HTML parser that collects text lines and implicitly closes unclosed tags."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._open = [Element("html")]
        self._texts: list[str] = []
        self._linked = 0

    def text(self, text: str) -> None:
        if not self._open[-1].foreign:
            self._texts.append(html.unescape(text))
            self._linked += len(text.strip()) * any(
                element.tag == "a" for element in self._open
            )

    def end_line(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            blocks = [
                element
                for element in reversed(self._open)
                if element.tag in _BLOCK_TAGS
            ]
            self.lines.append(Line(text, min(1.0, self._linked / len(text)), blocks))
        self._texts, self._linked = [], 0

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self.end_line()
        for implied in ("p",) * (tag in _BLOCK_TAGS) + _IMPLIED_END_TAGS.get(tag, ()):
            open_tags = (
                e.tag
                for e in reversed(self._open)
                if e.tag in _BLOCK_TAGS or e.tag == implied
            )
            if next(open_tags) == implied:
                self.end(implied)
        is_closed = tag in _VOID_TAGS or (
            attribute_text.endswith("/") and tag in _BOILERPLATE_TAGS
        )
        if not is_closed and len(self._open) < _MAX_DEPTH:
            self._open.append(_build_element(tag, attribute_text, self._open[-1]))

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        for depth in range(len(self._open) - 1, 0, -1):
            open_tag = self._open[depth].tag
            if open_tag == tag or (open_tag in HEADINGS and tag in HEADINGS):
                del self._open[depth:]
                return
            if (
                open_tag in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and tag not in _BOILERPLATE_TAGS
            ):
                return


def _find_content_wrappers(lines: Sequence[Line]) -> set[Element]:
    """Find the elements that wrap the main content, even if they are named like boilerplate."""
    lengths, wrappers = Counter(), set()
    for line in lines:
        for block in line.blocks:
            lengths[block] += len(line.text)
    half_length = max(lengths.values(), default=0) / 2
    for element in lengths:
        ancestors = (block for block in element.lineage() if block.tag != "header")
        if element.tag == "main":
            wrappers.update(ancestors)
        elif element.tag == "h1":
            wrappers.update(
                block
                for block in ancestors
                if lengths[block] - lengths[element] > half_length
            )
        elif element.is_content and lengths[element] > half_length:
            wrappers.update(block for block in ancestors if block.tag == "form")
    return wrappers


def _drop_likely_boilerplate(lines: Sequence[Line]) -> list[Line]:
    """Drop lines in likely boilerplate, exempting content wrappers and article headings."""
    wrappers = _find_content_wrappers(lines)

    def should_keep(line: Line) -> bool:
        flagged = [
            block for block in line.blocks if block.suspect and block not in wrappers
        ]
        if not flagged or line.blocks[0].tag not in HEADINGS:
            return not flagged
        is_header = all(
            "header" in (block.tag + block.style).lower() for block in flagged
        )
        return is_header and any(block.is_content for block in flagged[-1].lineage())

    return list(filter(should_keep, lines))


def extract_page_lines(page: str) -> list[Line]:
    """Extract candidate main-content lines from an HTML page, in document order."""
    parser, offset = _PageParser(), 0
    for token in _TOKEN.finditer(page):
        if token.start() > offset:
            parser.text(page[offset : token.start()])
        offset = token.end()
        _, closing, tag, attribute_text = token.groups()
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attribute_text)
    parser.text(page[offset:])
    parser.end_line()
    return _drop_likely_boilerplate(parser.lines)
