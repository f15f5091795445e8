"""Split a web page into lines of text, one per block element, and classify them by their markup."""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

from entreposto.llm.markup import END, START, parse_attributes, tokenize_html

# The zone a line belongs to: boilerplate, a form, an unmarked part of the page, the main content,
# or an article. Some sites wrap the whole page in a form, so an article inside a form still counts
# as content.
FURNITURE, FORM, PAGE, MAIN, ARTICLE = range(5)

# HTML elements by category: void (no end tag), prose, block (starts a new line) and boilerplate.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "article blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address aside body br caption center details div dl fieldset figure footer form header hr "
    "main nav ol section summary table tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer iframe menu nav noscript script select style svg template "
    "textarea title".split()
)
# ARIA roles, and prefixes or suffixes of a class name or id, that also indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = (
    "ads?|advert(isement|ising|s)?|banner|breadcrumbs?|comments?|consent|cookies?|footer|masthead|"
    "menu|modal|nav(bar|igation)?|newsletter|notice|popup|promo|related|share|sidebar|social|"
    "sponsor(ed)?|subscribe"
)
_BOILERPLATE_NAME = re.compile(
    rf"(?<!\S)(?!(has|no|with|tag|category)[-_])"
    rf"(({_BOILERPLATE_WORDS})([-_]\S*)?|\S*[-_]({_BOILERPLATE_WORDS}))(?!\S)",
    re.IGNORECASE,
)
_MENU_LINK_DENSITY = 0.8


class PageLines(NamedTuple):
    """A page's title, its lines, and a flag per line for whether it is marked up as article prose."""

    title: str
    lines: list[str]
    declared: list[bool]


def extract_page_lines(html: str) -> PageLines:
    """Extract candidate main-text lines from the page's most specific content zone.

    Character references are decoded, and whitespace within a line is collapsed to a single space.
    """
    reader = _LineReader()
    for kind, value, attributes in tokenize_html(html):
        if kind == START:
            reader.open(value, parse_attributes(attributes))
        elif kind == END:
            reader.close(value)
        else:
            reader.add_text(value)
    reader.end_line()
    content_zone = max((zone for _, zone, _ in reader.lines), default=PAGE)
    content_lines = [
        (text, is_prose)
        for text, zone, is_prose in reader.lines
        if zone == content_zone
    ]
    article_flags = [
        content_zone == ARTICLE and is_prose for _, is_prose in content_lines
    ]
    return PageLines(reader.title, [text for text, _ in content_lines], article_flags)


class _Element(NamedTuple):
    tag: str
    zone: int
    block: str


def _classify_zone(tag: str, attributes: dict[str, str], parent_zone: int) -> int:
    role = attributes.get("role")
    if tag in ("html", "body"):
        return parent_zone
    if "hidden" in attributes or tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        return FURNITURE
    if "main" in (tag, role):
        return max(parent_zone, MAIN)
    class_and_id = (
        f"{attributes.get('class', '')} {attributes.get('id', '')}"
        if attributes
        else ""
    )
    is_page_header = parent_zone < MAIN and (
        tag == "header" or "header" in class_and_id.split()
    )
    if (
        parent_zone == FURNITURE
        or is_page_header
        or class_and_id
        and _BOILERPLATE_NAME.search(class_and_id)
    ):
        return FURNITURE
    if tag == "form":
        return FORM
    is_article = "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
    return ARTICLE if is_article else parent_zone


class _LineReader:
    def __init__(self) -> None:
        self.title = ""
        self.lines: list[tuple[str, int, bool]] = []
        self._open = [_Element("", PAGE, "")]
        self._depths: Counter[str] = Counter()
        self._line_start = self._open[0]
        self._pieces: list[str] = []
        self._linked = 0

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            block = self._open[-1].block
            if block == "p" and tag != "br" or block == tag == "li":
                self.close(block)
        if tag not in _VOID_TAGS:
            parent = self._open[-1]
            block = tag if tag in _BLOCK_TAGS else parent.block
            self._open.append(
                _Element(tag, _classify_zone(tag, attributes, parent.zone), block)
            )
            self._depths[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_line()
            self._depths[self._open.pop().tag] -= 1

    def add_text(self, data: str) -> None:
        element = self._open[-1]
        if element.tag == "title":
            self.title = self.title or data
        elif element.zone >= PAGE:
            if not self._pieces:
                self._line_start = element
            self._pieces.append(data)
            self._linked += len(data) if self._depths["a"] else 0

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            _, zone, block = self._line_start
            if zone == ARTICLE or self._linked < _MENU_LINK_DENSITY * len(text):
                self.lines.append((text, zone, block in _PROSE_TAGS))
        self._pieces, self._linked = [], 0
