"""A single-pass HTML tokenizer that tolerates malformed pages.

The standard library's parser rescans for the end of every unclosed tag or comment, so one malformed
page can stall a task for hours. Here, as in a browser, such a tag extends to the end of the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

TEXT, START, END = range(3)

_MARKUP = re.compile(
    r"""<(?: !-- (?: -?> | .*? (?: --!?> | \Z ))
           | (?P<slash>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<rest>(?: [^>=]++ | =\s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+) >?
           | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_SELF_CLOSING = re.compile(r"""(?<![^\s"'])/\Z""")
# Inside raw text elements, only the element's own end tag is treated as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])", re.ASCII | re.IGNORECASE)
    for tag in ("script", "style", "textarea")
}
# Truncate to eight digits, already outside Unicode, because int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def tokenize_html(html: str) -> Iterator[tuple[int, str, str]]:
    """Yield ``(TEXT, text, "")``, ``(START, tag, raw_attributes)`` and ``(END, tag, "")`` tokens.

    Character references are decoded. Comments, declarations, scripts and styles yield no text.
    """
    pos = 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            yield TEXT, _decode(html[pos : match.start()]), ""
        pos = match.end()
        if not match["tag"]:
            continue
        tag = match["tag"].lower()
        raw_attributes = match["rest"]
        if not match["slash"]:
            yield START, tag, raw_attributes
        if match["slash"] or _SELF_CLOSING.search(
            raw_attributes, len(raw_attributes) - 1
        ):
            yield END, tag, ""
        elif tag in _RAW_TEXT_ENDS:
            end_match = _RAW_TEXT_ENDS[tag].search(html, pos)
            pos = end_match.start() if end_match else len(html)
    if pos < len(html):
        yield TEXT, _decode(html[pos:]), ""


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a start tag's attributes, keyed by lowercased name. Missing values become ``""``."""
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(raw_attributes)
    }


def _decode(text: str) -> str:
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
