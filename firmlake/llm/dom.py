"""Lenient HTML parser that builds a tree of block elements with text blocks as leaves."""

import html
import re
from collections import Counter

TAG_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)\s*+(?:=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Used to truncate numeric character references with more digits than any valid code point.
OVERLONG_REFERENCE_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display:\s*none|visibility:\s*hidden", re.IGNORECASE
)
HIDDEN_HINT_PATTERN = re.compile("hidden|none", re.IGNORECASE)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup label legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split()
)
INLINE_TAGS = frozenset(
    "a b cite code em font i ins small span strong sub sup time u".split()
)
# End-tag patterns for elements whose content is excluded from the page text.
SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![\w-])[^>]*+>?", re.IGNORECASE)
    for tag in """audio canvas iframe noscript object script select style svg template textarea
    title video""".split()
}
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
# As in browsers, elements beyond this depth become siblings. No text is lost.
MAX_DEPTH = 256
TEXT_TAG = "#text"


class Page:
    """Parsed nodes in document order, stored as parallel lists. Node 0 is the root, with parent -1.

    A text leaf has the tag `TEXT_TAG` and holds a block's text, with entities decoded and
    whitespace collapsed. A single <br> is whitespace, and two in a row end the block. Text in
    hidden inline elements is dropped. If an inline element wraps an entire block, the leaf
    inherits its attributes.
    """

    def __init__(self, markup: str | None):
        self.parent = [-1]
        self.depth = [0]
        self.tag = ["body"]
        self.attributes = [{}]
        self.text = [""]
        self.link_chars = [0]
        self.links = [0]
        self._open, self._open_tags = [0], Counter()
        self._pieces = []
        self._linked = []
        self._in_link = False
        self._spans, self._last_span = [], (0, 0, "")
        self._read(markup or "")

    def _read(self, markup: str) -> None:
        pos, after_break = 0, False
        while tag_match := TAG_PATTERN.search(markup, pos):
            if text := markup[pos : tag_match.start()]:
                self._pieces.append(text)
                after_break = after_break and text.isspace()
                if self._in_link:
                    self._linked.append(text)
            pos = tag_match.end()
            closing, tag, attributes = tag_match.groups("")
            tag = tag.lower()
            if tag in BLOCK_TAGS or "-" in tag:
                self._end_block()
                self._close(tag) if closing else self._start(tag, attributes)
            elif tag in INLINE_TAGS:
                self._close_span(tag) if closing else self._start_span(tag, attributes)
                if tag == "a":
                    self._in_link = not closing and "href" in attributes.lower()
            elif tag in ("br", "hr"):
                (
                    self._end_block()
                    if after_break or tag == "hr"
                    else self._pieces.append(" ")
                )
                after_break = True
            elif (
                tag in SKIPPED_TAG_END_PATTERNS
                and not closing
                and not attributes.endswith("/")
            ):
                end_match = SKIPPED_TAG_END_PATTERNS[tag].search(markup, pos)
                pos = end_match.end() if end_match else len(markup)
        self._pieces.append(markup[pos:])
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        while (
            inner := self.tag[self._open[-1]]
        ) == "p" or inner in IMPLIED_END_TAGS.get(tag, ()):
            self._close(inner)
        self._add(tag, _parse_attributes(attributes))
        self._open.append(len(self.tag) - 1)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        self._in_link, remaining = False, max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > remaining:
            self._open_tags[self.tag[self._open.pop()]] -= 1

    def _start_span(self, tag: str, attributes: str) -> None:
        self._spans.append((tag, attributes, len(self._pieces), len(self._linked)))

    def _close_span(self, tag: str) -> None:
        if not self._spans or self._spans[-1][0] != tag:
            return
        _, attributes, start, link_start = self._spans.pop()
        if HIDDEN_HINT_PATTERN.search(attributes) and is_hidden(
            _parse_attributes(attributes)
        ):
            del self._pieces[start:], self._linked[link_start:]
            self._last_span = 0, 0, ""
        elif attributes:
            self._last_span = start, len(self._pieces), attributes

    def _end_block(self) -> None:
        if self._pieces and (text := _normalize_text(self._pieces)):
            start, end, attributes = self._last_span
            wraps_block = (
                attributes
                and not "".join(self._pieces[:start] + self._pieces[end:]).strip()
            )
            leaf_attrs = _parse_attributes(attributes) if wraps_block else {}
            self._add(
                TEXT_TAG,
                leaf_attrs,
                text,
                len(_normalize_text(self._linked)),
                len(self._linked),
            )
        self._pieces, self._linked, self._spans, self._last_span = (
            [],
            [],
            [],
            (0, 0, ""),
        )

    def _add(
        self, tag: str, attributes: dict, text: str = "", link_chars=0, links=0
    ) -> None:
        parent = self._open[min(len(self._open), MAX_DEPTH) - 1]
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        self.tag.append(tag)
        self.attributes.append(attributes)
        self.text.append(text)
        self.link_chars.append(link_chars)
        self.links.append(links)


def is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }


def _normalize_text(chunks: list[str]) -> str:
    decoded = [
        (
            html.unescape(OVERLONG_REFERENCE_PATTERN.sub(r"&#\1", chunk))
            if "&" in chunk
            else chunk
        )
        for chunk in chunks
    ]
    return " ".join("".join(decoded).split())
