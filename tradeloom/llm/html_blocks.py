"""Parse HTML into text blocks, each with its chain of ancestor elements."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

# Block-level tags: containers group blocks, and text block tags hold or structure text. All other tags are inline.
CONTAINER_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section td".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p pre "
    "summary table tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | _TEXT_BLOCK_TAGS
_BREAK_TAGS = frozenset(["br", "hr"])
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,}")


@dataclass(eq=False, repr=False)
class Element:
    """A block-level element. Elements with the same ``path`` id have the same tags and classes from the root down."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    first_block: int
    end_block: int = 0
    path: int = 0

    def lineage(self) -> Iterator[Element]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(eq=False, repr=False)
class Block:
    """Text between two block boundaries, with HTML entities decoded and whitespace collapsed."""

    text: str
    link_length: int
    element: Element


class Page:
    """A parsed HTML page, with ``blocks`` and ``elements`` in document order.

    Any string is accepted: missing end tags are inferred and unmatched ones are ignored.
    """

    def __init__(self, markup: str) -> None:
        self.title = ""
        self.blocks: list[Block] = []
        self.elements = [Element("", {}, None, 0)]
        self._current = self.elements[0]
        self._open: list[tuple[str, bool]] = []
        self._open_counts: Counter[str] = Counter()
        self._hidden = 0
        self._texts: list[str] = []
        self._link_length = 0

        position = 0
        while match := _MARKUP.search(markup, position):
            self._add_text(markup[position : match.start()])
            position = match.end()
            tag = (match[2] or "").lower()
            if tag in _BREAK_TAGS:
                self._add_text(" ")
            elif match[1]:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not match[3].endswith("/"):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(markup, position)
                if tag == "title" and not self.title:
                    self.title = " ".join(
                        _decode_entities(markup[position : end_match.start()]).split()
                    )
                position = end_match.end()
            elif tag and tag not in _IGNORED_TAGS:
                self._start(tag, match[3])
        self._add_text(markup[position:])
        self._end_block()
        for element in self._current.lineage():
            element.end_block = len(self.blocks)
        self._number_paths()

    def _add_text(self, text: str) -> None:
        if text and not self._hidden:
            text = _decode_entities(text)
            self._texts.append(text)
            if self._open_counts["a"]:
                self._link_length += len(" ".join(text.split()))

    def _start(self, tag: str, attribute_text: str) -> None:
        attributes = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attribute_text.lower())
        }
        if tag in _BLOCK_TAGS:
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close_innermost()
            self._end_block()
            self._current = Element(tag, attributes, self._current, len(self.blocks))
            self.elements.append(self._current)
        elif (tag == "a" and "href" not in attributes) or (
            tag != "a" and attribute_text.endswith("/")
        ):
            return
        is_hidden = (
            tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        self._open.append((tag, is_hidden))
        self._open_counts[tag] += 1
        self._hidden += is_hidden

    def _number_paths(self) -> None:
        """Assign a path id to each element.

        Containers are distinguished by class or id. A multi-block ``div`` or ``td`` with neither uses its position.
        """
        path_ids: dict[tuple, int] = {}
        for position, element in enumerate(self.elements[1:], 1):
            class_or_id = element.tag in CONTAINER_TAGS and (
                element.attributes.get("class") or element.attributes.get("id")
            )
            is_region = (
                element.tag in ("div", "td")
                and element.end_block - element.first_block > 1
            )
            path_key = (
                element.parent.path,
                element.tag,
                class_or_id or (is_region and position),
            )
            element.path = path_ids.setdefault(path_key, len(path_ids) + 1)

    def _end(self, tag: str) -> None:
        target_open_count = self._open_counts[tag] - 1
        if target_open_count < 0 and tag in _BLOCK_TAGS:
            self._add_text(" ")
        while self._open_counts[tag] > target_open_count >= 0 and (
            tag in _BLOCK_TAGS or not self._stops(tag)
        ):
            self._close_innermost()

    def _stops(self, inline_tag: str) -> bool:
        """Check if the innermost open element is a block that a misnested inline end tag like ``</b>`` can't close."""
        return (
            self._open[-1][0] in _BLOCK_TAGS
            and inline_tag != "a"
            and inline_tag not in _NON_CONTENT_TAGS
        )

    def _close_innermost(self) -> None:
        tag, is_hidden = self._open.pop()
        self._open_counts[tag] -= 1
        self._hidden -= is_hidden
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._current.end_block = len(self.blocks)
            self._current = self._current.parent

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    Block(text, min(self._link_length, len(text)), self._current)
                )
            self._texts, self._link_length = [], 0


def _decode_entities(text: str) -> str:
    return html.unescape(_OVERLONG_CHAR_REF.sub("&#0", text)) if "&" in text else text
