"""Parse HTML into a well-formed tree of block elements and text blocks.

Inline markup, comments, scripts and styles are dropped, so pages from the same template differ
mainly in their text and list lengths. Any input is accepted and nesting depth is unbounded, so
tree traversals must be iterative rather than recursive.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

from latchwork.llm.html_names import HIDDEN, element_label, names_furniture

TEXT = "#text"
ROOT = "#page"

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table td th tr ul""".split()
)
_BREAK_TAGS = frozenset({"br", "hr", "body"})
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_STRUCTURAL_TAGS = frozenset("html head colgroup tbody tfoot thead".split())
_PROSE_TAGS = HEADING_TAGS | frozenset("caption dd dt figcaption li p pre".split())
_RAW_TEXT_TAGS = frozenset("iframe noscript script style textarea title".split())
_SKIPPED_TAGS = _RAW_TEXT_TAGS | frozenset(
    "audio button canvas object select svg template video".split()
)

# A start tag closes an open element in the first set, unless one in the second was opened after it.
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |[!?][^>]*+(?:>|\Z)
        |(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?:\s[^<>]*+)?>", re.IGNORECASE) for tag in _SKIPPED_TAGS
}
_LABEL_ATTRIBUTE_PATTERN = re.compile(
    r"\s(?:class|hidden|id|role|style)\b", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """A block element, or a block of ``text`` with ``linked`` characters inside links.

    ``label`` is the tag followed by the words of the class, id and role, separated by spaces.
    ``place`` is a text block's index in document order. During parsing, ``nested`` counts the open
    inline elements inside this element that have the same tag.
    """

    tag: str
    label: str
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    linked: int = 0
    place: int = 0
    nested: int = 0


def parse(html: str) -> Node:
    """Parse a page into a tree, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    position = 0
    unclosed_tags = set()
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            builder.end(tag)
        elif tag not in _END_TAG_PATTERNS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/") and tag not in unclosed_tags:
            if end_tag := _END_TAG_PATTERNS[tag].search(html, position):
                position = end_tag.end()
            elif tag in _RAW_TEXT_TAGS:
                position = len(html)
            else:
                unclosed_tags.add(tag)
        if tag in unclosed_tags and not closing:
            builder.hide(tag)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.root


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Node(ROOT, ROOT)
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._fragments: list[str] = []
        self._in_link = False
        self._linked = self._blocks = 0
        self._hiding: list[str] = []

    def hide(self, tag: str) -> None:
        """Skip text until this inline element ends, or a block begins or ends."""
        self._hiding.append(tag)

    def add_text(self, raw_text: str) -> None:
        if self._hiding or not (self._fragments or raw_text.strip()):
            return
        text = _decode_references(raw_text)
        self._fragments.append(text)
        if self._in_link:
            self._linked += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self.end_block()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            if self._open[-1].tag == "p" or self._open[-1].tag in HEADING_TAGS:
                self._ascend()
            if tag in _IMPLICIT_CLOSE_RULES:
                self._close(*_IMPLICIT_CLOSE_RULES[tag])
            self._descend(tag, element_label(tag, attributes) if attributes else tag)
        elif not (
            tag in _VOID_TAGS
            or tag in _STRUCTURAL_TAGS
            or attributes.endswith(('"/', " /"))
        ):
            self._start_inline(tag, attributes)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or (not self._hiding and self._is_box(tag)):
            self.end_block()
            self._in_link = False
            self._hiding.clear()
            self._close({tag}, set())
        elif tag in self._hiding[-1:]:
            self._hiding.pop()
        elif tag == self._open[-1].tag:
            self._open[-1].nested -= 1
        elif tag == "br":
            self.end_block()
        if tag == "a":
            self._in_link = False

    def end_block(self) -> None:
        if text := " ".join("".join(self._fragments).split()):
            block = Node(
                TEXT, TEXT, [], text, min(self._linked, len(text)), self._blocks
            )
            self._open[-1].children.append(block)
            self._blocks += 1
        self._fragments, self._linked = [], 0

    def _start_inline(self, tag: str, attributes: str) -> None:
        """Open custom or boilerplate elements as blocks; inside a sentence, they must be both."""
        is_custom = "-" in tag
        needs_label = is_custom or _LABEL_ATTRIBUTE_PATTERN.search(attributes)
        label = element_label(tag, attributes) if needs_label else tag
        block_signals = is_custom + names_furniture(label)
        if tag in self._hiding[-1:]:
            self.hide(tag)
        elif block_signals == 2 or (block_signals and not self._in_sentence()):
            self.end_block()
            self._descend(tag, label)
        elif block_signals and HIDDEN in label.split():
            self.hide(tag)
        elif tag == self._open[-1].tag:
            self._open[-1].nested += 1
        if tag == "a":
            self._in_link = "href" in attributes.lower()

    def _in_sentence(self) -> bool:
        return (
            bool(self._fragments or self._hiding) or self._open[-1].tag in _PROSE_TAGS
        )

    def _is_box(self, tag: str) -> bool:
        """Return whether an end tag closes an inline element that was opened as a block."""
        if tag == self._open[-1].tag:
            return not self._open[-1].nested
        return "-" in tag and bool(self._depths[tag])

    def _descend(self, tag: str, label: str) -> None:
        self._hiding.clear()
        node = Node(tag, label)
        self._open[-1].children.append(node)
        self._depths[tag].append(len(self._open))
        self._open.append(node)

    def _ascend(self) -> None:
        self._depths[self._open.pop().tag].pop()

    def _close(self, tags: set[str], scope_tags: set[str]) -> None:
        depth = self._innermost(tags)
        if depth > self._innermost(scope_tags):
            while len(self._open) > depth:
                self._ascend()

    def _innermost(self, tags: set[str]) -> int:
        """Return the depth of the innermost open element with one of the tags, or 0 if none."""
        max_depth = 0
        for tag in tags:
            if depths := self._depths[tag]:
                max_depth = max(max_depth, depths[-1])
        return max_depth


def _decode_references(raw_text: str) -> str:
    try:
        return unescape(raw_text)
    except ValueError:
        # Python rejects integers with thousands of digits, which are invalid code points anyway.
        return unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", raw_text))
