"""Split a web page into leaf blocks: the runs of text between block-level tags.

Real pages are rarely well formed, so the parser is lenient, single-pass and non-recursive.

Tag paths are relative to the main content. A *frame* is an element that wraps it, such as a
page-wide form or ``<article class="tag-social">``. A frame's path tokens are marked, because they
mean something different there than on an element beside or inside the content.
"""

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

ANCESTOR_DEPTH = 4

# Element categories from the HTML standard: inline elements, void elements (no end tag), and
# elements whose content is not page text.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q
    rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CODE_TAGS = frozenset({"script", "style"})
_NON_TEXT_TAGS = _CODE_TAGS | set(
    "iframe noscript object select svg template textarea title".split()
)
_NESTABLE_TAGS = frozenset({"object", "svg", "template"})
# Start tags that implicitly close an open element. Any block-level tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}
# Tokens that make an inline element a separate block, and three groups that mark the main content.
_AD_MARKERS = set(
    ".ad .ads .adv .advert .advertisement .hidden .promo .sponsor .sponsored".split()
)
_CONTENT_LANDMARKS = (
    {"article"},
    {"main", ".main"},
    {".article", ".entry", ".post", ".story"},
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?--!?>|.*) | [!?][^>]*+>? |
        (?P<end>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >? )""",
    re.DOTALL | re.VERBOSE,
)
_NON_TEXT_TAG_PATTERNS = {
    tag: re.compile(
        rf"<(/{'?' * (tag in _NESTABLE_TAGS)}){tag}(?![^\s/>])([^>]*+)>?", re.IGNORECASE
    )
    for tag in _NON_TEXT_TAGS
}
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(r"\shidden(?:[\s=]|$)|display\s*:\s*none", re.IGNORECASE)
_LONG_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A run of text and its position in the DOM.

    Attributes:
        text: The decoded text with whitespace collapsed. Never empty.
        tag: The tag of the enclosing block-level element.
        path: The tags of all enclosing elements, plus the words in their classes, ids and roles,
            each prefixed with a dot. A frame's words, and a ``form`` frame's tag, get a caret too.
        link_share: The fraction of the text that is inside links (link density).
        closed, opened: The number of block-level elements closed and opened since the last block.
        ancestors: Sequential ids of the nearest block-level ancestors, innermost first.
    """

    text: str
    tag: str
    path: frozenset[str]
    link_share: float
    closed: int
    opened: int
    ancestors: tuple[int, ...]


@dataclass(slots=True)
class _Element:
    """A DOM node. The fields from ``blocks`` onward are final only after the page is parsed."""

    tag: str
    names: frozenset[str]
    parent: "_Element | None"
    level: int
    is_insert: bool
    block_tag: str
    depth: int
    ancestors: tuple[int, ...]
    blocks: int = 0
    prose: int = 0
    has_title: bool = False
    is_frame: bool = False
    path: set[str] | None = None


def split_blocks(html: str, known: Container[str] | None = None) -> list[Block]:
    """Return a page's blocks in order, with markup, comments, scripts and styles removed.

    Inline ads and hidden text are emitted as a separate block after the enclosing one. If ``known``
    is given, paths are restricted to that vocabulary, which bounds their size at any depth.
    """
    parser = _BlockParser()
    position = 0
    unclosed_tags = set()
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        is_end_tag, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            parser.add_text(" ")
        elif is_end_tag:
            parser.end(tag)
        elif tag not in _NON_TEXT_TAGS:
            parser.start(tag, attributes)
        elif tag not in unclosed_tags and (
            tag in _CODE_TAGS or not _is_self_closing(attributes)
        ):
            if end := _find_element_end(tag, html, position):
                position = end
            elif tag in _CODE_TAGS:
                position = len(html)
            else:
                unclosed_tags.add(tag)
    parser.add_text(html[position:])
    return parser.finish(known)


def _is_self_closing(attributes: str) -> bool:
    """Check for a trailing slash that isn't part of an unquoted attribute value."""
    return attributes.endswith("/") and not re.search(
        "=[^\"'=]*+$", attributes.split()[-1]
    )


def _find_element_end(tag: str, html: str, position: int) -> int | None:
    depth = 1
    for match in _NON_TEXT_TAG_PATTERNS[tag].finditer(html, position):
        depth += -1 if match[1] else not _is_self_closing(match[2])
        if not depth:
            return match.end()
    return None


@lru_cache(maxsize=1024)
def _element_tokens(tag: str, attributes: str) -> frozenset[str]:
    """Return an element's path tokens, ignoring page-level classes such as ``has-sidebar``."""
    if tag in ("html", "body"):
        return frozenset()
    words = _NAME_WORD_PATTERN.findall(
        " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
    )
    words += ["hidden"] if _HIDDEN_PATTERN.search(attributes) else []
    return frozenset([tag, *(f".{word.lower()}" for word in words)])


class _Leaf:
    """A text buffer for one block, with the outermost element that directly contains any of it."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.holder: _Element | None = None
        self.link_chars = 0


class _BlockParser:
    """Incremental parser that tracks the stack of open elements and the pending text buffers."""

    def __init__(self) -> None:
        root = _Element(
            "",
            frozenset(),
            None,
            0,
            False,
            "body",
            0,
            (0,) * ANCESTOR_DEPTH,
            path=set(),
        )
        self._stack, self._elements = [root], []
        self._open = Counter()
        self._text, self._inserted = _Leaf(), _Leaf()
        self._finished: list[tuple] = []
        self._last_depth = self._least_depth = 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            # Truncate long numeric references, which can exceed Python's int conversion limit.
            text = unescape(_LONG_REFERENCE_PATTERN.sub(r"&#\1", text))
        element = self._stack[-1]
        leaf = self._inserted if element.is_insert else self._text
        leaf.pieces.append(text)
        if text and not text.isspace():
            if leaf.holder is None or element.level < leaf.holder.level:
                leaf.holder = element
            if self._open["a"]:
                leaf.link_chars += len(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
            while (
                open_tag := self._stack[-1].block_tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(open_tag)
        if tag not in _VOID_TAGS:
            parent = self._stack[-1]
            tokens = _element_tokens(tag, attributes)
            if tag in _INLINE_TAGS:
                is_insert = parent.is_insert or not _AD_MARKERS.isdisjoint(tokens)
                block_context = (
                    is_insert,
                    parent.block_tag,
                    parent.depth,
                    parent.ancestors,
                )
            else:
                ancestors = len(self._elements) + 1, *parent.ancestors[:-1]
                block_context = False, tag, parent.depth + 1, ancestors
            self._elements.append(
                _Element(tag, tokens, parent, len(self._stack), *block_context)
            )
            self._stack.append(self._elements[-1])
            self._open[tag] += 1

    def end(self, tag: str) -> None:
        is_inline = tag in _INLINE_TAGS
        if not is_inline:
            self.end_block()
        # A misnested inline end tag must not close blocks that were opened after its start tag.
        while self._open[tag] and (
            not is_inline or self._stack[-1].tag in _INLINE_TAGS
        ):
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break
        self._least_depth = min(self._least_depth, self._stack[-1].depth)

    def end_block(self) -> None:
        if not (self._text.pieces or self._inserted.pieces):
            return
        for leaf in (self._text, self._inserted):
            if element := leaf.holder:
                raw_text = "".join(leaf.pieces)
                text = " ".join(raw_text.split())
                link_share = leaf.link_chars / len(raw_text)
                depth_changes = (
                    self._last_depth - self._least_depth,
                    element.depth - self._least_depth,
                )
                self._finished.append((text, element, link_share, *depth_changes))
                self._last_depth = self._least_depth = element.depth
                element.blocks += 1
                element.prose += round(len(text) * (1 - link_share))
                element.has_title |= element.block_tag == "h1"
        self._text, self._inserted = _Leaf(), _Leaf()

    def finish(self, known: Container[str] | None) -> list[Block]:
        self.end_block()
        self._mark_frames()
        for element in self._elements:
            if element.blocks:
                parent, tokens = element.parent, element.names
                if element.is_frame:
                    tokens = [
                        f"^{t}" if t.startswith(".") or t == "form" else t
                        for t in tokens
                    ]
                # Copy the path only where the tree branches, so deep nesting adds no copies.
                element.path = (
                    parent.path if element.blocks == parent.blocks else set(parent.path)
                )
                element.path.update(
                    tokens if known is None else filter(known.__contains__, tokens)
                )
        return [
            Block(
                text,
                element.block_tag,
                frozenset(element.path),
                *features,
                element.ancestors,
            )
            for text, element, *features in self._finished
        ]

    def _mark_frames(self) -> None:
        """Mark the main content containers and their ancestors as frames.

        A container either has a title and most of the non-link text, or is a primary landmark.
        """
        for element in reversed(self._elements):
            parent = element.parent
            parent.blocks += element.blocks
            parent.prose += element.prose
            parent.has_title |= element.has_title
        prose_threshold = self._stack[0].prose / 2
        titled_elements = [element for element in self._elements if element.has_title]
        containers = [
            element for element in titled_elements if element.prose > prose_threshold
        ]
        for landmark_tokens in _CONTENT_LANDMARKS:
            if landmarks := [
                element
                for element in titled_elements
                if landmark_tokens & element.names
            ]:
                containers.append(max(landmarks, key=lambda element: element.prose))
            elif first_landmark := next(
                (e for e in self._elements if not landmark_tokens.isdisjoint(e.names)),
                None,
            ):
                containers += [first_landmark] * (
                    first_landmark.prose > prose_threshold
                )
        for element in containers:
            while element and not element.is_frame:
                element.is_frame, element = True, element.parent
