"""Parse an HTML page into a tree of block elements with text blocks as leaves.

Inline elements don't become nodes; they only contribute to their block's statistics. Content that a browser doesn't
render as text (scripts, styles, controls, hidden elements) is skipped. Missing and unmatched end tags are tolerated.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntFlag
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"
# Labels the main text in training pages: "main" includes an element's content, any other value excludes it.
ANNOTATION_ATTRIBUTE = "data-content"

BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
_DOCUMENT_TAGS = frozenset("html head body".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


class Hint(IntFlag):
    FURNITURE = 1
    HEADER = 2
    COMMENTS = 4
    CONTENT = 8
    ARTICLE = 16


# Tokens in tag names, classes, ids and roles that indicate each hint.
HINT_TOKENS = {
    Hint.FURNITURE: (
        "ad ads adsense advert advertisement advertising alert aside banner breadcrumb breadcrumbs byline "
        "complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer form gdpr legal "
        "login menu meta modal nav navbar navigation newsletter notice overlay pager pagination popular popup promo "
        "rail recommended related search share sharing side sidebar signup social sponsor sponsored subscribe tags "
        "teaser toolbar trending widget"
    ).split(),
    Hint.HEADER: "head header masthead topbar".split(),
    Hint.COMMENTS: "comment comments discussion disqus feedback replies reply respond responses thread".split(),
    Hint.CONTENT: "article body content entry main post prose story text".split(),
}
_HINT_BY_TOKEN = {
    token: int(hint) for hint, tokens in HINT_TOKENS.items() for token in tokens
}
_BOILERPLATE_HINTS = int(Hint.FURNITURE | Hint.COMMENTS)
_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """An element or a text block. Nodes are indexed in document order; `end` is the exclusive end of the subtree."""

    tag: str
    parent: int
    depth: int
    end: int = 0
    classes: str = ""
    hints: int = 0
    text: str = ""
    link_chars: int = 0
    hinted_chars: int = 0
    inline_tags: int = 0
    controls: int = 0
    annotated_main: bool = False


class _OpenElement(NamedTuple):
    """An element on the parser stack, with the flags inherited by the text inside it."""

    tag: str
    block: int
    unshown: bool = False
    linked: bool = False
    hinted: bool = False
    annotated_main: bool = False


@dataclass
class _TextRun:
    """Text buffered since the last block boundary."""

    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0
    hinted_chars: int = 0
    annotated_main: bool = False
    after_break: bool = False


def parse(html: str) -> list[Node]:
    """Parse a page into nodes, root first. Text has character references decoded and whitespace collapsed."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.nodes


@lru_cache(maxsize=2**14)
def _compute_hint_flags(tag: str, names: str) -> int:
    hints = int(Hint.ARTICLE) if tag in ("article", "main") else 0
    for token in (tag, *_TOKEN_PATTERN.findall(names)):
        hints |= _HINT_BY_TOKEN.get(token.lower(), 0)
    return hints


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body", parent=0, depth=0)]
        self.stack = [_OpenElement("body", block=0)]
        self.open_count = Counter()
        self.run = _TextRun()

    def handle_starttag(self, tag, attrs):
        top = self.stack[-1]
        if tag in BLOCK_TAGS:
            self._end_text()
            tags_to_close = _IMPLICIT_CLOSE_RULES.get(
                tag, _HEADINGS if tag in _HEADINGS else ()
            )
            while (
                enclosing_tag := self.nodes[self.stack[-1].block].tag
            ) == "p" or enclosing_tag in tags_to_close:
                self._close(enclosing_tag)
        elif tag == "hr" or (tag == "br" and self.run.after_break):
            self._end_text()
        elif tag == "br":
            self.run.pieces.append(" ")
            self.run.after_break = True
        else:
            self.nodes[top.block].inline_tags += 1
            self.nodes[top.block].controls += tag in _FORM_CONTROL_TAGS
        if tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            self._open(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag):
        if self.open_count[tag] and (
            tag in BLOCK_TAGS or tag in _NON_TEXT_TAGS or self._is_open_inline(tag)
        ):
            self._close(tag)
        elif tag == "p":
            self._end_text()

    def handle_data(self, data):
        top, run = self.stack[-1], self.run
        if top.unshown:
            return
        run.pieces.append(data)
        if not data.isspace():
            run.link_chars += top.linked * len(data)
            run.hinted_chars += top.hinted * len(data)
            run.annotated_main |= top.annotated_main
            run.after_break = False

    def parse_marked_section(self, i, report=1):
        """Treat `<![...` as a comment, as browsers do. The base class would raise on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        while len(self.stack) > 1:
            self._close(self.stack[-1].tag)
        self._end_text()
        self.nodes[0].end = len(self.nodes)

    def _is_open_inline(self, tag: str) -> bool:
        """Return whether `tag` was opened within the current block. An inline end tag never closes a block."""
        open_tags = (element.tag for element in reversed(self.stack))
        return tag == next(
            name for name in open_tags if name == tag or name in BLOCK_TAGS
        )

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        _, block, is_hidden, in_link, in_boilerplate, annotated_main = self.stack[-1]
        names = ""
        if attributes:
            names = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            is_hidden |= "hidden" in attributes or bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
            )
            annotated_main = (
                attributes[ANNOTATION_ATTRIBUTE] == "main"
                if ANNOTATION_ATTRIBUTE in attributes
                else annotated_main
            )
        if tag in BLOCK_TAGS:
            depth = self.nodes[block].depth + 1
            classes = attributes.get("class", "")
            self.nodes.append(
                Node(
                    tag,
                    block,
                    depth,
                    classes=classes,
                    hints=_compute_hint_flags(tag, names),
                )
            )
            block = len(self.nodes) - 1
        else:
            in_boilerplate |= bool(_compute_hint_flags(tag, names) & _BOILERPLATE_HINTS)
        in_link |= tag == "a" and "href" in attributes
        self.stack.append(
            _OpenElement(
                tag,
                block,
                is_hidden or tag in _NON_TEXT_TAGS,
                in_link,
                in_boilerplate,
                annotated_main,
            )
        )
        self.open_count[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and any elements still open inside it."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, block, *_ = self.stack[-1]
            if closed_tag in BLOCK_TAGS:
                self._end_text()
                self.nodes[block].end = len(self.nodes)
            self.stack.pop()
            self.open_count[closed_tag] -= 1

    def _end_text(self) -> None:
        run = self.run
        if not run.pieces:
            return
        self.run = _TextRun()
        if text := " ".join("".join(run.pieces).split()):
            block = self.stack[-1].block
            node = Node(
                TEXT_TAG,
                block,
                self.nodes[block].depth + 1,
                end=len(self.nodes) + 1,
                text=text,
            )
            node.link_chars, node.hinted_chars = min(run.link_chars, len(text)), min(
                run.hinted_chars, len(text)
            )
            node.annotated_main = run.annotated_main
            self.nodes.append(node)
