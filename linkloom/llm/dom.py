"""Parse HTML into a tree of block-level elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Maps each node kind to its block-level tags. The "furniture" kind is boilerplate.
_ELEMENTS_BY_KIND = {
    "page": "",
    "text": "",
    "paragraph": "p pre blockquote",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "division": "div center details summary",
    "section": "section",
    "article": "article",
    "main": "main",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "figure": "figure figcaption",
    "header": "header",
    "form": "form fieldset",
    "furniture": "nav menu aside footer address dialog search",
}
KINDS = list(_ELEMENTS_BY_KIND)
_KIND_BY_TAG = {
    tag: kind for kind, tags in _ELEMENTS_BY_KIND.items() for tag in tags.split()
}

# Elements excluded from text extraction, and void elements, which have no content.
_SKIPPED_TAGS = set(
    "title script style template noscript svg iframe object select textarea button".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in class, id and role attributes that indicate boilerplate or main content.
_BOILERPLATE_WORDS = re.compile(
    r"\b(?:ads?|advert\w*|adsby\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|dialog"
    r"|disclaimer|discussion|disqus|foot(?:er)?|gdpr|login|masthead|menu\w*|modal|nav\w*|newsletter|notices?"
    r"|pagination|popup|promo\w*|recommend\w*|related|repl(?:y|ies)|respond|share|side(?:bar)?|signup|social"
    r"|sponsor\w*|subscribe|teaser|toolbar|topbar|widget)\b"
)
_CONTENT_WORDS = re.compile(r"\b(?:article|body|content|entry|main|post|story|text)\b")
_WORD_BREAKS = re.compile(r"[\d_]|(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_WHITESPACE = re.compile(r"[\t\n\v\f\r][ \t\n\v\f\r]*| [ \t\n\v\f\r]+")


@dataclass(slots=True)
class Node:
    """A block-level element or text block. `end` is the exclusive end index of its subtree."""

    kind: str
    parent: int
    depth: int
    end: int = 0
    named_furniture: bool = False
    named_content: bool = False
    text: str = ""
    link_chars: int = 0


@dataclass
class Page:
    """A parsed page: its nodes in document order (root first) and its title."""

    nodes: list[Node] = field(default_factory=lambda: [Node("page", 0, 0)])
    title: str = ""


def parse_page(html: str) -> Page:
    """Parse any string as HTML, decoding character references and collapsing whitespace within each block."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.page


@dataclass(slots=True)
class _OpenElement:
    """An open element, with the index of the node that receives its text and flags inherited from inline ancestors."""

    tag: str
    node: int
    block_tag: str
    unread: bool = False
    in_link: bool = False
    in_furniture: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._open = [_OpenElement("", 0, "")]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._furniture_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS:
            return
        is_boilerplate, is_content = _names(attrs) if attrs else (False, False)
        parent = self._open[-1]
        if parent.unread or tag not in _KIND_BY_TAG:
            inherited_flags = (
                parent.unread or tag in _SKIPPED_TAGS,
                parent.in_link or tag == "a",
                parent.in_furniture or is_boilerplate,
            )
            self._open.append(
                _OpenElement(tag, parent.node, parent.block_tag, *inherited_flags)
            )
        else:
            self._end_block()
            while (
                block_tag := self._open[-1].block_tag
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(block_tag)
            parent = self._open[-1]
            node_idx = self._add(
                _KIND_BY_TAG[tag],
                named_furniture=is_boilerplate or parent.in_furniture,
                named_content=is_content,
            )
            self._open.append(_OpenElement(tag, node_idx, tag, in_link=parent.in_link))
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self._open[-1].unread:
            self._end_block()
        while self._open_counts[tag] and self._close_innermost() != tag:
            pass

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        if not parent.unread:
            self._pieces.append(data)
            self._link_chars += len(data) * parent.in_link
            self._furniture_chars += len(data) * parent.in_furniture
        elif parent.tag == "title" and not self.page.title:
            self.page.title = _collapse_whitespace(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...` as a comment, as browsers do; the base implementation can raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_innermost()

    def _close_innermost(self) -> str:
        element = self._open[-1]
        if len(self._open) == 1 or self._open[-2].node != element.node:
            self._end_block()
            self.page.nodes[element.node].end = len(self.page.nodes)
        self._open_counts[element.tag] -= 1
        return self._open.pop().tag

    def _end_block(self) -> None:
        if self._pieces and (text := _collapse_whitespace("".join(self._pieces))):
            is_boilerplate = 2 * self._furniture_chars > len(text)
            self._add(
                "text",
                text=text,
                link_chars=min(self._link_chars, len(text)),
                named_furniture=is_boilerplate,
            )
        self._pieces, self._link_chars, self._furniture_chars = [], 0, 0

    def _add(self, kind: str, **fields: str | int | bool) -> int:
        nodes = self.page.nodes
        parent_idx = self._open[-1].node
        nodes.append(
            Node(
                kind, parent_idx, nodes[parent_idx].depth + 1, len(nodes) + 1, **fields
            )
        )
        return len(nodes) - 1


def _names(attrs: list[tuple[str, str | None]]) -> tuple[bool, bool]:
    """Return (is_boilerplate, is_content) hints from an element's attributes. Hidden elements count as boilerplate."""
    attr_values = dict(attrs)
    words = _WORD_BREAKS.sub(
        " ", " ".join(attr_values.get(name) or "" for name in ("class", "id", "role"))
    ).lower()
    is_hidden = "hidden" in attr_values or _HIDDEN_STYLE.search(
        attr_values.get("style") or ""
    )
    return bool(is_hidden or _BOILERPLATE_WORDS.search(words)), bool(
        _CONTENT_WORDS.search(words)
    )


def _collapse_whitespace(text: str) -> str:
    return _WHITESPACE.sub(" ", text).strip(" ")
