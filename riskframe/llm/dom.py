"""Parse a web page into a tree of block elements with text leaves, removing boilerplate identified by its markup."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that are part of running text, as opposed to layout containers.
FLOW_TAGS = (
    HEADINGS
    | frozenset(
        "p ul ol li dl dt dd pre blockquote figure figcaption address caption".split()
    )
    | {TEXT}
)

_CONTAINER_TAGS = "article aside center details dialog div fieldset footer form header hgroup main menu nav section summary"
_BLOCK_TAGS = FLOW_TAGS | frozenset(f"{_CONTAINER_TAGS} table tr td th".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "script style title noscript template iframe svg button select textarea".split()
)
# The open elements that each start tag implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}}

_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog".split())
# Words in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs "
    "pagination sidebar widget complementary footer contentinfo cookie cookies consent notice popup modal newsletter "
    "subscribe share social related comment comments".split()
)
_HEADER_WORDS = frozenset({"header", "masthead"})
_MAX_DEPTH = 120


@dataclass(eq=False)
class Node:
    """A block element with its class names and id, or a ``TEXT`` leaf with its count of link text characters."""

    tag: str
    names: frozenset[str] = frozenset()
    children: list[Node] = field(default_factory=list)
    text: str = ""
    linked: int = 0

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def blocks(self) -> list[Node]:
        return [node for node in self.walk() if node.text]

    def size(self) -> int:
        return sum(len(node.text) for node in self.walk())


def parse(html: str) -> Node:
    """Parse any string as a browser would: unclosed elements end with their parent, and stray end tags are ignored."""
    builder = _TreeBuilder()
    # HTMLParser fails on unknown marked sections and on numeric character references with thousands of digits.
    builder.feed(
        re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", html.replace("<![", "<!"))
    )
    builder.close()
    builder.end_block()
    _prune(builder.root, builder.root.size(), in_article=False)
    return builder.root


class _OpenElement(NamedTuple):
    tag: str
    block: Node
    hidden: bool = False
    in_link: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("body")
        self._open = [_OpenElement("", self.root)]
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "hr":
            self.end_block()
            tags_to_close = {"p", *_IMPLIED_END_TAGS.get(tag, ())}
            while self._open[-1].block.tag in tags_to_close:
                self.handle_endtag(self._open[-1].block.tag)
        if tag == "br":
            self.handle_data(" ")
        too_deep = len(self._open) > _MAX_DEPTH + (tag in _IGNORED_TAGS)
        if tag in _VOID_TAGS or tag in ("html", "head", "body") or too_deep:
            return

        attr_map, (_, block, hidden, in_link) = dict(attrs), self._open[-1]
        raw_names = (
            " ".join(attr_map.get(key) or "" for key in ("class", "id", "role"))
            if attr_map
            else ""
        )
        names = frozenset(
            word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", raw_names)
        )
        style = (attr_map.get("style") or "").replace(" ", "")
        hidden |= (
            tag in _IGNORED_TAGS or "hidden" in attr_map or "display:none" in style
        )
        if tag in _BLOCK_TAGS:
            block.children.append(Node(tag, names))
            block = block.children[-1]
        else:
            hidden |= not names.isdisjoint(_BOILERPLATE_WORDS)
        self._open.append(
            _OpenElement(
                tag, block, hidden, in_link or (tag == "a" and "href" in attr_map)
            )
        )

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                if self._open[-1].block is not self._open[depth - 1].block:
                    self.end_block()
                del self._open[depth:]
                return
            if (
                self._open[depth].tag in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and tag not in _IGNORED_TAGS
            ):
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._pieces.append(data)
            self._linked += len(data.strip()) * self._open[-1].in_link

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._open[-1].block.children.append(
                Node(TEXT, text=text, linked=min(self._linked, len(text)))
            )
        self._pieces, self._linked = [], 0


def _prune(node: Node, page_size: int, in_article: bool) -> None:
    """Remove boilerplate and elements without text. Headers outside the article keep only their main heading."""
    content_nodes = []
    for child in node.children:
        if child.text:
            content_nodes.append(child)
        elif child.tag not in _BOILERPLATE_TAGS:
            is_header = not in_article and (
                child.tag == "header" or not child.names.isdisjoint(_HEADER_WORDS)
            )
            is_boilerplate = child.tag == "form" or not child.names.isdisjoint(
                _BOILERPLATE_WORDS
            )
            if (is_header or is_boilerplate) and not _is_article_container(
                child, page_size
            ):
                child.children = [] if is_boilerplate else _find_main_heading(child)
            _prune(child, page_size, in_article or child.tag in ("article", "main"))
            content_nodes += [child] * bool(child.children)
    node.children = content_nodes


def _is_article_container(node: Node, page_size: int) -> bool:
    """Return whether ``node`` contains the article.

    Some layouts wrap the whole page in a form, or in an element with a class such as ``has-sidebar``.
    """
    tags = {descendant.tag for descendant in node.walk()}
    return (
        "main" in tags
        or {"h1", "article"} <= tags
        or ({"h1", "p"} <= tags and 2 * node.size() > page_size)
    )


def _find_main_heading(header: Node) -> list[Node]:
    return (
        header.children
        if header.tag == "h1"
        else [node for node in header.walk() if node.tag == "h1"][:1]
    )
