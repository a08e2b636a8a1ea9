"""Parse HTML, including malformed HTML, into an outline: a tree of block elements and their text.

Repeated siblings, such as paragraphs and list items, are merged into one node. The pages of a site then share
a few small tree structures, regardless of article length.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

ARTICLE = "article"
MAIN = "main"
FURNITURE = "furniture"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "article blockquote caption dd dl dt figcaption figure li ol p pre section table tbody tfoot th thead tr ul".split()
)

_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_CONTAINER_TAGS = frozenset(
    "address center details div fieldset hgroup main summary td".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_RAW_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys([*HEADINGS, "p"], HEADINGS),
}
# ARIA roles, and keywords in class names and ids, that mark an element as boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu nav navbar navigation newsletter notice pagination popup promo related reply share sidebar "
    "sponsor sponsored subscribe".split()
)
# Class names that describe a container's layout or topic, such as "has-sidebar" and "tag-cookies".
_MODIFIER_CLASS_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")

_MAX_DEPTH = 128
_MAX_LAYOUT_SIBLINGS = 12

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Node(NamedTuple):
    """An element or a group of repeated elements. ``label`` is (tag, first class or id without digits, role)."""

    label: tuple[str, str, str]
    parent: int
    instances: int


class Block(NamedTuple):
    """A run of text between block boundaries. ``linked`` is the number of characters inside links."""

    node: int
    text: str
    linked: int


class Outline(NamedTuple):
    """A parsed page: nodes in preorder, starting at the root, and text blocks in document order."""

    nodes: list[Node]
    blocks: list[Block]


class _Element:
    def __init__(self, label: tuple[str, str, str], parent: _Element | None) -> None:
        self.label, self.parent = label, parent
        self.children: list[_Element] = []
        self.in_content = label[2] in (ARTICLE, MAIN) or (
            parent is not None and parent.in_content
        )
        self.has_headline = label[0] == "h1" or label[2] == MAIN
        self.has_paragraph = label[0] == "p"
        self.characters = self.node = 0


class _OpenElement(NamedTuple):
    tag: str
    element: _Element
    is_block: bool
    in_link: bool
    is_unread: bool


def parse_outline(page: str) -> Outline:
    """Parse a page into an outline, dropping scripts, styles, comments, controls and hidden elements."""
    builder = _TreeBuilder()
    for text, tag, is_end_tag, attributes in _tokenize_html(page):
        if text:
            builder.add_text(text)
        if tag in ("br", "hr", ""):
            builder.end_block()
        elif is_end_tag:
            builder.close(tag)
        elif tag and tag not in _VOID_TAGS:
            builder.open(tag, attributes)
    return builder.outline()


def _tokenize_html(page: str) -> Iterator[tuple[str, str | None, bool, str]]:
    """Yield (preceding text, tag, is_end_tag, attributes). The tag is None for other markup and empty at EOF."""
    position = 0
    while match := _MARKUP.search(page, position):
        slash, name, attributes = match.groups()
        text = page[position : match.start()]
        tag = name and name.lower()
        position = match.end()
        if tag in _RAW_TAGS and not slash:
            end_match = re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE).search(
                page, position
            )
            tag = None
            position = position if attributes.endswith("/") else end_match.end()
        yield text, tag, bool(slash), attributes
    yield page[position:], "", False, ""


class _TreeBuilder:
    """Builds the tree of block elements. Text beyond the depth limit is assigned to the deepest open element."""

    def __init__(self) -> None:
        self._elements = [_Element(("body", "", ""), None)]
        self._stack = [_OpenElement("", self._elements[0], True, False, False)]
        self._blocks: list[tuple[_Element, str, int]] = []
        self._parts: list[str] = []
        self._linked = 0

    def add_text(self, text: str) -> None:
        if not self._stack[-1].is_unread:
            self._parts.append(_unescape(text) if "&" in text else text)
            self._linked += len(self._parts[-1]) * self._stack[-1].in_link

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self._blocks.append(
                    (self._stack[-1].element, text, min(self._linked, len(text)))
                )
                self._stack[-1].element.characters += len(text)
            self._parts, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            while (
                current := self._stack[-1].element.label[0]
            ) == "p" or current in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.close(current)
        top = self._stack[-1]
        if len(self._stack) >= _MAX_DEPTH:
            return
        name, role, is_hidden = _classify_element(
            tag, attributes, top.element.in_content
        )
        is_skipped = top.is_unread or is_hidden or tag in _SKIPPED_TAGS
        if is_block:
            element = _Element((tag, name, role), top.element)
            top.element.children.append(element)
            self._elements.append(element)
            self._stack.append(
                _OpenElement(tag, element, True, top.in_link, is_skipped)
            )
        elif tag == "a" or not attributes.endswith("/"):
            is_skipped |= role == FURNITURE and top.element.label[0] != "pre"
            if tag == "a" or is_skipped:
                in_link = top.in_link or "href" in attributes.lower()
                self._stack.append(
                    _OpenElement(tag, top.element, False, in_link, is_skipped)
                )

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its open descendants. An inline tag never closes a block."""
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
        for depth in range(len(self._stack) - 1, 0, -1):
            if self._stack[depth].tag == tag:
                del self._stack[depth:]
                return
            if self._stack[depth].is_block and not is_block:
                return

    def outline(self) -> Outline:
        for element in reversed(self._elements[1:]):
            element.parent.characters += element.characters
            element.parent.has_headline |= element.has_headline
            element.parent.has_paragraph |= element.has_paragraph
        root = self._elements[0]
        for element in self._elements:
            # A form or "sidebar-left" container wrapping the headline and most of the text is layout, not boilerplate.
            wraps_article = (
                element.has_headline
                and element.has_paragraph
                and 2 * element.characters > root.characters
            )
            tag, name, role = element.label
            if (
                wraps_article
                and role == FURNITURE
                and tag in (ARTICLE, "div", "form", "section")
            ):
                element.label = (tag, name, ARTICLE if tag == ARTICLE else "")
        nodes: list[Node] = []
        _merge_repeated_elements([root], -1, nodes)
        return Outline(
            nodes,
            [
                Block(element.node, text, link_chars)
                for element, text, link_chars in self._blocks
            ],
        )


def _merge_repeated_elements(
    elements: list[_Element], parent_index: int, nodes: list[Node]
) -> None:
    """Append one merged node for ``elements``, then recursively merge their children that contain text."""
    node_index = len(nodes)
    nodes.append(Node(elements[0].label, parent_index, len(elements)))
    for element in elements:
        element.node = node_index
    children = [
        child for element in elements for child in element.children if child.characters
    ]
    label_counts = (
        Counter(child.label for child in children)
        if len(children) > _MAX_LAYOUT_SIBLINGS
        else {}
    )
    groups: dict[object, list[_Element]] = {}
    for child in children:
        is_repeated = (
            len(elements) > 1 or label_counts.get(child.label, 0) > _MAX_LAYOUT_SIBLINGS
        )
        should_merge = is_repeated or child.label[0] in PROSE_TAGS
        groups.setdefault(child.label if should_merge else child, []).append(child)
    for group in groups.values():
        _merge_repeated_elements(group, node_index, nodes)


def _classify_element(
    tag: str, attributes: str, in_content: bool
) -> tuple[str, str, bool]:
    """Return an element's (name, role, is_hidden), based on its tag and attributes."""
    attrs = (
        {key: "".join(value) for key, *value in _ATTRIBUTE.findall(attributes.lower())}
        if attributes
        else {}
    )
    # A heading's id is a slug of its text, such as "related-work", and does not indicate its role.
    names = f"{attrs.get('class', '')} {'' if tag in HEADINGS else attrs.get('id', '')}".split()
    semantic_names = (
        name for name in names if not name.startswith(_MODIFIER_CLASS_PREFIXES)
    )
    words = {word for name in semantic_names for word in re.split(r"[-_]|\d+$", name)}
    effective_tag = attrs.get("role") if attrs.get("role") in (ARTICLE, MAIN) else tag
    if effective_tag == MAIN:
        role = MAIN
    elif words & _BOILERPLATE_KEYWORDS or attrs.get("role") in _BOILERPLATE_ROLES:
        role = FURNITURE
    elif tag == "header" or "header" in words:
        role = "" if in_content or tag in HEADINGS else FURNITURE
    else:
        role = (
            ARTICLE
            if effective_tag == ARTICLE
            else FURNITURE if tag in _BOILERPLATE_TAGS else ""
        )
    is_hidden = "hidden" in attrs or (
        "style" in attrs and bool(_INVISIBLE_STYLE.search(attrs["style"]))
    )
    return re.sub(r"\d+", "", names[0]) if names else "", role, is_hidden


def _unescape(text: str) -> str:
    # Numeric character references with thousands of digits exceed Python's int conversion limit and are invalid anyway.
    return html.unescape(re.sub(r"&#\d{100,};?", "�", text))
