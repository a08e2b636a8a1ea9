"""Wrapper induction: build the DOM tree shared by a site's pages and classify each slot as template or content.

Pages are merged one at a time, aligned by simple tree matching (Yang, 1991). A slot whose text repeats across
pages is template. A slot whose text varies is content, unless it is a link list or its markup identifies it as
boilerplate such as ads or comments. Those vary too, so comparing pages cannot distinguish them from an article.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

from shelfscope.llm.dom import (
    ARTICLE,
    FURNITURE,
    HEADINGS,
    MAIN,
    PROSE_TAGS,
    Node,
    Outline,
)

# A page with less new text than this is a near-duplicate; counting it would make the article look like template.
_NEW_CONTENT_THRESHOLD = 0.1
_CONSTANT_CONTENT_THRESHOLD = 0.9
_MENU_LINK_DENSITY = 0.7
# Articles occasionally share a line, so prose needs more pages than layout elements to be classified as template.
_PAGES_FOR_BOXES, _PAGES_FOR_PROSE = 2, 6


class Slot:
    """A node in the wrapper tree, with text statistics aggregated across pages."""

    def __init__(self, label: tuple[str, str, str], parent: Slot | None) -> None:
        self.label, self.parent = label, parent
        self.tag, _, self.role = label
        self.children: list[Slot] = []
        self.pages_with_text: Counter[str] = Counter()
        self.pages = self.instances = self.characters = self.linked = 0

    def lineage(self) -> Iterator[Slot]:
        """Yield this slot, then its ancestors."""
        slot = self
        while slot:
            yield slot
            slot = slot.parent

    def within(self, role: str) -> Slot | None:
        return next((slot for slot in self.lineage() if slot.role == role), None)

    def is_template(self) -> bool:
        """Return whether nearly all of this slot's text repeats across pages, as one value or a few rotating ones."""
        repeated_count = sum(
            count for count in self.pages_with_text.values() if count > 1
        )
        has_enough_pages = self.pages >= (
            _PAGES_FOR_PROSE if self._is_article_prose() else _PAGES_FOR_BOXES
        )
        return (
            has_enough_pages
            and repeated_count
            >= _CONSTANT_CONTENT_THRESHOLD * self.pages_with_text.total()
        )

    def is_constant_text(self, text: str) -> bool:
        """Return whether ``text`` appears in this slot on nearly every page, even if its other text varies."""
        return self.pages_with_text[text] >= max(
            _PAGES_FOR_PROSE, _CONSTANT_CONTENT_THRESHOLD * self.pages
        )

    def is_menu(self) -> bool:
        allows_links = self.tag in HEADINGS or self._is_article_prose()
        return self.linked > _MENU_LINK_DENSITY * self.characters and not allows_links

    def _is_article_prose(self) -> bool:
        return self.tag in PROSE_TAGS and bool(self.within(ARTICLE))


class Wrapper:
    """Induces a wrapper from ``pages`` and extracts the main text of each page."""

    def __init__(self, pages: Sequence[Outline]) -> None:
        self.root = Slot(pages[0].nodes[0].label, None)
        self._pages = pages
        self._slots_by_shape: dict[tuple, list[Slot]] = {}
        seen: set[str] = set()
        for page in pages:
            if _structure_signature(page) not in self._slots_by_shape:
                self._slots_by_shape[_structure_signature(page)] = self._merge(
                    page.nodes
                )
            slots = self._slots_by_shape[_structure_signature(page)]
            texts = [
                block.text
                for block in page.blocks
                if not slots[block.node].within(FURNITURE)
            ]
            is_new = sum(
                len(text) for text in texts if text not in seen
            ) >= _NEW_CONTENT_THRESHOLD * max(map(len, texts), default=0)
            if is_new or not all(slot.pages for slot in slots):
                _update_slot_stats(page, slots, as_evidence=is_new)
            seen.update(texts)

    def main_texts(self) -> Iterator[str]:
        content_by_shape = {
            shape: _find_content_slots(slots)
            for shape, slots in self._slots_by_shape.items()
        }
        for page in self._pages:
            slots, content_slots = (
                self._slots_by_shape[_structure_signature(page)],
                content_by_shape[_structure_signature(page)],
            )
            slot_texts = ((slots[block.node], block.text) for block in page.blocks)
            yield "\n".join(
                text
                for slot, text in slot_texts
                if slot in content_slots and not slot.is_constant_text(text)
            )

    def _merge(self, nodes: Sequence[Node]) -> list[Slot]:
        """Merge ``nodes`` into the wrapper and return their slots, inserting unmatched nodes after their previous sibling."""
        subtrees = [Slot(node.label, None) for node in nodes]
        for node, subtree in zip(nodes[1:], subtrees[1:]):
            subtrees[node.parent].children.append(subtree)
        matched = {
            subtree: slot
            for slot, subtree in simple_tree_matching(self.root, subtrees[0])
        }
        for subtree in subtrees:
            parent, position = matched[subtree], 0
            for child in subtree.children:
                if child not in matched:
                    matched[child] = Slot(child.label, parent)
                    parent.children.insert(position, matched[child])
                position = parent.children.index(matched[child], position) + 1
        return [matched[subtree] for subtree in subtrees]


def simple_tree_matching(left: Slot, right: Slot) -> list[tuple[Slot, Slot]]:
    """Return a maximum matching of nodes with equal labels that preserves sibling order and parent-child links."""
    if left.label != right.label:
        return []
    # dp_row[j] holds the size of the best matching with the first j children of `right`, and a linked list of its pairs.
    dp_row: list[tuple[int, tuple | None]] = [(0, None)] * (len(right.children) + 1)
    for left_child in left.children:
        prev_row, dp_row = dp_row, dp_row[:1]
        for j, right_child in enumerate(right.children):
            cell = dp_row[j] if dp_row[j][0] > prev_row[j + 1][0] else prev_row[j + 1]
            if left_child.label == right_child.label:
                pairs, (size, backpointer) = (
                    simple_tree_matching(left_child, right_child),
                    prev_row[j],
                )
                if size + len(pairs) > cell[0]:
                    cell = (size + len(pairs), (pairs, backpointer))
            dp_row.append(cell)
    matching = [(left, right)]
    backpointer = dp_row[-1][1]
    while backpointer:
        pairs, backpointer = backpointer
        matching += pairs
    return matching


def _structure_signature(page: Outline) -> tuple:
    return tuple((node.label, node.parent) for node in page.nodes)


def _update_slot_stats(page: Outline, slots: Sequence[Slot], as_evidence: bool) -> None:
    """Add a page to its slots' statistics. A near-duplicate (``as_evidence=False``) only updates slots with no pages yet."""
    slots_to_update = {slot for slot in slots if as_evidence or not slot.pages}
    for node, slot in zip(page.nodes, slots):
        if slot in slots_to_update:
            slot.pages, slot.instances = slot.pages + 1, slot.instances + node.instances
    for node, text, link_chars in set(page.blocks):
        if (slot := slots[node]) in slots_to_update:
            slot.pages_with_text[text] += 1
            slot.characters, slot.linked = (
                slot.characters + len(text),
                slot.linked + link_chars,
            )


def _find_content_slots(slots: Sequence[Slot]) -> set[Slot]:
    """Return the non-template slots of a page's article, located around the container with the most prose."""
    candidates = [
        slot
        for slot in slots
        if not (slot.characters and (slot.is_template() or slot.is_menu()))
    ]
    content_slots = [slot for slot in candidates if not slot.within(FURNITURE)]
    scores: Counter[Slot] = Counter()
    for slot in content_slots:
        container = (
            slot if slot.children or slot.role or not slot.parent else slot.parent
        )
        scores[container] += (slot.characters - slot.linked / 2) / container.instances
    if not any(scores.values()):
        return set()
    # Teasers are also marked up as articles, so a declared role boosts the score but is not decisive.
    body = max(
        scores,
        key=lambda slot: scores[slot]
        * (20 if slot.within(ARTICLE) else 4 if slot.within(MAIN) else 1),
    )
    headlines = [slot for slot in content_slots if slot.tag == "h1"] or [
        slot
        for slot in candidates
        if slot.tag == "h1" and len(slot.pages_with_text) > 1
    ]
    article_root = (
        body.within(ARTICLE)
        or _common_ancestor(body, headlines)
        or body.within(MAIN)
        or slots[0]
    )
    article_slots = {slot for slot in content_slots if article_root in slot.lineage()}
    return (
        article_slots
        if article_slots.intersection(headlines)
        else article_slots.union(headlines[:1])
    )


def _common_ancestor(body: Slot, headlines: Sequence[Slot]) -> Slot | None:
    headline_ancestors = {
        ancestor for headline in headlines for ancestor in headline.lineage()
    }
    return next((slot for slot in body.lineage() if slot in headline_ancestors), None)
