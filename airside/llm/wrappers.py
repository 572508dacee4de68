"""Wrapper induction for separating a site's shared template from its page content.

Pages are incrementally aligned with a wrapper tree using simple tree matching (Yang, 1991; Zhai
and Liu, 2005). Each wrapper node is a slot that records the texts seen at that position. Text that
is constant across pages is template. The slot with most of the varying text is the main content.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from airside.llm.html_tree import ARTICLE, HEADING_TAGS, MAIN, PROSE_TAGS, TEXT, Node

# Above this count, siblings with the same tag and name are treated as a list.
_MIN_LIST_LENGTH = 12
# Above this many sibling groups, group by tag only to bound the cost of matching.
_MAX_FAN_OUT = 48
_NAME_BONUS = 2

# Articles can share a sentence by chance, so body text needs this much support to count as template.
_SURE_PAGES, _SURE_SHARE = 8, 0.9
_CONSTANT_SLOT_SHARE = 0.8
_CONTENT_SHARE = 0.6
_HEADLINED_CONTENT_SHARE = 0.25
_MENU_LINK_SHARE = 0.6
_NAME_CHARS = 30
_APPENDIX_TITLE = re.compile(
    r"(\d+ )?(reader )?(comments?|replies|responses)( \(\d+\))?|leave a (comment|reply)"
    r"|related( articles| posts| stories)?|read (more|next)|you (may|might) also like"
    r"|advertisement|sponsored",
    re.IGNORECASE,
)


class Shape(NamedTuple):
    """Similar nodes of one page, such as an article's paragraphs, collapsed into a single node."""

    tag: str
    name: str
    nodes: list[Node]
    children: "list[Shape]"

    @classmethod
    def of(cls, nodes: list[Node]) -> "Shape":
        children = [child for node in nodes for child in node.children]
        return cls(
            nodes[0].tag,
            nodes[0].name,
            nodes,
            list(map(cls.of, _group_similar_siblings(children))),
        )


class Alignment(NamedTuple):
    """A tree matching: its weight and the matched child index pairs, each with its own alignment."""

    weight: int = 0
    pairs: "tuple[tuple[int, int, Alignment], ...]" = ()


@dataclass(eq=False)
class Slot:
    """A wrapper node. ``texts`` maps each text to the number of pages that have it in this slot."""

    tag: str
    name: str
    children: "list[Slot]" = field(default_factory=list)
    pages: int = 0
    texts: Counter = field(default_factory=Counter)

    @cached_property
    def template(self) -> set[str]:
        """Texts that recur across pages, provided they make up most of this slot's text."""
        recurring = {text for text, page_count in self.texts.items() if page_count > 1}
        is_constant = self._chars(recurring) >= _CONSTANT_SLOT_SHARE * self._chars(
            self.texts
        )
        return recurring if is_constant else set()

    @cached_property
    def sure_template(self) -> set[str]:
        """Texts on nearly all pages of a large enough sample, unless the pages are near-duplicates."""
        min_pages = max(_SURE_PAGES, _SURE_SHARE * self.pages)
        frequent_texts = {
            text for text, page_count in self.texts.items() if page_count >= min_pages
        }
        are_near_duplicates = (
            self._chars(self.texts) / 2
            < self._chars(frequent_texts)
            < self._chars(self.texts)
        )
        return set() if are_near_duplicates else frequent_texts

    @cached_property
    def varying_chars(self) -> int:
        """The number of non-template characters in this slot's subtree, summed over all pages."""
        own_chars = self._chars(self.texts) - self._chars(self.template)
        return own_chars + sum(child.varying_chars for child in self.children)

    def _chars(self, texts: Iterable[str]) -> int:
        return sum(len(text) * self.texts[text] for text in texts)


def simple_tree_matching(left: Slot | Shape, right: Shape) -> Alignment:
    """Return the maximum-weight matching that preserves ancestry and sibling order.

    Nodes match if their tags are equal. Each match has weight 1, plus a bonus for equal names.
    """
    if left.tag != right.tag:
        return Alignment()
    row = [Alignment(1 + _NAME_BONUS * (left.name == right.name))] * (
        len(right.children) + 1
    )
    for i, left_child in enumerate(left.children):
        prev_row, row = row, row[:1]
        for j, right_child in enumerate(right.children):
            best = (
                row[j] if row[j].weight >= prev_row[j + 1].weight else prev_row[j + 1]
            )
            child_alignment = simple_tree_matching(left_child, right_child)
            if prev_row[j].weight + child_alignment.weight > best.weight:
                best = Alignment(
                    prev_row[j].weight + child_alignment.weight,
                    (*prev_row[j].pairs, (i, j, child_alignment)),
                )
            row.append(best)
    return row[-1]


def extract_site_texts(pages: Sequence[Node]) -> list[str]:
    """Induce a wrapper from a site's pages and return each page's content, one block per line.

    Pages with identical text are counted only once. No template is inferred from a single page.
    """
    wrapper, slots, seen = Slot("body", ""), {}, set()
    for page in pages:
        shape = Shape.of([page])
        page_texts = tuple(node.text for node in page.walk())
        _merge_into_wrapper(
            wrapper,
            shape,
            simple_tree_matching(wrapper, shape),
            slots,
            page_texts not in seen,
        )
        seen.add(page_texts)
    extractor = _ContentExtractor(slots)
    return ["\n".join(extractor.content(page)) for page in pages]


def _is_body_text(node: Node) -> bool:
    return node.tag in ("p", "pre", TEXT) and not node.name


def _is_comment_thread(node: Node) -> bool:
    """Return whether every child looks like a comment: a short author name followed by text."""

    def is_comment(record: Node) -> bool:
        descendants = list(record.walk())
        author, *body = (
            descendant.text for descendant in descendants if descendant.text
        )
        has_heading = any(descendant.tag in HEADING_TAGS for descendant in descendants)
        return (
            record.tag == "div"
            and bool(body)
            and len(author) <= _NAME_CHARS
            and not has_heading
        )

    return node.tag not in PROSE_TAGS and all(map(is_comment, node.children))


def _group_similar_siblings(siblings: list[Node]) -> list[list[Node]]:
    if len(siblings) < 2:
        return [siblings] if siblings else []
    sibling_counts = Counter((node.tag, node.name) for node in siblings)
    groups = defaultdict(list)
    for index, node in enumerate(siblings):
        should_group = (
            node.tag in PROSE_TAGS
            or sibling_counts[node.tag, node.name] > _MIN_LIST_LENGTH
        )
        groups[(node.tag, node.name) if should_group else index].append(node)
    if len(groups) > _MAX_FAN_OUT:
        groups.clear()
        for node in siblings:
            groups[node.tag].append(node)
    return list(groups.values())


def _merge_into_wrapper(
    slot: Slot,
    shape: Shape,
    alignment: Alignment,
    slots: dict[int, Slot],
    update_counts: bool,
) -> None:
    """Map each node to its slot, inserting new slots into the wrapper for unmatched nodes."""
    slots.update((id(node), slot) for node in shape.nodes)
    if update_counts:
        slot.pages += 1
        slot.texts.update({node.text for node in shape.nodes if node.text})
    matches = {
        j: (slot.children[i], child_alignment)
        for i, j, child_alignment in alignment.pairs
    }
    insert_index = 0
    for j, child in enumerate(shape.children):
        child_slot, child_alignment = matches.get(j) or (
            Slot(child.tag, child.name),
            Alignment(),
        )
        if j not in matches:
            slot.children.insert(insert_index, child_slot)
        insert_index = slot.children.index(child_slot, insert_index) + 1
        _merge_into_wrapper(child_slot, child, child_alignment, slots, update_counts)


class _ContentExtractor:
    """Extracts the main content from pages whose nodes have been aligned with a wrapper."""

    def __init__(self, slots: dict[int, Slot]):
        self._slots = slots

    def content(self, page: Node) -> Iterator[str]:
        region = self._declared(page, ARTICLE) or self._narrowed(
            self._declared(page, MAIN) or page
        )
        if not self._headline(region) and (headline := self._headline(page)):
            yield from self._blocks(headline)
        *body_nodes, last_node = region.children or [region]
        if any(map(_is_body_text, body_nodes)) and _is_comment_thread(last_node):
            region = region._replace(children=body_nodes)
        yield from self._blocks(region)

    def _declared(self, page: Node, role: str) -> Node | None:
        """Return the best block marked with ``role``, if it has a headline or enough varying text."""
        candidates = [node for node in page.walk() if node.role == role]
        if with_headline := list(filter(self._headline, candidates)):
            return max(with_headline, key=self._varying)
        best = max(candidates, key=self._varying, default=None)
        min_chars = _HEADLINED_CONTENT_SHARE * self._varying(page)
        return best if best and self._varying(best) >= min_chars else None

    def _narrowed(self, node: Node) -> Node:
        """Descend the tree while a single child holds most of the varying text."""
        candidates = list(filter(self._varying, node.children))
        if any(map(_is_body_text, candidates)):
            return node
        total_chars = sum(
            slot.varying_chars
            for slot in {self._slots[id(child)] for child in candidates}
        )
        group_sizes = Counter(map(self._series, candidates))
        for child in sorted(candidates, key=lambda child: not self._is_story(child)):
            min_share = (
                _HEADLINED_CONTENT_SHARE if self._is_story(child) else _CONTENT_SHARE
            )
            is_standalone = (
                child.tag not in PROSE_TAGS and group_sizes[self._series(child)] == 1
            )
            if (
                is_standalone
                and self._slots[id(child)].varying_chars >= min_share * total_chars
            ):
                return self._narrowed(child)
        return node

    def _series(self, node: Node) -> Hashable:
        """Return a grouping key shared by siblings that form one text, such as its sections."""
        is_paragraph = all(child.tag == TEXT for child in node.children)
        if node.name or node.tag == "section" or is_paragraph:
            return node.tag, node.name
        return self._slots[id(node)]

    def _is_story(self, node: Node) -> bool:
        """Return whether a block contains both a headline and body text."""
        if not (headline := self._headline(node)):
            return False
        has_paragraphs = any(map(_is_body_text, filter(self._varying, node.children)))
        return has_paragraphs or self._varying(node) > 3 * self._varying(headline)

    def _blocks(self, node: Node) -> Iterator[str]:
        for child in node.children:
            if child.tag == TEXT:
                if child.text not in self._slots[id(child)].sure_template:
                    yield child.text
            elif not self._is_insertion(child):
                yield from self._blocks(child)

    def _is_insertion(self, node: Node) -> bool:
        """Return whether a block is boilerplate: template, a menu, comments, related links or ads."""
        is_plain_prose = (
            node.tag in PROSE_TAGS and node.tag not in ("ul", "ol") and not node.name
        )
        if is_plain_prose or node.tag in ("h1", "thead", "tr", "td", "th"):
            return False
        leaves = [descendant for descendant in node.walk() if descendant.text]
        if all(leaf.text in self._slots[id(leaf)].template for leaf in leaves):
            return True
        if node.tag == "p" or node.tag in HEADING_TAGS:
            return False
        link_density = sum(leaf.link_chars for leaf in leaves) / sum(
            len(leaf.text) for leaf in leaves
        )
        return link_density > _MENU_LINK_SHARE or bool(
            _APPENDIX_TITLE.fullmatch(leaves[0].text)
        )

    def _headline(self, node: Node) -> Node | None:
        headlines = (
            descendant
            for descendant in node.walk()
            if descendant.tag == "h1" and self._varying(descendant)
        )
        return next(headlines, None)

    def _varying(self, node: Node) -> int:
        """Count the characters in a node's subtree, excluding template and link text."""
        return sum(
            len(descendant.text) - descendant.link_chars
            for descendant in node.walk()
            if descendant.text
            and descendant.text not in self._slots[id(descendant)].template
        )
