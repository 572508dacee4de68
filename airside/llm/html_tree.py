"""Parse HTML into a tree of block elements with text leaves.

Inline markup is flattened. Elements that the markup identifies as non-content are removed:
scripts, controls, hidden elements, and blocks tagged or named as menus, ads or similar boilerplate.
These blocks often vary between pages, so cross-page comparison would not detect them.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    f"{TEXT} p pre blockquote ul ol li dl dt dd figure figcaption caption".split()
)
ARTICLE, MAIN = "article", "main"

# Blocks nested deeper than this are flattened; their text is preserved.
MAX_DEPTH = 100

_FURNITURE, _SUSPECT = "furniture", "suspect"
_TAG_ROLES = {
    **{ARTICLE: ARTICLE, MAIN: MAIN, "header": _SUSPECT, "form": _SUSPECT},
    **dict.fromkeys("nav aside footer menu dialog search".split(), _FURNITURE),
}
_ARIA_ROLES = {
    **_TAG_ROLES,
    **dict.fromkeys(
        "navigation banner contentinfo complementary alert".split(), _FURNITURE
    ),
}
_BLOCK_TAGS = PROSE_TAGS.union(
    _TAG_ROLES,
    "div section address center details summary fieldset hgroup".split(),
    "table thead tbody tfoot tr td th".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TRANSPARENT_TAGS = frozenset("html head body".split())
_NON_CONTENT_TAGS = frozenset(
    "title script style noscript template svg iframe object canvas audio video"
    " button select textarea datalist".split()
)
# Maps each start tag to the open blocks it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody"}),
    **dict.fromkeys((*HEADING_TAGS, "p"), HEADING_TAGS),
}
# Keywords in an element's class or id that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead topbar"
    " footer copyright sidebar aside widget related recommended share sharing social"
    " notice cookie cookies consent gdpr popup modal newsletter subscribe signup login"
    " ad ads advert adverts advertisement advertising banner promo sponsor sponsored"
    " comment comments reply replies".split()
)
_CONTENT_KEYWORDS = frozenset("article entry post story".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(r"\b[a-z]*+\d++[a-z][a-z\d]*+", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{1000,};?")


class Node(NamedTuple):
    """A block element or text leaf. ``name`` holds the words from a block's class and id."""

    tag: str
    name: str = ""
    role: str = ""
    children: "list[Node] | tuple[()]" = ()
    text: str = ""
    link_chars: int = 0

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += node.children[::-1]

    def unlinked_chars(self) -> int:
        return sum(len(node.text) - node.link_chars for node in self.walk())


def parse(html: str) -> Node:
    """Parse HTML into a block tree, tolerating malformed or truncated markup."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    builder.close()
    builder.end_text()
    return _prune_boilerplate(
        builder.root, builder.root.unlinked_chars(), in_article=False
    )


def _prune_boilerplate(node: Node, page_chars: int, in_article: bool) -> Node:
    """Drop empty blocks and suspected boilerplate, preserving main content and article headings."""
    children = []
    for child in node.children:
        if child.role == _SUSPECT:
            words = {child.tag, *child.name.split()}
            if "header" in words and (in_article or words & _CONTENT_KEYWORDS):
                headings = [
                    descendant
                    for descendant in child.walk()
                    if descendant.tag in HEADING_TAGS
                ]
                children += _prune_boilerplate(
                    Node("", children=headings), 0, True
                ).children
                continue
            if not _contains_main_content(child, page_chars):
                continue
            child = child._replace(
                role=child.tag if child.tag in (ARTICLE, MAIN) else ""
            )
        if child.children:
            is_article = bool(
                child.role or _CONTENT_KEYWORDS.intersection(child.name.split())
            )
            child = _prune_boilerplate(child, page_chars, in_article or is_article)
        if child.children or child.text:
            children.append(child)
    node.children[:] = children
    return node


def _contains_main_content(node: Node, page_chars: int) -> bool:
    """Return whether a block wraps the main content, e.g. a page-wide form or ``with-sidebar`` layout."""
    tag_counts = Counter(
        desc.role if desc.role in (ARTICLE, MAIN) else desc.tag for desc in node.walk()
    )
    text_ratio = node.unlinked_chars() / max(page_chars, 1)
    words = node.name.split()
    if tag_counts["h1"] or tag_counts[MAIN]:
        return text_ratio > 0.5
    has_content_marker = tag_counts[ARTICLE] == 1 or not {
        "content",
        MAIN,
        *_CONTENT_KEYWORDS,
    }.isdisjoint(words)
    return has_content_marker and "comment" not in node.name and text_ratio > 0.9


class _Element(NamedTuple):
    """An open element and the block node that receives its text."""

    tag: str
    block: Node
    depth: int = 0
    is_mute: bool = False
    is_link: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = Node("body", children=[])
        self._open = [_Element("", self.root)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _TRANSPARENT_TAGS:
            if tag in ("br", "hr") and not self._open[-1].is_mute:
                self.end_text()
            return
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_implied_blocks(tag)
        _, block, depth, is_ignored, is_link = self._open[-1]
        name, role = (
            _name_and_role(tag, dict(attrs)) if attrs else ("", _TAG_ROLES.get(tag, ""))
        )
        if is_block and not is_ignored:
            self.end_text()
        is_ignored |= tag in _NON_CONTENT_TAGS or role == _FURNITURE
        if is_block and depth < MAX_DEPTH and not is_ignored:
            block = Node(tag, name, role, [])
            depth = depth + 1
            self._open[-1].block.children.append(block)
        elif (
            role == _SUSPECT
            and not self._open_tags["pre"]
            and not self._open_tags["code"]
        ):
            is_ignored = True
        self._open.append(
            _Element(tag, block, depth, is_ignored, is_link or tag == "a")
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_mute:
            self._pieces.append(data)
            self._link_chars += len(data) * self._open[-1].is_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class fails on unknown sections."""
        return self.parse_bogus_comment(i, report)

    def end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            leaf = Node(TEXT, text=text, link_chars=min(self._link_chars, len(text)))
            self._open[-1].block.children.append(leaf)
        self._pieces, self._link_chars = [], 0

    def _end_implied_blocks(self, tag: str) -> None:
        tags_to_close = {"p", *_IMPLICITLY_CLOSED_BY.get(tag, ())}
        while any(self._open_tags[name] for name in tags_to_close):
            innermost = next(
                element.tag
                for element in reversed(self._open)
                if element.tag in _BLOCK_TAGS or element.tag in _NON_CONTENT_TAGS
            )
            if innermost not in tags_to_close:
                break
            self.handle_endtag(innermost)

    def _close(self) -> str:
        element = self._open[-1]
        if element.tag in _BLOCK_TAGS and not element.is_mute:
            self.end_text()
        self._open_tags[element.tag] -= 1
        return self._open.pop().tag


def _name_and_role(tag: str, attributes: dict[str, str | None]) -> tuple[str, str]:
    class_and_id = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    words = {
        word.lower() for word in _WORD.findall(_GENERATED_NAME.sub("", class_and_id))
    }
    role = _ARIA_ROLES.get(attributes.get("role")) or _TAG_ROLES.get(tag, "")
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style") or ""):
        role = _FURNITURE
    elif (
        role != _FURNITURE
        and tag not in HEADING_TAGS
        and not words.isdisjoint(_BOILERPLATE_KEYWORDS)
    ):
        role = _SUSPECT
    return " ".join(sorted(words)), role
