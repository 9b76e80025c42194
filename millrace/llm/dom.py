"""Parse possibly malformed HTML into a tree of block elements and their text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Tag names grouped by category.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_REPEATABLE_TAGS = frozenset("p li".split())

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe toolbar widget""".split()
)

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier and taxonomy classes, which describe an element's features or topic, not its type.
_QUALIFIER_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)-\S*")
_NUMERIC_SUFFIX_PATTERN = re.compile(r"[-_]\d+")
_MAX_DEPTH = 100


@dataclass(slots=True)
class Node:
    """A block element with children, or a leaf with blocks of text.

    Text between blocks becomes a leaf with an empty tag. Consecutive matching paragraphs or list
    items are merged into one leaf, so the tree structure does not depend on page length.
    """

    tag: str
    label: str
    is_furniture: bool = False
    is_article: bool = False
    children: list["Node"] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: int = 0


def parse(html: str) -> Node:
    """Parse a page into a tree, decoding character references and collapsing whitespace in blocks.

    As in browsers, nesting beyond a fixed depth is flattened without losing any text.
    """
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    _simplify_node(builder.root)
    return builder.root


class _OpenElement(NamedTuple):
    tag: str
    block: Node
    depth: int
    muted: bool
    in_link: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = Node("body", "body")
        self._stack = [_OpenElement("body", self.root, 0, False, False)]
        self._open_tags: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        label, is_boilerplate, is_article = _classify_element(
            tag, *_get_identifying_attrs(attrs)
        )
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._stack[-1].block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        _, block, depth, skip_text, in_link = self._stack[-1]
        if tag not in _BLOCK_TAGS:
            skip_text = skip_text or is_boilerplate or tag in _IGNORED_TAGS
            in_link = in_link or tag == "a"
        elif depth < _MAX_DEPTH:
            block.children.append(block := Node(tag, label, is_boilerplate, is_article))
            depth += 1
        else:
            self.handle_data(" ")
        self._stack.append(_OpenElement(tag, block, depth, skip_text, in_link))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        while True:
            if (
                self._stack[-1].tag in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and tag not in _IGNORED_TAGS
            ):
                return
            closed = self._stack.pop()
            self._open_tags[closed.tag] -= 1
            if closed.depth == _MAX_DEPTH and closed.tag in _BLOCK_TAGS:
                self.handle_data(" ")
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        _, block, _, skip_text, in_link = self._stack[-1]
        if skip_text:
            return
        if not block.children or block.children[-1].tag:
            block.children.append(Node("", ""))
        block.children[-1].texts.append(data)
        if in_link:
            block.children[-1].link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat ``<![...]>`` as a comment, as browsers do; the base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i: int, j: int) -> int:
        """Skip line number tracking, which is unused and takes a tenth of the parse time."""
        return j


def _get_identifying_attrs(attrs: list[tuple[str, str | None]]) -> tuple[str, ...]:
    if not attrs:
        return ()
    attrs_by_name = dict(attrs)
    return tuple(attrs_by_name.get(name) or "" for name in ("class", "id", "role"))


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, classes: str = "", name: str = "", role: str = ""
) -> tuple[str, bool, bool]:
    """Return an element's label for matching, its boilerplate flag and its article flag."""
    label = ".".join(
        [tag, *_NUMERIC_SUFFIX_PATTERN.sub("", classes or name).split()[:1]]
    )
    # Ignore heading ids, which are usually generated from the heading text.
    attr_values = [
        _QUALIFIER_PATTERN.sub("", classes),
        role,
        "" if tag in HEADING_TAGS else name,
    ]
    words = _WORD_PATTERN.findall(" ".join(attr_values))
    is_boilerplate = tag in _BOILERPLATE_TAGS or not _BOILERPLATE_KEYWORDS.isdisjoint(
        map(str.lower, words)
    )
    return (
        label,
        is_boilerplate and tag != "main",
        tag in ("article", "main") or role == "main",
    )


def _simplify_node(node: Node) -> None:
    children: list[Node] = []
    for child in node.children:
        if child.tag:
            _simplify_node(child)
        else:
            child.texts = (
                [text] if (text := " ".join("".join(child.texts).split())) else []
            )
        if (
            child.texts
            and child.tag in _REPEATABLE_TAGS
            and children
            and _alike(children[-1], child)
        ):
            children[-1].texts += child.texts
            children[-1].link_chars += child.link_chars
        elif child.texts or child.children:
            children.append(child)
    if len(children) == 1 and not children[0].tag:
        node.children, node.texts, node.link_chars = (
            [],
            children[0].texts,
            children[0].link_chars,
        )
    else:
        node.children = children


def _alike(leaf: Node, other: Node) -> bool:
    return bool(leaf.texts) and (leaf.label, leaf.is_furniture) == (
        other.label,
        other.is_furniture,
    )
