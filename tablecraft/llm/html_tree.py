"""Parse possibly malformed HTML into a tree of text blocks, and align two such trees."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any, NamedTuple, TypeVar

import numpy as np

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tag categories: boilerplate containers, block elements (which start a new text block), void
# elements, and elements that are ignored because their content is not body text.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = (
    HEADINGS
    | _BOILERPLATE_TAGS
    | frozenset(
        """address article blockquote body caption center dd details div dl dt fieldset figcaption
    figure li main ol p pre section summary table tbody td tfoot th thead tr ul""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts breadcrumb breadcrumbs contentinfo footer gdpr header
    masthead nav navbar newsletter pagination popup promo sidebar signup sponsored subscribe toolbar
    topbar widget""".split()
)
# These indicate boilerplate only if nothing but layout words follows: share-buttons is
# boilerplate, but share-price is not.
_COMMENT_WORDS = frozenset({"comment", "comments", "replies"})
_AMBIGUOUS_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    """advertising alert banner complementary consent cookie cookies copyright menu modal navigation
    notice related share social sponsor""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_LAYOUT_WORDS = _CONTENT_WORDS | frozenset(
    """area articles author bar block body bottom box button buttons container dialog form icon
    icons info inner item items left link links list media message meta overlay panel posts right
    section stories text this thread tools top wrap wrapper""".split()
)
# Names such as has-sidebar or tag-social describe an element's contents or topic, not its role.
_QUALIFIER = re.compile(
    r"\b(?:category|has|no|tag|topic|with|without)[-_][\w-]+", re.IGNORECASE
)

# Every alternative can match at end of input, so unclosed markup causes no backtracking.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])
        (?:[^<>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
    |(?P<slash>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)>?
    |[!?/][^>]*>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Eight digits already exceed the Unicode range, and int() rejects thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Above this many candidate pairs, sibling lists are scored with NumPy. This only affects speed.
_MAX_SIBLING_PAIRS = 4_096
# With at least this many similar siblings (e.g. table rows), their children count as pairs too.
_MIN_RECORDS = 6


@dataclass(slots=True, eq=False)
class Node:
    """A block element. Only leaves have ``text`` and its ``digest``.

    ``names`` holds the words of its class, id and role. ``chars`` is the text length of its
    subtree, excluding links and boilerplate descendants. ``is_furniture`` flags boilerplate, such
    as menus, notices, ads, forms and reader comments. ``is_doubtful`` flags low-confidence
    boilerplate, detected by name alone, which evidence from the host's pages may override.
    """

    tag: str
    names: str = ""
    is_furniture: bool = False
    is_doubtful: bool = False
    chars: int = 0
    digest: int = 0
    children: list[Node] = field(default_factory=list)
    text: str = ""

    def walk(self, doubtful: bool = False) -> Iterator[Node]:
        """Yield this node and its non-boilerplate descendants in document order.

        If ``doubtful`` is true, low-confidence boilerplate is included.
        """
        stack = [self]
        while stack:
            node = stack.pop()
            if node is self or not node.is_furniture or (doubtful and node.is_doubtful):
                yield node
                stack += reversed(node.children)

    def outline(self) -> list:
        """Serialize the tree without its text, as one row per node ending in its child count."""
        rows, stack = [], [self]
        while stack:
            node = stack.pop()
            children = (
                [] if node.is_furniture and not node.is_doubtful else node.children
            )
            fields = [node.tag, node.names, node.is_furniture, node.is_doubtful]
            rows.append([*fields, node.chars, node.digest, len(children)])
            stack += reversed(children)
        return rows

    @classmethod
    def from_outline(cls, outline: list) -> Node:
        """Deserialize a tree from the output of :meth:`outline`."""
        stack: list[Node] = []
        for *fields, n_children in reversed(outline):
            stack.append(cls(*fields, [stack.pop() for _ in range(n_children)]))
        return stack[0]


def parse(page: str) -> Node:
    """Parse HTML into a block tree, decoding character references and collapsing whitespace."""
    builder, offset = _TreeBuilder(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > offset:
            builder.add_text(page[offset : match.start()])
        offset = match.end()
        _, slash, tag, attributes = match.groups()
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(page[offset:])
    return builder.finish()


class _OpenElement(NamedTuple):
    """An unclosed element. Its text is added to ``node``, or discarded if ``node`` is None."""

    tag: str
    node: Node | None
    seen_before: tuple[int, int, int, int]


class _TreeBuilder:
    def __init__(self) -> None:
        self.stack = [_OpenElement("", Node("#page"), (0, 0, 0, 0))]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.in_link = False
        self.links = self.link_chars = self.titles = self.paragraphs = 0
        self.block_link_chars = 0

    def add_text(self, text: str) -> None:
        if self.stack[-1].node:
            self.pieces.append(html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)))
            if self.in_link:
                self.block_link_chars += len(self.pieces[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_block()
            return
        if tag == "a":
            self.in_link = "href" in attributes
            self.links += self.in_link
            return
        names, is_hidden = _parse_attributes(attributes) if attributes else ([], False)
        if tag in _BLOCK_TAGS:
            self.end("p")
            for implied_tag in _IMPLIED_END_TAGS.get(tag, ()):
                if self.stack[-1].tag == implied_tag:
                    self._pop()
            self._push(tag, self._new_block(tag, names, is_hidden))
        elif not attributes.endswith("/"):
            is_ignored = (
                is_hidden or tag in _IGNORED_TAGS or bool(self._marks(tag, names))
            )
            if (is_ignored and tag != "html") or not self.stack[-1].node:
                self._push(tag, None)

    def end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif self.open_tags[tag]:
            while self._pop() != tag:
                pass

    def finish(self) -> Node:
        while len(self.stack) > 1:
            self._pop()
        self._end_block()
        return self.stack[0].node

    def _new_block(
        self, tag: str, names: list[list[str]], is_hidden: bool
    ) -> Node | None:
        self._end_block()
        parent = self.stack[-1].node
        if not parent:
            return None
        node = Node(tag, " ".join(word for name in names for word in name))
        markers = self._marks(tag, names)
        if tag not in ("body", "main") and (is_hidden or markers):
            node.is_furniture = True
            node.is_doubtful = not (
                is_hidden or tag in _BOILERPLATE_TAGS or markers & _COMMENT_WORDS
            )
        parent.children.append(node)
        return node

    def _marks(self, tag: str, names: list[list[str]]) -> set[str]:
        """Return the words that mark an element as boilerplate.

        Headings and code blocks are exempt because they follow different naming conventions.
        """
        if tag in HEADINGS or self.open_tags["pre"]:
            return set()
        markers = {tag} & _BOILERPLATE_TAGS
        for name in names:
            head = [word for word in name if word not in _LAYOUT_WORDS][-1:]
            markers |= _BOILERPLATE_WORDS.intersection(
                name
            ) | _AMBIGUOUS_BOILERPLATE_WORDS.intersection(head)
        return (
            markers - {"header"}
            if self.open_tags["article"] or tag in ("th", "tr")
            else markers
        )

    def _end_block(self) -> None:
        node = self.stack[-1].node
        if self.pieces and node:
            text, self.pieces = " ".join("".join(self.pieces).split()), []
            link_chars, self.block_link_chars = self.block_link_chars, 0
            if text:
                chars = max(len(text) - link_chars, 1)
                digest = zlib.crc32(text.encode()) + 1
                node.children.append(Node(TEXT, chars=chars, digest=digest, text=text))
                node.chars += chars
                self.link_chars += link_chars

    def _push(self, tag: str, node: Node | None) -> None:
        start_counts = (self.links, self.link_chars, self.titles, self.paragraphs)
        self.stack.append(_OpenElement(tag, node, start_counts))
        self.open_tags[tag] += 1
        self.titles += tag in ("h1", "main")
        self.paragraphs += tag == "p"

    def _pop(self) -> str:
        self._end_block()
        tag, node, start_counts = self.stack.pop()
        self.open_tags[tag] -= 1
        parent = self.stack[-1].node
        if node:
            self._judge(node, *start_counts)
            parent.chars += 0 if node.is_furniture else node.chars
            if not node.children:
                parent.children.pop()
            elif len(node.children) == 1 and node.children[0].tag == TEXT:
                leaf = node.children.pop()
                node.text, node.digest = leaf.text, leaf.digest
        return tag

    def _judge(
        self, node: Node, links: int, link_chars: int, titles: int, paragraphs: int
    ) -> None:
        """Classify an element as boilerplate or content, given the counts at its start tag."""
        follows_article = titles > 0 and (paragraphs > 1 or self.open_tags["article"])
        has_article = self.titles > titles and self.paragraphs > paragraphs + 1
        opens_content = paragraphs == 0 < self.paragraphs and node.is_doubtful
        node_link_chars = self.link_chars - link_chars
        if has_article and not follows_article:
            # A wrapper around the whole article, such as <form> or <div class="sidebar-left">.
            node.is_furniture &= node.tag in _BOILERPLATE_TAGS - {"form"}
        elif opens_content and _CONTENT_WORDS.intersection(
            [node.tag, *node.names.split()[:1]]
        ):
            # A leading content word overrides later boilerplate words, as in content-sidebar-wrap.
            node.is_furniture = False
        elif self.links > links + 2 and node_link_chars > 2 * node.chars:
            if self._cites(node, paragraphs):
                self.links, self.link_chars = links, link_chars
            elif node.tag not in ("article", "body", "main", "p"):
                node.is_furniture, node.is_doubtful = True, False
        node.is_doubtful &= node.is_furniture
        if node.is_furniture:
            self.links, self.link_chars = links, link_chars
            self.titles, self.paragraphs = titles, paragraphs

    def _cites(self, node: Node, paragraphs_before: int) -> bool:
        """Return whether a link-heavy element is a list in the body text rather than a menu."""
        parent = self.stack[-1].node
        follows_p = any(sibling.tag == "p" for sibling in parent.children[-3:])
        in_text = self.open_tags["article"] or (
            follows_p and parent.tag not in ("#page", "body")
        )
        return node.tag in ("ol", "ul") and paragraphs_before > 0 and bool(in_text)


def _parse_attributes(attributes: str) -> tuple[list[list[str]], bool]:
    """Return an element's class, id and role names split into words, and whether it is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    name_text = _QUALIFIER.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    names = [
        [word.lower() for word in _NAME_WORD.findall(name)]
        for name in name_text.split()
    ]
    return names, "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )


# (text matches, tag matches + name matches), compared lexicographically.
Weight = tuple[int, int]
# A weight and the matched nodes, alternating left and right. Tuples are nested to avoid copying.
Alignment = tuple[Weight, tuple]

_Result = TypeVar("_Result")
# A trampolined computation: a generator that yields subcomputations and is sent their results.
_Steps = Generator[Any, Any, _Result]


def align_trees(left: Node, right: Node) -> tuple[tuple[Node, Node], ...]:
    """Align the nodes of two trees using simple tree matching (Yang, 1991).

    Matched nodes have the same tag and matched parents, and sibling order is preserved. Returns
    the maximum-weight matching, ranked first by text matches and then by tag and name matches.
    """
    nodes = []
    stack = [_run_trampoline(_match_nodes(left, right))[1]]
    while stack:
        item = stack.pop()
        if isinstance(item, Node):
            nodes.append(item)
        else:
            stack += reversed(item)
    return tuple(zip(nodes[::2], nodes[1::2]))


def _run_trampoline(steps: _Steps[_Result]) -> _Result:
    """Run a computation on an explicit stack, as HTML can nest beyond Python's recursion limit."""
    stack, result = [steps], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


def _match_nodes(left: Node, right: Node) -> _Steps[Alignment]:
    text_score = int(left.digest == right.digest != 0)
    markup_score = 1 + (left.names == right.names)
    if not (left.children and right.children):
        return (text_score, markup_score), (left, right)
    child_weight, pairs = yield _match_siblings(left.children, right.children)
    return _add_weights((text_score, markup_score), child_weight), (left, right, pairs)


def _match_siblings(
    left_nodes: Sequence[Node], right_nodes: Sequence[Node]
) -> _Steps[Alignment]:
    if (
        len(left_nodes) > 1
        and _breadth(left_nodes) * _breadth(right_nodes) > _MAX_SIBLING_PAIRS
    ):
        return (yield _match_hirschberg(left_nodes, right_nodes))
    best: list[Alignment] = [((0, 0), ())] * (len(right_nodes) + 1)
    for left in left_nodes:
        diagonal = best[0]
        for j, right in enumerate(right_nodes, start=1):
            skip_left, skip_right = best[j], best[j - 1]
            choice = skip_left if skip_left[0] > skip_right[0] else skip_right
            if left.tag == right.tag and left.is_furniture == right.is_furniture:
                weight, pairs = yield from _match_nodes(left, right)
                if (total := _add_weights(diagonal[0], weight)) > choice[0]:
                    choice = (total, (diagonal[1], pairs))
            diagonal, best[j] = skip_left, choice
    return best[-1]


def _add_weights(first: Weight, second: Weight) -> Weight:
    return first[0] + second[0], first[1] + second[1]


def _count_nodes(siblings: Sequence[Node]) -> int:
    count, stack = 0, list(siblings)
    while stack:
        count += 1
        stack += stack.pop().children
    return count


def _breadth(siblings: Sequence[Node]) -> int:
    if (
        len(siblings) < _MIN_RECORDS
        or len({(node.tag, node.names) for node in siblings}) > 1
    ):
        return len(siblings)
    return sum(len(node.children) or 1 for node in siblings)


def _match_hirschberg(
    left_nodes: Sequence[Node], right_nodes: Sequence[Node]
) -> _Steps[Alignment]:
    """Bisect ``left_nodes``, split ``right_nodes`` optimally and recurse (Hirschberg, 1975)."""
    middle = len(left_nodes) // 2
    max_pairs = min(_count_nodes(left_nodes), _count_nodes(right_nodes))
    forward = yield _FlattenedLevel([right_nodes], max_pairs).weigh(left_nodes[:middle])
    backward = yield _FlattenedLevel([right_nodes[::-1]], max_pairs).weigh(
        left_nodes[middle:][::-1]
    )
    split = int(np.argmax(forward + backward[::-1]))
    head = yield _match_siblings(left_nodes[:middle], right_nodes[:split])
    tail = yield _match_siblings(left_nodes[middle:], right_nodes[split:])
    return _add_weights(head[0], tail[0]), (head[1], tail[1])


class _FlattenedLevel:
    """Concatenated sibling lists, for vectorized scoring of a node against all of them.

    Each list starts with a sentinel node that matches nothing and represents the empty prefix.
    Weights are packed into a single integer, in which one text match outweighs the tag and name
    matches of ``max_pairs`` pairs.
    """

    def __init__(self, lists: Sequence[Sequence[Node]], max_pairs: int) -> None:
        self.most_pairs = max_pairs
        self.same_text = 2 * max_pairs + 1
        self.nodes = [node for siblings in lists for node in (Node(""), *siblings)]
        self.codes: dict[object, int] = {}
        self.kinds = np.array(
            [self._code((node.tag, node.is_furniture)) for node in self.nodes]
        )
        self.names = np.array([self._code(node.names) for node in self.nodes])
        self.digests = np.array([node.digest for node in self.nodes])
        self.parents = np.flatnonzero([bool(node.children) for node in self.nodes])
        sizes = [len(siblings) + 1 for siblings in lists]
        self.ends = np.cumsum(sizes) - 1
        # Offset each list above all weights of the previous one, so the cumulative maximum does
        # not carry over between lists.
        self.floors = np.repeat(
            np.arange(len(lists)) * (max_pairs + 1) * self.same_text, sizes
        )

    @cached_property
    def below(self) -> _FlattenedLevel:
        """The next tree level, built from these nodes' children."""
        return _FlattenedLevel(
            [self.nodes[i].children for i in self.parents], self.most_pairs
        )

    def weigh(self, left_nodes: Sequence[Node]) -> _Steps[np.ndarray]:
        """Return the maximum matching weight of ``left_nodes`` against each prefix of each list."""
        best = self.floors.copy()
        for left in left_nodes:
            same_kind = self.kinds == self._code((left.tag, left.is_furniture))
            if not same_kind.any():
                continue
            weights = 1 + (self.names == self._code(left.names))
            if left.digest:
                weights[self.digests == left.digest] += self.same_text
            if left.children and len(self.parents):
                child_weights = yield self.below.weigh(left.children)
                weights[self.parents] += child_weights[self.below.ends]
            np.maximum(best[1:], best[:-1] + (weights * same_kind)[1:], out=best[1:])
            np.maximum.accumulate(best, out=best)
        return best - self.floors

    def _code(self, value: object) -> int:
        return self.codes.setdefault(value, len(self.codes))
