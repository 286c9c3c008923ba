"""Extract the main text of web pages by wrapper induction.

Each distinct page of a host is aligned with a representative model page of that host. Nodes with
the same text on nearly all pages form the template. The remaining nodes are slots, and the slot
that holds the variable non-link text, summed over the host's pages, is the main content. This does
not depend on markup hints, and overrides class names that mislabel the content as boilerplate.
Markup is only used where variation is not enough: to choose the article between two text-heavy
slots, and to detect ads inside it.

Per-node text counts use a regular aggregation, so no single task has to hold all of a host's pages.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Collection, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    length,
    lit,
    lower,
    max_by,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    when,
)

from tablecraft.llm.frames import append_columns, map_texts, uses_columns
from tablecraft.llm.html_tree import HEADINGS, Node, align_trees, parse
from tablecraft.llm.ragged import RaggedArray
from tablecraft.operators.joins import join_lookup
from tablecraft.scratch import materialize, workspace

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"

# Large enough to amortize the cost of parsing a host's wrapper across its pages.
_BLOCK_BYTES = 2**22

# Elements that can be part of an article but are never its container.
_PROSE_TAGS = HEADINGS | {"blockquote", "dl", "figure", "ol", "p", "pre", "ul"}

# Elements extracted as a unit: constant items are kept if any other item varies.
_LIST_TAGS = frozenset({"dl", "ol", "table", "ul"})

# Text outside any paragraph, up to this length, is ignored when a sibling contains the title.
_SNIPPET_CHARS = 300

# A node named like boilerplate is treated as content if its variable text exceeds that of the
# rest of the page by this factor.
_OVERRIDE_RATIO = 4


def induce_wrappers(
    pages: DataFrame, min_pages: int = 3, min_percent: int = 80
) -> DataFrame:
    """Learn a ``wrapper`` for each ``host`` that has more than one distinct page.

    A node is part of the template if its text is identical on at least ``min_pages`` pages and on
    at least ``min_percent`` of the pages that contain it. Pages are deduplicated by their first
    headings and longest block, so an article served at several URLs is not mistaken for template.
    """
    pages_with_host = pages.select("html", _extract_host()).filter(
        col("host").isNotNull()
    )
    output_schema = "host string, wording binary, layout binary, outline string"
    with workspace(pages.sparkSession) as materializer:
        outlines = materializer(
            map_texts(
                pages_with_host,
                lambda *columns: zip(*_outline_pages(*columns)),
                output_schema,
            )
            .groupBy("host", "wording")
            .agg(F.min(struct("layout", "outline")).alias("page"))
            .select("host", "page.*")
        )
        shortest_outline = F.min(struct(length("outline"), "outline"))["outline"]
        most_common_model = max_by("model", struct("pages", "layout"))
        models = materializer(
            outlines.groupBy("host", "layout")
            .agg(F.count("*").alias("pages"), shortest_outline.alias("model"))
            .groupBy("host")
            .agg(F.sum("pages").alias("pages"), most_common_model.alias("model"))
            .filter("pages > 1")
        )
        outlines_with_model = join_lookup(
            outlines.select("outline", "host"), models, ["host"], "inner"
        )
        output_schema = "host string, node int, digest long, pages long, chars long"
        is_constant = (F.max("pages") >= min_pages) & (
            100 * F.max("pages") >= min_percent * F.sum("pages")
        )
        template_digest = when(
            is_constant, max_by("digest", struct("pages", "digest"))
        ).otherwise(0)
        node_stats = (
            map_texts(
                outlines_with_model.drop("pages"), _count_node_texts, output_schema
            )
            .groupBy("host", "node", "digest")
            .agg(F.sum("pages").alias("pages"), F.sum("chars").alias("chars"))
            .groupBy("host", "node")
            .agg(array("node", template_digest, F.sum("chars")).alias("tally"))
            .groupBy("host")
            .agg(sort_array(collect_list("tally")).alias("tallies"))
        )
        wrapper = to_json(struct("model", "pages", "tallies")).alias("wrapper")
        return materialize(models.join(node_stats, "host").select("host", wrapper))


@uses_columns("url", "html")
def extract_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add a ``text`` column with each page's main content blocks, newline-joined in page order.

    If ``wrappers`` is not given, they are induced from ``pages``. Extraction falls back to
    single-page heuristics when the URL is null or has no host, the host has no wrapper, or the page
    lacks the wrapper's content slot. Ties between equally long articles go to the first. Null or
    empty HTML yields an empty string. Duplicate rows get the same result, and pages are never
    truncated.
    """

    def extract_block(documents: pa.Array, wrapper_specs: pa.Array) -> list[list[str]]:
        load_wrapper = cache(_Wrapper)
        trees = map(parse, RaggedArray.of_bytes(documents).strings())
        return [
            [
                (
                    load_wrapper(spec).extract(tree)
                    if spec
                    else _extract_slot_text(_ContentSlots(tree).content())
                )
                for tree, spec in zip(trees, wrapper_specs.to_pylist())
            ]
        ]

    if wrappers is None:
        wrappers = induce_wrappers(pages)
    pages_with_wrapper = join_lookup(
        pages.select("*", _extract_host()), wrappers, ["host"]
    ).drop("host")
    extracted = append_columns(
        pages_with_wrapper,
        ["html", "wrapper"],
        extract_block,
        "text string",
        _BLOCK_BYTES,
    )
    return extracted.drop("wrapper")


def _extract_host() -> Column:
    return nullif(regexp_extract(lower("url"), _HOST, 1), lit("")).alias("host")


def _digest(value: object) -> bytes:
    return hashlib.blake2b(repr(value).encode(), digest_size=8).digest()


def _outline_pages(documents: pa.Array, hosts: pa.Array) -> Iterator[tuple]:
    for document, host in zip(
        RaggedArray.of_bytes(documents).strings(), hosts.to_pylist()
    ):
        tree = parse(document)
        nodes = list(tree.walk())
        blocks = [node for node in tree.walk(doubtful=True) if node.text]
        headings = [node.text for node in blocks if node.tag in HEADINGS]
        block_texts = [node.text for node in nodes if node.text] or [
            node.text for node in blocks
        ]
        dedup_key = headings[:2], max(block_texts, key=len, default="")
        layout = {
            (node.tag, child.tag, child.names)
            for node in nodes
            for child in node.children
        }
        outline = json.dumps(tree.outline(), separators=(",", ":"))
        yield host, _digest(dedup_key), _digest(sorted(layout)), outline


def _count_node_texts(
    outlines: pa.Array, hosts: pa.Array, models: pa.Array
) -> Iterator[tuple]:
    """Count pages and characters per host, model node and text digest."""

    @cache
    def load_model(model: str) -> tuple[Node, dict[Node, int]]:
        tree = Node.from_outline(json.loads(model))
        return tree, {
            node: node_id for node_id, node in enumerate(tree.walk(doubtful=True))
        }

    page_counts, char_counts = Counter(), Counter()
    for outline, host, model in zip(
        outlines.to_pylist(), hosts.to_pylist(), models.to_pylist()
    ):
        tree, node_ids = load_model(model)
        for model_node, page_node in align_trees(
            tree, Node.from_outline(json.loads(outline))
        ):
            if model_node in node_ids:
                page_counts[host, node_ids[model_node], page_node.digest] += 1
                char_counts[
                    host, node_ids[model_node], page_node.digest
                ] += page_node.chars
    return zip(*((*key, count, char_counts[key]) for key, count in page_counts.items()))


class _Wrapper:
    """A parsed wrapper: a host's model page, template node digests and content slot."""

    def __init__(self, wrapper_json: str) -> None:
        fields = json.loads(wrapper_json)
        self.model = Node.from_outline(json.loads(fields["model"]))
        nodes = list(self.model.walk(doubtful=True))
        self.template = {}
        for node_id, digest, chars in fields["tallies"]:
            nodes[node_id].chars = chars
            if digest:
                self.template[nodes[node_id]] = digest
        self.content = _ContentSlots(
            self.model, self.template.keys(), fields["pages"]
        ).content()

    def extract(self, page: Node) -> str:
        """Return the text of a page's content slot, excluding template text."""
        alignment = dict(align_trees(self.model, page))
        template_nodes = {
            match
            for node, match in alignment.items()
            if self.template.get(node) == match.digest
        }
        slot = alignment.get(self.content)
        if (
            slot is None
            or slot.names != self.content.names
            or slot.tag in ("#page", "body")
        ):
            slot = _ContentSlots(page, template_nodes).content()
        return _extract_slot_text(slot, template_nodes)


def _extract_slot_text(slot: Node, template_nodes: Collection[Node] = ()) -> str:
    """Join a slot's text blocks, dropping template text.

    Template headings that precede variable text, and template items in a list or table that
    contains variable text, are kept.
    """
    variable_nodes = set()
    for node in reversed(list(slot.walk())):
        if (node.text and node not in template_nodes) or not variable_nodes.isdisjoint(
            node.children
        ):
            variable_nodes.add(node)
    blocks = []
    stack = [slot] if variable_nodes else []
    while stack:
        node = stack.pop()
        if node.text or node.tag in _LIST_TAGS or node.tag in HEADINGS:
            blocks += (descendant.text for descendant in node.walk() if descendant.text)
            continue
        precedes_content = False
        for child in reversed(node.children):
            precedes_content |= child in variable_nodes
            is_content_heading = (
                precedes_content and child.tag in HEADINGS and not child.is_furniture
            )
            if child in variable_nodes or is_content_heading:
                stack.append(child)
    return "\n".join(blocks)


class _ContentSlots:
    """Scores the nodes of a page, or of a model of several ``pages``, by variable text length."""

    def __init__(
        self, root: Node, template_nodes: Collection[Node] = (), pages: int = 1
    ) -> None:
        self.root, self.pages = root, pages
        self.mass: dict[Node, int] = {}
        self.titled: set[Node] = set()
        for node in reversed(list(root.walk(doubtful=True))):
            children = [child for child in node.children if not child.is_furniture]
            template_chars = sum(child.chars - self.mass[child] for child in children)
            self.mass[node] = (
                0 if node in template_nodes else node.chars - template_chars
            )
            if self.mass[node] > 0 and (
                node.tag == "h1" or not self.titled.isdisjoint(children)
            ):
                self.titled.add(node)

    def content(self) -> Node:
        """Return the smallest element that contains the whole article."""
        container = self._misnamed_content() or self.root
        slot = (
            self._richest("article", container)
            or self._richest("main", container)
            or container
        )
        while slot.tag != "article" and (child := self._sole_holder(slot)):
            slot = child
        return slot

    def _misnamed_content(self) -> Node | None:
        if self.pages == 1 or self.root in self.titled:
            return None
        candidates = (node for node in self.mass if node.is_doubtful and node.children)
        largest = max(candidates, key=self.mass.get, default=self.root)
        return (
            largest
            if self.mass[largest] > _OVERRIDE_RATIO * self.mass[self.root]
            else None
        )

    def _richest(self, tag: str, container: Node) -> Node | None:
        # Teasers also use the article tag, but contain only a small share of the page's text.
        min_chars = max(self.mass[container] / 10, 1)
        candidates = (
            node
            for node in container.walk()
            if node.tag == tag and self.mass[node] >= min_chars
        )
        return max(candidates, key=self.mass.get, default=None)

    def _sole_holder(self, parent: Node) -> Node | None:
        """Return the child with most of the parent's text, unless the article extends beyond it."""
        children = [
            child
            for child in parent.children
            if not child.is_furniture and self.mass[child] > 0
        ]
        if any(child in self.titled and child.children for child in children):
            children = [child for child in children if not self._is_snippet(child)]
        best = max(children, key=self.mass.get, default=None)
        if best is None or not best.children or best.tag in _PROSE_TAGS:
            return None
        siblings = [child for child in children if child is not best]
        if self.mass[best] <= sum(map(self.mass.get, siblings)) or _node_signature(
            best
        ) in map(_node_signature, siblings):
            return None
        follows_title = not self.titled.isdisjoint(
            children[: children.index(best)][-1:]
        )
        has_prose_sibling = any(sibling.tag in _PROSE_TAGS for sibling in siblings)
        return (
            None
            if has_prose_sibling or (follows_title and best not in self.titled)
            else best
        )

    def _is_snippet(self, node: Node) -> bool:
        is_bare_text = not node.children and node.tag not in _PROSE_TAGS
        return is_bare_text and self.mass[node] <= _SNIPPET_CHARS * self.pages


def _node_signature(node: Node) -> tuple:
    return node.tag, node.names, [child.tag for child in node.children[:1]]
