"""Build a Merkle manifest: a root hash for a corpus and an inclusion proof for each document.

Each source has a Merkle tree over its documents, and a top-level tree combines the source roots.
Each level is built with a self-join: the first node of each sibling group computes its siblings'
indices, is equi-joined with them, and emits the parent. Proofs propagate down the same indices.
Rows are never collected per source, so a dominant source causes no skew, and no text is shuffled.

Digests are lowercase hex SHA-256 strings, and parent digests are computed over those strings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    collect_list,
    concat,
    count,
    explode,
    expr,
    least,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    substr,
    transform,
)

from tablecraft.functions.conditions import case_when
from tablecraft.functions.names import ColumnLike, col
from tablecraft.operators.joins import join_lookup
from tablecraft.operators.literals import small_table
from tablecraft.operators.ordering import number_rows
from tablecraft.operators.stacking import union_all, union_tagged
from tablecraft.scratch import Materializer, materialize, workspace
from tablecraft.sources.versions import get_current_version, new_version

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_CHARS = 64
_TABLES = ("leaves", "runs", "sources")

# ``index`` is a node's position within its level of a ``tree``; ``width`` is that level's size.
_NODE_COLUMNS = ("tree", "index", "width", "digest")


def leaf_digest(fields: Sequence[ColumnLike] = FIELDS) -> Column:
    """Hash the fields, encoding each as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""

    def encode_field(field: ColumnLike) -> Column:
        value = col(field).cast("string")
        size = octet_length(value).cast("string")
        return coalesce(concat(size, lit(":"), value), lit("-"))

    return _digest(*map(encode_field, fields))


def compute_root_from_proof(leaf: ColumnLike, proof: ColumnLike) -> Column:
    """Recompute the root from a leaf and its proof. It matches only for the recorded leaf."""
    return aggregate(
        col(proof),
        col(leaf),
        lambda node, step: _digest(step["left"], node, step["right"]),
    )


def proof_digest(proof: ColumnLike) -> Column:
    """Hash all sibling digests in a proof, ordered from leaf to root and left to right."""
    siblings = transform(col(proof), lambda step: concat(step["left"], step["right"]))
    return _digest(array_join(siblings, ""))


@dataclass(frozen=True)
class Manifest:
    """The Merkle ``root`` of a corpus (``None`` if empty) and the tables needed to build proofs.

    Sibling proofs differ only in their first step, so proofs are stored only for ``runs`` (sibling
    groups of ``leaves``) and ``sources``, which has ``source``, ``n_documents`` and ``subroot``.
    """

    root: str | None
    arity: int
    fields: Sequence[str]
    leaves: DataFrame
    runs: DataFrame
    sources: DataFrame

    def entries(self) -> DataFrame:
        """Return each row's ``doc_id``, ``note``, ``leaf``, ``subroot``, ``root`` and ``proof``.

        A proof has one step per level, bottom-up, holding the ``left`` and ``right`` siblings.
        """
        return _with_proofs(self.leaves, self.runs, self.sources, self.arity).select(
            "doc_id",
            "note",
            F.col("digest").alias("leaf"),
            "subroot",
            lit(self.root).cast("string").alias("root"),
            "proof",
        )

    def differences(self, docs: DataFrame) -> DataFrame:
        """Return the ids whose rows in ``docs`` differ from the manifest.

        ``change`` is ``missing`` for removed rows, ``unlisted`` for added rows or duplicates, and
        ``altered`` when an id has both.
        """
        expected = self.leaves.select("doc_id", "digest")
        actual = docs.select("doc_id", leaf_digest(self.fields).alias("digest"))
        grouped = union_tagged({-1: expected, 1: actual}, "gain").groupBy(
            "doc_id", "digest"
        )
        mismatches = grouped.agg(F.sum("gain").alias("gain")).filter("gain <> 0")
        removed = F.min("gain") < 0
        added = F.max("gain") > 0
        change = case_when(
            [(removed & added, "altered"), (removed, "missing")], "unlisted"
        )
        return mismatches.groupBy("doc_id").agg(change.alias("change"))

    def save(self, path: str) -> None:
        """Write the manifest as a new version that supersedes any previous one."""
        spark = self.leaves.sparkSession
        header = [(self.root, self.arity, list(self.fields))]
        with new_version(spark, path) as version_dir:
            for name in _TABLES:
                getattr(self, name).write.parquet(f"{version_dir}/{name}")
            schema = "root string, arity int, fields array<string>"
            small_table(spark, header, schema).write.parquet(f"{version_dir}/header")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        """Load the latest version written by :meth:`save`."""
        version_dir = get_current_version(spark, path)
        header = spark.read.parquet(f"{version_dir}/header").first()
        return cls(
            *header, *(spark.read.parquet(f"{version_dir}/{name}") for name in _TABLES)
        )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    arity: int = 16,
    note: Column | None = None,
) -> Manifest:
    """Build a manifest by hashing each row's ``fields``. Requires ``doc_id`` and ``source``.

    Each source's leaves are sorted by id. Groups of ``arity`` nodes (the last may be smaller) are
    hashed into parents until only the source's subroot remains. The subroots, sorted by source in
    byte order, are combined into the root in the same way. ``note`` is stored with each leaf but
    is not hashed.

    A null source gets its own tree. Null sources and ids sort first. Rows that share an id are
    ordered by leaf digest, and each duplicate row gets its own leaf. Null and empty values hash
    differently, texts are never truncated, and other columns are ignored.
    """
    if arity < 2:
        raise ValueError("A node needs room for two children at least")
    hashed = docs.select(
        "source",
        "doc_id",
        leaf_digest(fields).alias("digest"),
        # Break ties so that the sort can spread heavily duplicated rows across tasks.
        monotonically_increasing_id().alias("copy"),
        (lit(None).cast("string") if note is None else note).alias("note"),
    )
    with workspace(docs.sparkSession) as store:
        ordered = number_rows(store(hashed), hashed.columns[:4], "place").rows
        source_ranges = ordered.groupBy("source").agg(
            F.min("place").alias("first"), count("*").alias("width")
        )
        numbered, source_count = number_rows(store(source_ranges), ["first"], "tree")
        trees = store(numbered)
        joined = join_lookup(ordered, trees, ["source"], "inner", null_safe=True)
        index = F.col("place") - F.col("first")
        leaves = materialize(
            joined.withColumn("index", index).select(*_NODE_COLUMNS, "doc_id", "note")
        )

        max_width = trees.agg(F.max("width")).first()[0] or 0
        levels = _build_upper_levels(leaves, max_width, arity, store)
        tree_roots = union_all(
            level.filter("width = 1").select(*_NODE_COLUMNS)
            for level in [leaves, *levels]
        )
        root, subroots = _build_root_tree(tree_roots, source_count, arity, store)
        source_info = trees.select(
            "tree", "source", F.col("width").alias("n_documents")
        )
        sources = materialize(source_info.join(subroots, "tree"))
        runs = materialize(_propagate_proofs(levels, sources, arity))
    return Manifest(root, arity, fields, leaves, runs, sources)


def _digest(*parts: Column) -> Column:
    return sha2(concat(*parts), 256)


def _parent_index(arity: int) -> Column:
    return expr(f"index div {arity}")


def _build_parent_level(nodes: DataFrame, arity: int) -> DataFrame:
    """Build the next level of each unfinished tree, concatenating child digests in ``children``."""
    index = F.col("index")
    width = F.col("width")
    offset = F.col("offset")
    non_roots = nodes.filter(width > 1)
    offsets = sequence(lit(0), least(lit(arity), width - index) - 1)
    sibling_keys = (
        non_roots.filter(index % arity == 0)
        .select("tree", "index", "width", explode(offsets).alias("offset"))
        .withColumn(
            "sibling", index.bitwiseXOR(offset) if arity == 2 else index + offset
        )
    )
    # Levels grow with the corpus, so force a sort-merge join instead of a broadcast.
    siblings = non_roots.select("tree", index.alias("sibling"), "digest").hint("merge")
    child_digests = sort_array(collect_list(struct("offset", "digest")))["digest"]
    grouped = sibling_keys.join(siblings, ["tree", "sibling"]).groupBy(
        "tree", "index", "width"
    )
    return grouped.agg(array_join(child_digests, "").alias("children")).select(
        "tree",
        _parent_index(arity).alias("index"),
        expr(f"(width + {arity - 1}) div {arity}").alias("width"),
        _digest(F.col("children")).alias("digest"),
        "children",
    )


def _build_upper_levels(
    nodes: DataFrame, max_width: int, arity: int, store: Materializer
) -> list[DataFrame]:
    """Build parent levels (at least one) until a tree of ``max_width`` leaves reaches its root."""
    levels = [store(_build_parent_level(nodes, arity))]
    while arity ** len(levels) < max_width:
        levels.append(store(_build_parent_level(levels[-1], arity)))
    return levels


def _with_proofs(
    nodes: DataFrame, parents: DataFrame | None, tree_roots: DataFrame, arity: int
) -> DataFrame:
    """Add ``subroot`` and ``proof`` columns to the nodes of one level.

    Root nodes look them up in ``tree_roots``. Other nodes prepend a step to their parent's proof.
    """
    inherited_cols = ["subroot", "proof"]
    root_nodes = nodes.filter("width = 1").join(
        tree_roots.select("tree", *inherited_cols), "tree"
    )
    if parents is None:
        return root_nodes
    parent_proofs = parents.select(
        "tree",
        F.col("index").alias("parent"),
        F.col("children").alias("run"),
        *inherited_cols,
    )
    start = (F.col("index") % arity).cast("int") * _DIGEST_CHARS
    step = struct(
        left("run", start).alias("left"),
        substr("run", start + _DIGEST_CHARS + 1).alias("right"),
    )
    return (
        nodes.filter("width > 1")
        .withColumn("parent", _parent_index(arity))
        .join(parent_proofs.hint("merge"), ["tree", "parent"])
        .withColumn("proof", concat(array(step), "proof"))
        .drop("parent", "run")
        .unionByName(root_nodes)
    )


def _propagate_proofs(
    levels: Sequence[DataFrame], tree_roots: DataFrame, arity: int
) -> DataFrame:
    """Propagate proofs top-down and return the lowest level with its proofs."""
    level_proofs = None
    for level in reversed(levels):
        level_proofs = _with_proofs(level, level_proofs, tree_roots, arity)
    return level_proofs


def _build_root_tree(
    tree_roots: DataFrame, num_trees: int, arity: int, store: Materializer
) -> tuple[str | None, DataFrame]:
    """Return the overall root and a DataFrame of each ``tree``, its ``subroot`` and ``proof``."""
    base = store(
        tree_roots.selectExpr(
            "0L AS tree", "tree AS index", f"{num_trees}L AS width", "digest"
        )
    )
    levels = [base, *_build_upper_levels(base, num_trees, arity, store)]
    root_rows = union_all(
        level.filter("width = 1").select("digest") for level in levels
    ).collect()
    schema = (
        "tree long, subroot string, proof array<struct<left: string, right: string>>"
    )
    root_df = small_table(
        tree_roots.sparkSession, [(0, row.digest, []) for row in root_rows], schema
    )
    base_proofs = _propagate_proofs(levels, root_df, arity)
    subroots = base_proofs.selectExpr("index AS tree", "digest AS subroot", "proof")
    return (root_rows[0].digest if root_rows else None), subroots
