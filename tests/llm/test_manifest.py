import random
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

from tablecraft.llm.jobs import (
    audit_copied_texts,
    document_manifest,
    manifest_differences,
)
from tablecraft.llm.manifest import (
    FIELDS,
    Manifest,
    build_manifest,
    compute_root_from_proof,
    proof_digest,
)
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, read_sample_rows, sha256
from tests.support import assert_rows

RECORDS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def plain_leaf(row):
    return sha256(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def reference_merkle_tree(nodes, arity):
    """Return the Merkle root and each leaf's proof: its left and right siblings at every level."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // span, arity)
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, span = [sha256("".join(group)) for group in groups], span * arity
    return nodes[0], proofs


def reference_manifest_entries(rows, arity=16):
    """Yield each row with its leaf, subroot, root and proof."""

    def sort_key(row):
        doc_id, source = row[:2]
        source_key = source is not None, (source or "").encode()
        return source_key, doc_id is not None, doc_id or 0, plain_leaf(row)

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    trees = [
        reference_merkle_tree([*map(plain_leaf, source_rows)], arity)
        for source_rows in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    for source_rows, (subroot, proofs), subroot_proof in zip(
        source_groups, trees, subroot_proofs
    ):
        for row, proof in zip(source_rows, proofs):
            yield row, plain_leaf(row), subroot, root, proof + subroot_proof


def assert_matches_reference(manifest, rows):
    actual = manifest.entries().select(
        "*", compute_root_from_proof("leaf", "proof"), proof_digest("proof")
    )
    assert_rows(
        [
            (*row[:4], [*map(tuple, row.proof)], *row[5:])
            for row in actual.drop("note").collect()
        ],
        [
            (
                row[0],
                leaf,
                subroot,
                root,
                proof,
                root,
                sha256("".join(map("".join, proof))),
            )
            for row, leaf, subroot, root, proof in reference_manifest_entries(
                rows, manifest.arity
            )
        ],
    )


@pytest.mark.parametrize("arity", [2, 5, 16])
def test_merkle_trees_and_proofs_match_reference(table, many_slices, arity):
    rng = random.Random(23)
    sizes = {
        None: 3,
        "": 1,
        "a": arity,
        "B": arity + 1,
        "\uffee": 2,
        "🙂": arity**2 + 1,
    }
    sizes |= {f"s{n}": 1 for n in range(11)}
    ids = iter(rng.sample(range(-500, 500), sum(sizes.values())))
    rows = [
        (next(ids), s, "en", 7, generate_text(rng, 3))
        for s, n in sizes.items()
        for _ in range(n)
    ]
    rows += [(doc_id, None, None, None, text) for doc_id, text in EDGE_CASE_ROWS]
    rows += [(9006, None, "", -1, generate_text(rng, 300_000)), (None,) * 5]
    rng.shuffle(rows)
    assert_matches_reference(
        build_manifest(table(rows, RECORDS_SCHEMA), arity=arity), rows
    )


def test_single_leaf_is_root_regardless_of_extra_columns(table):
    names = (
        "digest",
        "tree",
        "index",
        "width",
        "place",
        "copy",
        "note",
        "proof",
        "_row",
        "a.b",
    )
    docs = table([(7, "s", None, 1, "é")], RECORDS_SCHEMA).select(
        "*", *(lit(1).alias(n) for n in names)
    )
    leaf = sha256("1:71:s-1:12:é")
    assert_rows(build_manifest(docs).entries(), [(7, None, leaf, leaf, leaf, [])])


def test_empty_table_has_no_root(spark, table, tmp_path):
    build_manifest(table([], RECORDS_SCHEMA)).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    assert manifest.root is None and manifest.entries().isEmpty()


def test_only_exact_copies_pass_verification(table):
    pairs = [("Same", "Same"), ("Case", "case"), (None, None), (None, ""), ("", None)]
    rows = [(n, "s", "en", 4, *pair) for n, pair in enumerate(pairs)]
    audit = audit_copied_texts(table(rows, f"{RECORDS_SCHEMA}, copied_text string"))
    expected = [(n, text == copy) for n, (text, copy) in enumerate(pairs)]
    assert_rows(audit.select("doc_id", "verified"), expected)


def test_saved_manifest_verifies_sample_and_detects_changes(
    spark, table, sample_dir, tmp_path
):
    rows = read_sample_rows(sample_dir, "documents", *FIELDS)
    output_dir = f"{tmp_path}/out"
    sources = document_manifest(spark, sample_dir, output_dir=output_dir).collect()
    manifest = Manifest.load(spark, f"{output_dir}/manifest")
    assert_matches_reference(manifest, rows)
    assert sum(source.n_documents for source in sources) == len(rows)
    assert {source.root for source in sources} == {manifest.root}
    assert manifest_differences(spark, sample_dir, output_dir=output_dir).isEmpty()

    deleted, altered, duplicated, *unchanged = rows
    updated_rows = [
        (*altered[:4], "other"),
        duplicated,
        duplicated,
        (-1, "new", "en", 0, ""),
        *unchanged,
    ]
    table(updated_rows, RECORDS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(
        manifest_differences(spark, str(tmp_path), output_dir=output_dir),
        [
            (deleted[0], "missing"),
            (altered[0], "altered"),
            (duplicated[0], "unlisted"),
            (-1, "unlisted"),
        ],
    )
