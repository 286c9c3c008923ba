import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tablecraft.llm.components import connected_components
from tablecraft.llm.jobs import near_duplicate_groups
from tablecraft.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tablecraft.scratch import materialize
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows


def reference_connected_components(edges):
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_near_duplicates(rows, width):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return {b" ".join(words[start : start + width]) for start in starts}

    def is_similar(left, right):
        if 5 * min(len(left), len(right)) < 4 * max(len(left), len(right), 1):
            return False
        intersection_size = len(left & right)
        return 100 * intersection_size >= 80 * (
            len(left) + len(right) - intersection_size
        )

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    pairs = combinations([entry for entry in shingle_sets if entry[0] is not None], 2)
    group_ids = reference_connected_components(
        (a, b) for (a, left), (b, right) in pairs if is_similar(left, right)
    )
    return [
        (n, len(shingles), group_ids.get(n, n), group_ids.get(n, n) == n)
        for n, shingles in shingle_sets
    ]


def generate_near_duplicates(rng):
    """Return duplicates, near duplicates above and below the threshold, chained edits and shared passages."""
    base, passage, chain_text = (generate_text(rng, 120) for _ in range(3))
    texts = [base] * 30 + [
        replace_random_words(rng, base, rng.randrange(1, 12)) for _ in range(90)
    ]
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(5, 60))}" for _ in range(60)
    ]
    for _ in range(25):
        texts.append(chain_text := replace_random_words(rng, chain_text, 2))
    texts += [
        "a b c d e",
        "A b\nc  d e f",
        "É b",
        "é b",
        "x",
        "X ",
        "",
        "a b",
        "a b a b",
    ]
    long_text = generate_text(rng, 70_000)
    texts += [
        long_text,
        f"{long_text} more",
        f"{long_text[:200_000]} {generate_text(rng, 30_000)}",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("width, tile_tokens", [(2, 600_000), (5, 3_000)])
def test_near_duplicate_groups_match_brute_force(table, width, tile_tokens):
    rows = generate_near_duplicates(random.Random(width))
    actual = find_near_duplicates(
        table(rows, DOCS_SCHEMA), MinHashConfig(width, tile_tokens=tile_tokens)
    )
    assert_rows(actual, reference_near_duplicates(rows, width))


def test_deduplication_keeps_one_row_per_group(table):
    text = generate_text(random.Random(6), 50)
    docs = table(
        [(3, text), (2, f"{text} too"), (2, f"{text} too"), (None, text), (4, None)],
        DOCS_SCHEMA,
    )
    assert_rows(drop_near_duplicates(docs).select("doc_id"), [(2,), (None,), (4,)])


def test_signatures_estimate_jaccard_similarity_without_bias():
    rng = random.Random(7)
    minhash = MinHashConfig(shingle_words=1)
    texts = []
    for _ in range(500):
        words = [str(rng.getrandbits(40)) for _ in range(100)]
        texts += [" ".join(words[:90]), " ".join(words[10:])]
    signatures = minhash.signatures(
        minhash.shingle_sets(pa.array(texts))
    ).values.reshape(500, 2, -1)
    estimates = (signatures[:, 0] == signatures[:, 1]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert estimates.std() == pytest.approx(np.sqrt(0.16 / minhash.hashes), rel=0.1)


def test_connected_components_handles_paths_hubs_and_self_loops(table):
    rng = random.Random(8)
    path = rng.sample(range(-50, 50), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, spoke) for spoke in range(100, 400)),
        (7000, 7001),
    ]
    actual = connected_components(
        table([*edges, *edges, (900, 900)], "a long, b long"), materialize
    )
    assert_rows(actual, reference_connected_components(edges).items())


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows(
        near_duplicate_groups(spark, sample_dir), reference_near_duplicates(rows, 2)
    )
