import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablecraft.llm import set_links, similar_sets
from tablecraft.llm.ragged import RaggedArray
from tablecraft.scratch import materialize
from tests.llm.test_minhash import reference_connected_components
from tests.support import assert_rows

SHARED_TOKENS = frozenset(range(100))


def reference_similar_pairs(labelled_sets, threshold_percent=80):
    return [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(labelled_sets, 2)
        if left_id != right_id
        and 100 * len(left_set & right_set)
        >= threshold_percent * len(left_set | right_set)
    ]


def compute_spanning_links(labelled_sets, threshold_percent=80):
    sets = RaggedArray.of_lists(
        pa.array([sorted(tokens) for _, tokens in labelled_sets])
    )
    return list(
        set_links.find_spanning_edges(
            np.array([label for label, _ in labelled_sets]), sets, threshold_percent
        )
    )


def make_overlapping_sets(unique_counts):
    """Return (id, token set) pairs, each holding SHARED_TOKENS plus some unique tokens.

    Two sets meet the 80% Jaccard threshold if they have at most 25 unique tokens combined.
    """
    starts = range(1_000, 10**6, 100)
    return list(
        enumerate(
            SHARED_TOKENS | {*range(start, start + size)}
            for start, size in zip(starts, unique_counts)
        )
    )


@pytest.fixture
def connect(table, monkeypatch):
    """Provide a function that clusters one group of sets, checks the result and returns all tile sizes."""
    tile_sizes = []
    map_groups = similar_sets.map_groups

    def spy_map_groups(df, keys, *args):
        tile_sizes.extend(row["count"] for row in df.groupBy(keys).count().collect())
        return map_groups(df, keys, *args)

    def run_clustering(labelled_sets, tile_tokens):
        rows = [(node, sorted(tokens)) for node, tokens in labelled_sets]
        contents = table(rows, "node long, content array<long>")
        members = contents.selectExpr(
            "0L AS `group`", "node", "size(content) AS weight"
        )
        actual = similar_sets.cluster_similar_sets(
            members, contents, RaggedArray.of_lists, 80, tile_tokens, materialize
        )
        assert_rows(
            actual,
            reference_connected_components(
                reference_similar_pairs(labelled_sets)
            ).items(),
        )
        return tile_sizes

    monkeypatch.setattr(similar_sets, "map_groups", spy_map_groups)
    return run_clustering


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 15), st.frozensets(st.integers(0, 11), min_size=1)),
        min_size=1,
    ),
    st.sampled_from([1, 30, 50, 80, 100]),
)
def test_tile_edges_form_spanning_forest_of_similarity_graph(labelled_sets, percent):
    edges = compute_spanning_links(labelled_sets, percent)
    expected = reference_connected_components(
        reference_similar_pairs(labelled_sets, percent)
    )
    assert reference_connected_components(edges) == expected
    assert len(edges) == len(expected) - len(set(expected.values()))


def test_sets_just_below_threshold_are_not_compared(monkeypatch):
    comparison_counts, cut = [], RaggedArray.cut
    monkeypatch.setattr(
        RaggedArray,
        "cut",
        lambda *args: comparison_counts.append(len(args[1])) or cut(*args),
    )
    labelled_sets = make_overlapping_sets([14] * 2_000 + [12, 13])
    assert reference_connected_components(compute_spanning_links(labelled_sets)) == {
        2_000: 2_000,
        2_001: 2_000,
    }
    assert sum(comparison_counts) == len(labelled_sets)


def test_near_duplicate_group_exceeding_tile_size_scales_linearly(connect):
    tile_sizes = connect(make_overlapping_sets([3] * 900), tile_tokens=12_000)
    assert max(tile_sizes) < 200 and sum(tile_sizes) <= 2 * 900


def test_large_group_just_below_threshold_scales_linearly(connect):
    labelled_sets = make_overlapping_sets([14] * 600 + [12, 13])
    near_duplicates = [
        (-1 - node, tokens | {-1 - node}) for node, tokens in labelled_sets[:40]
    ]
    # An all-pairs comparison across these 64 buckets would produce 80,000 tile rows.
    assert sum(connect(labelled_sets + near_duplicates, tile_tokens=2_000)) < 4 * 642


def test_variants_connected_only_through_original_scale_linearly(connect):
    assert (
        sum(
            connect(
                make_overlapping_sets([0] + [20] * 600 + [26] * 40), tile_tokens=2_000
            )
        )
        < 5 * 641
    )


def test_large_group_without_rare_tokens_preserves_connectivity(connect):
    rng = random.Random(9)
    labelled_sets = [
        (node, frozenset(rng.sample(range(60), 49))) for node in range(120)
    ]
    assert 10 < len(reference_similar_pairs(labelled_sets)) < 120
    assert max(connect(labelled_sets, tile_tokens=3_000)) < 60
