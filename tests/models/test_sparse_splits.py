import numpy as np
import pytest

from tablecraft.models.histograms import (
    MAX_BINS,
    find_best_splits,
    compute_cell_indices,
    find_best_splits_from_rows,
    sum_by_group,
)


@pytest.mark.parametrize("nodes", [2, 300])
def test_sparse_and_dense_histograms_give_same_splits(nodes):
    rng = np.random.default_rng(38)
    features = np.array([4, -1, 0])
    bins = rng.integers(MAX_BINS, size=(3, 900)).astype(np.uint8)
    node_ids = np.arange(900) % nodes
    row_stats = rng.integers(1, 4, size=900) * (1 + 1j * rng.normal(size=900))
    totals = sum_by_group(node_ids, nodes, row_stats)
    histograms = np.zeros((nodes, 3, MAX_BINS), complex)
    np.add.at(
        histograms, (node_ids, np.arange(3)[:, None], bins), np.tile(row_stats, (3, 1))
    )
    splits = find_best_splits_from_rows(
        compute_cell_indices(bins, node_ids), row_stats, MAX_BINS, totals, features
    )
    np.testing.assert_array_equal(
        splits, find_best_splits(histograms, totals, features)
    )
    assert (splits["gain"] > 0).all()
